"""Connected components of large graphs, and work on groups inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartera.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link.

    ``links`` has two columns of one type.  Returns ``node, component``.  In
    every pass, each node's larger neighbours and then its smaller ones are
    linked to the smallest node around, until each component is a star; long
    chains shrink by half or more per pass, and a node with very many links
    only ever meets them as partial minima.
    """
    x, y = links.columns
    downward = lambda df, a, b: df.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    edges = stored(downward(links, x, y), "component-links")
    while True:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        centres = edges.select(F.col("b").alias("a")).distinct()
        if lowest.where("n > 1").isEmpty() and lowest.join(centres, "a", "left_semi").isEmpty():
            members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return members.union(edges.select("b", "b").distinct())
        both = edges.union(edges.select("b", "a"))
        around = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        upper = both.where("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        below = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(below, "a").select("b", "low").union(below)
        edges = stored(downward(lower, "b", "low"), "component-links")


def block_pairs(df: DataFrame, group: str, member: str, blocks: Column) -> DataFrame:
    """Deal the rows of each group to tasks so that every two rows meet.

    A group of one block gets one ``part``.  A larger group is cut into
    ``blocks`` blocks and each two of them share a part, so no part is larger
    than two blocks, however large the group.
    """
    own = F.pmod(F.xxhash64(member), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), (blocks - 1).cast("long")))
    return (
        df.withColumn("blocks", blocks.cast("long"))
        .withColumn("own", own)
        .withColumn("other", other)
        .withColumn(
            "part",
            F.when(F.col("blocks") == 1, F.xxhash64(group)).otherwise(
                F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
            ),
        )
        .drop("blocks", "own", "other")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, with the groups' bounds, from batches whose
    rows are sorted by the integer column ``key``."""

    def grouped(held: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        return table, np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield grouped([*held, batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            if held and held[-1][key][-1].as_py() != keys[0]:
                yield grouped(held)
                held = []
            held.append(batch)
    if held:
        yield grouped(held)
