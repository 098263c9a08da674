import os
import tempfile

import pytest

from cartera.operators import streaks
from cartera.streaming import balances
from fixtures import (
    RACHAS,
    RACHAS_SCHEMA,
    RETIROS,
    RETIROS_SCHEMA,
    frame,
)
from helpers import assert_same_rows


@pytest.fixture()
def tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def pieces(df, n):
    """Cut a small frame into ``n`` consecutive pieces of its collected rows."""
    rows = df.collect()
    size = -(-len(rows) // n)
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def feed(spark, schema, chunks, source, start, checkpoint, stop_after):
    query = start(checkpoint)
    try:
        for i, chunk in enumerate(chunks):
            spark.createDataFrame(chunk, schema).write.mode("append").parquet(source)
            query.processAllAvailable()
            if i + 1 == stop_after:
                query.stop()
                query = start(checkpoint)
    finally:
        query.stop()


def test_streaming_longest_streak_equals_batch(spark, tmp):
    r = frame(spark, RACHAS, RACHAS_SCHEMA)
    x = frame(spark, RETIROS, RETIROS_SCHEMA)
    chunks = pieces(r, 3)
    source, changes = os.path.join(tmp, "src"), os.path.join(tmp, "changes")
    spark.createDataFrame(chunks[0], r.schema).write.parquet(source)

    def start(cp):
        stream = spark.readStream.schema(r.schema).option("maxFilesPerTrigger", 1).parquet(source)
        return balances.start_balance_observations(stream, changes, cp)

    feed(spark, r.schema, chunks[1:], source, start, os.path.join(tmp, "cp"), stop_after=1)
    assert_same_rows(balances.current_longest_streak(spark, changes, x),
                     [tuple(row) for row in streaks.longest_streak(r, x).collect()])
