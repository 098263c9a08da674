"""From raw documents to token ids for training, in five stages.

Each stage gets what the one before it kept, and its result is written before
the next one starts.  The filtering stages return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm.exact import exact_duplicates
from cartera.llm.leaks import find_leaks
from cartera.llm.near import near_duplicates
from cartera.llm.pieces import encode_pieces, model_path
from cartera.llm.storage import stored
from cartera.llm.toxicity import fit_toxicity, held_out, score_toxicity
from cartera.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Leave out documents; their ids are written first, so that Spark knows
    their size and moves the texts only if there are too many ids to broadcast."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that labelled examples do not show to be toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return _without(docs, score_toxicity(docs, model).where("score >= 0.5"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of equal texts."""
    return _without(docs, exact_duplicates(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without items of the benchmark."""
    return _without(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    return encode_pieces(docs, model_path()).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
