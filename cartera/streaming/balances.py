"""Streaming longest streaks over arriving month-end balance extracts.

Balance rows are folded into the highest balance per (ID, cut-off) in the
streaming state store, NULL IDs included because their dates still define
calendar periods.  A correction for an old month simply updates that key, and
a cut-off date seen for anyone becomes a period for every customer when the
current streaks are computed from the latest observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartera.operators import streaks
from cartera.streaming import changelog

OBS_KEYS = ["identificacion", "corte_mes"]
OBS_VALUES = ["saldo"]


def start_balance_observations(balances: DataFrame, changes: str, checkpoint: str) -> StreamingQuery:
    """Keep the highest balance per (ID, cut-off) of a balance stream,
    written to the changelog folder ``changes``."""
    obs = streaks.observations(balances)
    return (
        obs.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog.batch_writer(changes))
        .start()
    )


def current_observations(spark: SparkSession, changes: str) -> DataFrame:
    return changelog.latest(spark, changes, OBS_KEYS, OBS_VALUES)


def compact_observations(spark: SparkSession, changes: str) -> int | None:
    """Snapshot the current observations so later reads skip older batches."""
    return changelog.compact(spark, changes, OBS_KEYS, OBS_VALUES)


def current_longest_streak(
    spark: SparkSession, changes: str, exits: DataFrame, as_of=None, keep_active: bool = False
) -> DataFrame:
    """Longest streaks as of the last processed micro-batch; ``exits`` is
    the static exit table."""
    history = streaks.history_from(current_observations(spark, changes), streaks.exit_dates(exits), as_of, keep_active)
    return streaks.longest_from_history(history)
