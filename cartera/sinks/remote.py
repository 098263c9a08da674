"""Sending a table's rows to a remote SQL warehouse over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows per INSERT batch sent by each task.
DEFAULT_BATCH_ROWS = 10_000


def write_remote(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_rows: int = DEFAULT_BATCH_ROWS,
    connections: int | None = None,
    mode: str = "append",
) -> None:
    """Insert ``df`` into ``table`` at the JDBC ``url`` in batches.

    Every task opens its own connection and sends its partition in batches of
    ``batch_rows`` rows, so rows never pass through the driver.
    ``connections`` caps the number of concurrent connections by coalescing
    partitions; the JDBC driver jar must be on the executors' classpath.
    """
    out = df.coalesce(connections) if connections else df
    opts = {"batchsize": str(batch_rows), **(properties or {})}
    out.write.mode(mode).jdbc(url, table, properties=opts)
