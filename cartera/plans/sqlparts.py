"""Building blocks for the DuckDB statements that state, independently of the
Spark plans, what several jobs return.  Each statement reads views named like
the stored tables."""

# A date as yyyy-MM-dd, optionally followed by one space and HH:mm:ss.
ISO_DATE_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"


def parse_date_sql(col: str) -> str:
    """DuckDB expression reading ``col`` as an ISO date with optional time."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{ISO_DATE_REGEX}') "
        f"THEN CAST(try_strptime({col}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS DATE) END)"
    )


def level_sql(col: str) -> str:
    """DuckDB expression for the balance level of ``col``."""
    return (
        f"(CASE WHEN {col} >= 5000000 THEN 'N4' WHEN {col} >= 3000000 THEN 'N3' "
        f"WHEN {col} >= 1000000 THEN 'N2' WHEN {col} >= 300000 THEN 'N1' ELSE 'N0' END)"
    )
