"""Run one job over a folder of stored tables and write its result.

    python -m cartera top_categories --tables /data/extracts --out /data/out/top
    spark-submit --py-files cartera.zip cartera/__main__.py longest_streak --tables ... --out ...

The result is written as Parquet (overwriting ``--out``) by the executors.
"""

from __future__ import annotations

import argparse

from cartera.plans import balances, customers, exercises, profiles, sheets, spending
from cartera.session import build_session

# Jobs that read a folder of tables and return a result frame, by name.
JOBS = {
    name: getattr(module, name)
    for module, names in (
        (spending, ["top_categories", "top_categories_in_period", "top_categories_rank_equals",
                    "top_categories_rank_at_least", "top_categories_by_amount", "monthly_category_spend", "category_counts",
                    "customer_purchases", "purchases_with_category"]),
        (balances, ["longest_streak", "longest_streak_keep_active", "longest_streak_as_of", "complete_history",
                    "balance_streaks", "ranked_runs", "level_changes", "run_labels", "level_transitions", "exits_by_level",
                    "active_periods", "balance_calendar", "balance_first_seen", "balance_levels", "exit_dates",
                    "period_grid", "parse_cutoff_dates"]),
        (profiles, ["profile_tables", "approx_profile_tables", "null_profile", "column_domains", "value_ranges",
                    "customer_names_per_id", "names_per_id_doc_max", "category_names_per_code_max",
                    "transaction_id_uniqueness", "approx_transaction_id_uniqueness", "describe_tables",
                    "doc_type_domain_lower", "card_status_fixed", "duplicate_transaction_ids",
                    "balance_duplicates"]),
        (sheets, ["null_tokens_to_null", "scrub_delimiter", "infer_column_types"]),
        (exercises, ["customer_overview"]),
        (customers, ["category_affinity", "unusual_purchases", "customer_survival"]),
    )
    for name in names
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartera", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    JOBS[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
