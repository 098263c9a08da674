"""Many jobs against their DuckDB statements on random small tables.

The tables are made up for the test: few distinct values, so NULLs, repeats,
unknown codes, bad dates and ties are common.
"""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartera.plans import balances, customers as people, profiles, spending
from fixtures import CATEGORIAS_SCHEMA, CLIENTES_SCHEMA, RACHAS_SCHEMA, RETIROS_SCHEMA, TRANSACCIONES_SCHEMA
from helpers import assert_matches_sql

ids = st.sampled_from([1, 2, 3, None])
dates = st.sampled_from(["2023-01-31", "2023-02-28", "2023-03-31 00:00:00", "2023-04-30", "0", "2023/05/10", None])
money = st.sampled_from(["-5", "0", "299999.5", "300000", "1000000", "3000000", "5000000", None])

customer = st.tuples(st.sampled_from(["Ana", "ANA", None]), ids, st.sampled_from(["CC", "cc", None]),
                     st.sampled_from(["Oro", None]), st.sampled_from(["Debito"]), dates,
                     st.sampled_from(["Activa", "Açtiva", "inativa", None]))
purchase = st.tuples(ids, st.sampled_from([1, 2, None]), dates, st.sampled_from([10, 20, 99, None]),
                     st.sampled_from(["Aprobada", "APROBADA ", "Rechazada", None]), money)
category = st.tuples(st.sampled_from([10, 20, None]), st.sampled_from(["food", "food ", None]),
                     st.sampled_from(["Cali", None]), st.sampled_from(["Valle", None]))
balance = st.tuples(ids, dates, money)
leaving = st.tuples(ids, st.sampled_from(["2023-02-28", "2023-04-30", "2024-01-01", "0", None]))

JOBS = [
    (spending.top_categories_in_period, spending.TOP_CATEGORIES_IN_PERIOD_SQL),
    (spending.top_categories_by_amount, spending.TOP_CATEGORIES_BY_AMOUNT_SQL),
    (spending.monthly_category_spend, spending.MONTHLY_CATEGORY_SPEND_SQL),
    (spending.customer_purchases, spending.CUSTOMER_PURCHASES_SQL),
    (profiles.profile_tables, profiles.PROFILE_TABLES_SQL),
    (profiles.column_domains, profiles.COLUMN_DOMAINS_SQL),
    (profiles.value_ranges, profiles.VALUE_RANGES_SQL),
    (profiles.customer_names_per_id, profiles.CUSTOMER_NAMES_PER_ID_SQL),
    (profiles.names_per_id_doc_max, profiles.NAMES_PER_ID_DOC_MAX_SQL),
    (profiles.category_names_per_code_max, profiles.CATEGORY_NAMES_PER_CODE_MAX_SQL),
    (profiles.duplicate_transaction_ids, profiles.DUPLICATE_TRANSACTION_IDS_SQL),
    (profiles.balance_duplicates, profiles.BALANCE_DUPLICATES_SQL),
    (profiles.card_status_fixed, profiles.CARD_STATUS_FIXED_SQL),
    (people.balance_at_purchase, people.BALANCE_AT_PURCHASE_SQL),
    (balances.longest_streak, balances.LONGEST_STREAK_SQL),
    (balances.longest_streak_keep_active, balances.LONGEST_STREAK_KEEP_ACTIVE_SQL),
    (balances.complete_history, balances.COMPLETE_HISTORY_SQL),
    (balances.active_periods, balances.ACTIVE_PERIODS_SQL),
    (balances.balance_levels, balances.BALANCE_LEVELS_SQL),
    (balances.level_transitions, balances.LEVEL_TRANSITIONS_SQL),
    (balances.exits_by_level, balances.EXITS_BY_LEVEL_SQL),
]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(customer, min_size=1, max_size=6), st.lists(purchase, max_size=15), st.lists(category, max_size=4),
       st.lists(balance, min_size=1, max_size=15), st.lists(leaving, max_size=5))
def test_jobs_match_duckdb_on_random_tables(spark, customers, purchases, categories, rows, exits):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {
        "clientes": (customers, CLIENTES_SCHEMA, None),
        "transacciones": (purchases, TRANSACCIONES_SCHEMA, "valor_compra"),
        "categorias_consumo": (categories, CATEGORIAS_SCHEMA, None),
        "rachas": (rows, RACHAS_SCHEMA, "saldo"),
        "retiros": (exits, RETIROS_SCHEMA, None),
    }
    for name, (data, schema, money_col) in tables.items():
        text_schema = schema.replace("decimal(20,5)", "string")
        df = spark.createDataFrame(data, text_schema)
        if money_col:
            df = df.withColumn(money_col, df[money_col].cast("decimal(20,5)"))
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for job, sql in JOBS:
        assert_matches_sql(job(spark, folder), folder, sql)
