import hashlib
import hmac
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from cartera.operators import customers as ops
from cartera.operators.sharing import keyed_hash
from cartera.plans import customers
from helpers import assert_matches_sql, assert_same_rows

JOBS = [
    (customers.customer_master, customers.CUSTOMER_MASTER_SQL),
    (customers.category_affinity, customers.CATEGORY_AFFINITY_SQL),
    (customers.unusual_purchases, customers.UNUSUAL_PURCHASES_SQL),
    (customers.balance_at_purchase, customers.BALANCE_AT_PURCHASE_SQL),
    (customers.debt_after_exit, customers.DEBT_AFTER_EXIT_SQL),
    (customers.customer_survival, customers.CUSTOMER_SURVIVAL_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_their_statements(spark, sf001, job, sql):
    df = job(spark, sf001)
    assert df.count() > 0
    assert_matches_sql(df, sf001, sql)


def test_most_frequent_name_wins(spark):
    rows = [("Eva", 1, "cc", "Oro", None, "2020-01-02", "açtiva "), ("Eva", 1, " CC", "Joven", None, "0", None),
            ("Ana", 1, "CC", "Oro", None, None, "Activa"), ("Ana", 1, "CC", "Oro", None, None, "Activa"),
            (None, 1, "CC", "Black", None, None, "Inactiva"), ("Leo", 1, None, None, None, None, None),
            ("Nadie", None, "CC", None, None, None, None)]
    schema = ("nombre string, identificacion long, tipo_documento string, clasificacion string, "
              "tipo_tarjeta string, fecha_apertura_tarjeta string, estado_tarjeta string")
    assert_same_rows(ops.customer_master(spark.createDataFrame(rows, schema)),
                     [(1, "cc", "Eva", 4, 2, date(2020, 1, 2)), (1, None, "Leo", 1, 0, None)])


@pytest.mark.parametrize("amounts, median", [([1] * 9 + [20], 1), ([1] * 9 + [21], 1), (list(range(1, 11)) + [150], 6),
                                             (list(range(1, 10)) + [500], 5), ([5] * 8 + [5000], None)])
def test_purchases_are_unusual_above_the_lower_median(spark, amounts, median):
    rows = [(7, i, "2023-01-01", 1, " APROBADA", Decimal(a)) for i, a in enumerate(amounts)]
    schema = ("identificacion long, id_transaccion long, fecha_transaccion string, codigo_categoria long, "
              "estado string, valor_compra decimal(20,5)")
    expected = [(*r, Decimal(median)) for r in rows if median and r[5] > 20 * median]
    assert_same_rows(ops.unusual_purchases(spark.createDataFrame(rows + rows[:3], schema)), expected)


def test_pseudonyms_keep_the_counts_and_need_the_secret(spark, sf001):
    # Made-up secrets, for this test only.
    one = customers.pseudonymize_tables(spark, sf001, secret="uno").collect()
    assert "nombre" not in spark.table("compartir_clientes").columns
    assert spark.table("compartir_clientes").where("length(identificacion) != 64").count() == 0
    two = customers.pseudonymize_tables(spark, sf001, secret="dos").collect()
    assert Counter(r[1:] for r in one) == Counter(r[1:] for r in two)
    assert not {r[0] for r in one} & {r[0] for r in two}
    per_id = Counter()
    for t in customers.SHARED_TABLES:
        for r in customers.read_table(spark, sf001, t).where("identificacion IS NOT NULL").groupBy("identificacion").count().collect():
            per_id[r[0], t] = r[1]
    ids = {i for i, _ in per_id}
    assert Counter(r[1:] for r in one) == Counter(tuple(per_id[i, t] for t in customers.SHARED_TABLES) for i in ids)


@pytest.mark.parametrize("secret", ["clave", "larga" * 20])
def test_keyed_hash_is_hmac(spark, secret):
    got = spark.createDataFrame([(42,), (None,)], "id long").select(keyed_hash("id", secret)).collect()
    assert [r[0] for r in got] == [hmac.new(secret.encode(), b"42", hashlib.sha256).hexdigest(), None]
