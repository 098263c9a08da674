import hashlib
import random
import re

from cartera.llm import exact


def brute_force(rows):
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    groups = {}
    for i in sorted(texts):
        groups.setdefault(texts[i], []).append(i)
    return {
        i: (groups[t][0], len(groups[t]), groups[t][0] == i, hashlib.sha256(t.encode()).hexdigest())
        for i, t in texts.items()
    }


def check(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in exact.exact_duplicates(df).collect()}
    assert got == brute_force(rows)


def test_groups_match_equal_texts(spark, monkeypatch):
    monkeypatch.setattr(exact, "BLOCK_CHARS", 4)
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab ñ😀\n", k=rng.randint(0, 40))) for _ in range(40)]
    texts += ["aaaa" * n for n in range(1, 9)] + ["aaaa" * 8 + "b", "", " ", None, "a  b", "a\t\nb", "a b"]
    rows = list(enumerate(rng.choices(texts, k=200) + texts))
    rng.shuffle(rows)
    check(spark, rows)


def test_long_text_and_empty_table(spark):
    check(spark, [(3, "x y" * 9000), (2, "x  y" * 9000), (5, "x y" * 8999 + "x z")])
    df = spark.createDataFrame([], "doc_id long, text string, name int, n int")
    assert exact.exact_duplicates(df).count() == 0
