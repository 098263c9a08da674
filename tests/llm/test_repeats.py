import hashlib
import random

from cartera.llm.repeats import remove_repeats


def brute_force(rows, width):
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][p : p + width]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for p in range(len(w) - width + 1):
            if first[tuple(w[p : p + width])] < i:
                gone.update(range(p, p + width))
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def result(df):
    return {
        r.doc_id: (
            r.n_words,
            r.n_removed,
            r.words_sha256 if r.kept_text is None else hashlib.sha256(r.kept_text.encode()).hexdigest(),
        )
        for r in df.collect()
    }


def test_matches_a_brute_force_search(spark):
    rng = random.Random(3)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(5, 40))) for _ in range(12)]
    rows = [(i, rng.choice([" ", "\n", "\t\x0b "]).join(rng.choices(passages, k=rng.randint(0, 5)))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, "   \n"), (903, "aa " * 60), (904, "aa " * 61), (905, "ü ñ " * 30)]
    rows += [(906 + i, rows[5][1]) for i in range(4)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for width, shortest in ((8, 4), (10, 5), (50, 25), (32, 4), (51, 6), (7, 25)):
        assert result(remove_repeats(df, width, shortest)) == brute_force(rows, width)


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([], "doc_id long, text string, starts string, n_words int, first_id int")
    assert remove_repeats(df).count() == 0
    df = spark.createDataFrame([(1, "a b", "x", None, 1)], df.schema)
    assert remove_repeats(df).first().n_words == 2
