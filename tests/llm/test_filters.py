import random
import re
from itertools import permutations

from cartera.llm.filters import filter_interaction
from cartera.sources.tables import read_table


def failing(rows):
    first, failed = {}, {}
    for doc_id, text, _ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[doc_id] = {
            name
            for name, fails in {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": re.search(r"[#$%&*|]", text),
                "E": text in first,
            }.items()
            if fails
        }
        first.setdefault(text, doc_id)
    return failed


def brute_force(rows, labels):
    failed = failing(rows)
    good, toxic = ({i for i, *marks in labels if marks[at] == 1} for at in (0, 1))
    want = {}
    for part in {lang or "" for *_, lang in rows}:
        ids = {i for i, _, lang in rows if (lang or "") == part}
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                out = {i for i in left if name in failed[i]}
                every = {i for i in ids if name in failed[i]}
                only = sum(failed[i] == {name} for i in ids)
                left -= out
                shapley[name] += len(out)
                want[part, "".join(order), step] = [len(left), len(out), len(every) - len(out), only, len(out & good), len(out & toxic)]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return want


def check(documents, labels, rows, marks):
    found = filter_interaction(documents, labels).collect()
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in found}
    assert len(got) == len(found)
    assert got == brute_force(rows, marks)


def test_small_texts_match_plain_filters(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " ", "A", "\x1ca b", "a b" * 20_000]
    for n in (50, 99, 100, 101, 150):
        for pool in (words, words[: n // 2], [*words[:90], "ÀÉ", "LOUD" * 9], [*words, "50%"]):
            texts += ["\n".join(rng.sample(pool, n)) if len(pool) >= n else " ".join(rng.choices(pool, k=n))]
    rows = [(i, rng.choice(texts), rng.choice(["en", "es", None, ""])) for i in range(300)] + [(900, "only", "xx")]
    marks = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in rng.sample(range(400), 200)]
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, next string, good int")
    check(documents, spark.createDataFrame(marks, "doc_id long, quality int, toxic int"), rows, marks)


def test_documents_match_plain_filters(spark, sf001):
    documents, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    rows = [(r.doc_id, r.text, r.lang) for r in documents.collect()]
    check(documents, labels, rows, [(r.doc_id, r.quality, r.toxic) for r in labels.collect()])


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interaction(documents, labels).count() == 0
    rows = [(1, "#", None), (2, "#", None)]
    check(spark.createDataFrame(rows, documents.schema), labels, rows, [])
