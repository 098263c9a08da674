import os
import random
import re

import pyarrow as pa

from cartera.llm import leaks
from cartera.llm.leaks import benchmark_leaks, common_words, find_leaks
from cartera.sources.tables import read_table


def test_common_words_match_the_table_method():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (rng.choices("abcde", k=rng.randint(0, 30)) for _ in "xy")
        row = [0] * (len(b) + 1)
        for x in a:
            above = row[:]
            for j, y in enumerate(b, 1):
                row[j] = above[j - 1] + 1 if x == y else max(above[j], row[j - 1])
        assert common_words(a, b) == row[-1]


def test_every_copied_item_is_found_and_nothing_else(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    plain = lambda t: " ".join("".join(re.findall(r"[^\W_]+", w.lower())) for w in (t or "").split())
    items = {r.item_id: f" {plain(r.text)} " for r in read_table(spark, folder, "benchmark").collect()}
    texts = {r.doc_id: f" {plain(r.text)} " for r in read_table(spark, folder, "documents").collect()}
    copied = {(d, i) for i, item in items.items() for d, text in texts.items() if item in text}
    found = {(r.doc_id, r.item_id): r.share for r in benchmark_leaks(spark, folder).collect()}
    assert len(copied) > 100 and copied <= set(found)
    assert len(set(found) - copied) <= 0.02 * len(copied), set(found) - copied


def test_reworded_items(spark):
    # A made-up question, and texts that repeat or reword it.
    question = "Which river flows through the old capital before it reaches the northern sea? The answer is the Blue Talva."
    filler = " ".join(f"word{i}" for i in range(200))
    texts = [
        f"{filler} {question.upper()} {filler}",
        f"{filler} Which long river flows past the old capital before it at last reaches a northern sea? The answer is the Blue Talva. {filler}",
        f"{filler} Which river flows through the old capital? {filler}",
        filler,
        None,
        "",
        *(f"the {filler} is the old {i}" for i in range(40)),
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()} == {(0, 7), (1, 7)}
    assert find_leaks(documents, benchmark.where("item_id > 7")).count() == 0
    assert find_leaks(documents.limit(0), benchmark).count() == 0


def test_every_copy_from_a_large_benchmark_is_found(spark):
    # Made-up items of random words, each copied into a document of its own.
    rng = random.Random(3)
    items = [" ".join(f"w{int(6000 * rng.random() ** 2)}" for _ in range(32)) for _ in range(1200)]
    filler = lambda: " ".join(f"x{rng.randrange(5000)}" for _ in range(32))
    documents = spark.createDataFrame([(i, f"{filler()} {t} {filler()}") for i, t in enumerate(items)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()}
    assert found == {(i, i) for i in range(len(items))}


def test_reworded_and_short_items_are_found_in_any_number_of_documents(spark, monkeypatch):
    # Made-up items of common and rare words; a third of the words is replaced, the answer is not.
    rng = random.Random(4)
    common = [f"c{i}" for i in range(30)]
    items = [[rng.choice(common) if rng.random() < 0.5 else f"w{rng.randrange(3000)}" for _ in range(n % 45 + 10)] for n in range(150)]
    texts = []
    for item in items:
        text = list(item)
        for place in rng.sample(range(len(item) - 4), int(0.33 * len(item))):
            text[place] = f"x{rng.randrange(10**6)}"
        filler = [[f"y{rng.randrange(10**6)}" for _ in range(rng.randrange(20, 60))] for _ in "ab"]
        texts.append(" ".join(filler[0] + text + filler[1]))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    count = leaks._document_counts
    for times in (1, 10**5):

        def counted(vocabulary, times=times):
            """Counts as if so many times more documents had none but the common words."""

            def run(batches):
                for batch in count(vocabulary)(batches):
                    words = batch["word"].to_pylist()
                    often = [w == len(vocabulary) or vocabulary[w].as_py() in common for w in words]
                    n = [n * times if o else n for n, o in zip(batch["n"].to_pylist(), often, strict=True)]
                    yield pa.RecordBatch.from_arrays([batch["word"], pa.array(n, pa.int64())], ["word", "n"])

            return run

        monkeypatch.setattr(leaks, "_document_counts", counted)
        found = {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()}
        assert {(i, i) for i in range(len(items))} <= found
