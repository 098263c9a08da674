import random
import tracemalloc

import pyarrow as pa

from cartera.llm.components import connected_components
from cartera.llm.near import _shingle_sets, near_duplicates


def shingles(text, n):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def brute_force(rows, n):
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(25):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.randint(1, 150))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(900)}"
            text = rng.choice([" ", "\n", "\t "]).join(copy)
            rows.append((rng.randrange(2) * 1000 + len(rows), text.upper() if rng.random() < 0.1 else text))
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, "one"), (5004, "One"), (5005, "É"), (5006, "é")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for n in (4, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df, n).collect()}
        assert got == brute_force(rows, n)


def test_every_two_rows_of_a_large_group_meet(spark):
    from pyspark.sql import functions as F

    from cartera.llm.components import block_pairs

    df = spark.range(50).withColumn("g", F.lit(1))
    parts = block_pairs(df, "g", "id", F.lit(4)).groupBy("part").agg(F.collect_set("id").alias("ids")).collect()
    met = {(a, b) for p in parts for a in p.ids for b in p.ids}
    assert len(met) == 2500 and max(len(p.ids) for p in parts) < 50


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (103, 102), (102, 101), (7, 7)]
    df = spark.createDataFrame(random.Random(1).sample(chain, len(chain)), "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 104), 100)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string, part int, size int")).count() == 0


def test_memory_for_shingles_does_not_follow_their_length():
    texts = pa.array([" ".join(f"w{i % 997}" for i in range(1000))] * 300)
    peaks = []
    for n in (1, 8):
        tracemalloc.start()
        _shingle_sets(texts, n)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.3 * peaks[0]
