import os
import random

import numpy as np
import pyarrow as pa
import pytest

from cartera.llm.toxicity import VOTERS, fit_toxicity, score_toxicity, toxicity_scores
from cartera.sources.tables import read_table


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    truth = read_table(spark, folder, "labels").select("doc_id", "toxic")
    rows = toxicity_scores(spark, folder).join(truth, "doc_id").where("held_out AND toxic IS NOT NULL").collect()
    caught = sum(r.predicted and r.toxic for r in rows)
    assert caught >= 0.85 * sum(r.toxic for r in rows)
    assert caught >= 0.95 * sum(r.predicted for r in rows)


def test_scores_are_chances(spark, data_root):
    """Held-out documents are as often toxic as their scores say."""
    folder = os.path.join(data_root, "sf0.1")
    truth = read_table(spark, folder, "labels").select("doc_id", "toxic")
    rows = toxicity_scores(spark, folder).join(truth, "doc_id").where("held_out AND toxic IS NOT NULL").toPandas()
    assert ((rows["score"] - rows["toxic"]) ** 2).mean() < 0.02
    for _, bin_ in rows.groupby((rows["score"] * 5).round()):
        assert len(bin_) < 20 or abs(bin_["score"].mean() - bin_["toxic"].mean()) < 0.1


def test_index_finds_the_nearest_of_all(spark, sf01):
    documents = read_table(spark, sf01, "documents")
    model = fit_toxicity(documents, read_table(spark, sf01, "labels"))
    index = model.postings
    dense = np.zeros((len(model.terms), len(model.votes)))
    term = np.repeat(np.arange(len(model.terms)), np.diff(index.starts[index.terms]))
    dense[term, index.examples] = index.weights
    texts = pa.array([r.text for r in documents.limit(300).collect()] + [None, "", "idiot"])
    for terms, weights in model.vectors(texts):
        cosines = weights @ dense[terms] + np.sqrt(max(1 - weights @ weights, 0)) * model.common
        order = np.argsort(-cosines)
        last = order[np.searchsorted(np.cumsum(model.votes[order]), VOTERS)]
        near = cosines >= cosines[last] - 1e-9
        weight = 1 / (np.maximum(1 - cosines[near], 0) + 0.02)
        share, _, cosine = model.score(terms, weights)
        assert abs(share - (weight @ model.toxic[near]) / (weight @ model.votes[near])) < 1e-6
        assert abs(cosine - min(cosines.max(), 1)) < 1e-6


@pytest.mark.parametrize("markers", [15, 60, 200])
def test_every_telling_word_counts(spark, markers):
    """Made-up texts: each marker word is in 20 toxic ones and in no clean one."""
    rng = random.Random(markers)
    plain = [f"w{i}" for i in range(3000)]
    texts = [(" ".join(rng.choices(plain, k=100)), 0) for _ in range(3000)]
    for i in range(markers * 25):
        words = rng.choices(plain, k=97) + [f"bad{i % markers}"] * 3
        texts.append((" ".join(rng.sample(words, 100)), 1))
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(8)
    learnt = documents.where("doc_id % 5 > 0").select("doc_id", "toxic")
    found = score_toxicity(documents, fit_toxicity(documents.drop("toxic"), learnt)).where("doc_id % 5 = 0 AND score >= 0.5")
    held_out = {i for i, _, toxic in rows if toxic and i % 5 == 0}
    caught = {r.doc_id for r in found.collect()}
    assert caught <= held_out and len(caught) >= 0.95 * len(held_out)


def test_odd_inputs(spark):
    # Made-up examples.
    texts = [(i, "you idiot fool" if i % 2 else "good day to you", "x") for i in range(40)] + [(90, None, None), (91, "", "")]
    documents = spark.createDataFrame(texts, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(90, None), (500, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(documents, fit_toxicity(documents, labels)).collect()}
    assert len(scores) == 42 and scores[1] > 0.9 and scores[2] < 0.1 and scores[90] == scores[91]
    assert fit_toxicity(documents, labels.where("toxic = 0")) is None
    assert score_toxicity(documents, None).where("score = 0").count() == 42
    assert score_toxicity(documents.limit(0), fit_toxicity(documents, labels)).count() == 0
