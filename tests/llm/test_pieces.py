import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from cartera.llm.pieces import decode_pieces, encode_pieces, load_model, model_path
from cartera.sources.tables import read_table


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=model_path())


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_odd_texts_match_the_library(library):
    rng = random.Random(8)
    parts = ["a", "the", " ", "  ", "▁", "\n", "\t", "\x00", "é", "é", "梦", "😀", "\U000e0001", "<s>", "</s>", "<0x41>", "ing", "''", "//", "0", "aaaa", "ﬁ", "　"]
    texts = ["", " ", "   ", None, "▁", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(4000))]
    texts += ["".join(rng.choices("aeinst ", k=300)) for _ in range(100)] + [" " * n + "x" for n in range(40)] + ["ab" * 50_000]
    model = load_model(model_path())
    got = model.encode(pa.array(texts))
    for text, ids in zip(texts, got, strict=True):
        want = library.encode(text or "", add_bos=True, add_eos=True)
        assert ids == packed(want), repr(text)
    assert model.decode(got) == [library.decode(np.frombuffer(i, "<u4").tolist()) for i in got]
    broken = [[1, *rng.choices([*range(3, 259), 300, 28705], k=5), 2] for _ in range(2000)]
    assert model.decode([packed(i) for i in broken]) == [library.decode(i) for i in broken]


def test_documents_match_the_library(spark, sf001, library):
    documents = read_table(spark, sf001, "documents")
    texts = {r.doc_id: r.text for r in documents.collect()}
    rows = decode_pieces(encode_pieces(documents, model_path()), model_path()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert bytes(r.ids) == packed(library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True))
        assert r.text == library.decode(np.frombuffer(r.ids, "<u4").tolist())


def test_empty_table(spark):
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string, ids int"), model_path()).count() == 0
