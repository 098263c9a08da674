import random
from base64 import b64decode

import pyarrow as pa
import pytest
import tiktoken

from cartera.llm.byte_pairs import BytePairModel, decode_byte_pairs, encode_byte_pairs, load_model, ranks_path
from cartera.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def library_model(path):
    with open(path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def library():
    return library_model(ranks_path())


def test_odd_texts_match_the_library(library):
    rng = random.Random(4)
    parts = ["a", "The", " ", "  ", "\n", "\t", "\x00", "\x1c", "\x85", "　", "é", "é", "梦", "😀", "࢏", "\U0001246f", "½", "'s", "'LL", "'", "ing", "12", "...", "<|endoftext|>"]
    texts = ["", " ", "   ", None, "\x00", " \x00", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(20_000))]
    texts += ["".join(rng.choices("aeinst ", k=300)) for _ in range(200)] + [" " * n + "x" for n in range(40)] + ["ab" * 50_000, "a" * 3001]
    model = load_model(ranks_path())
    got = model.encode(pa.array(texts))
    for text, ids in zip(texts, got.to_pylist(), strict=True):
        assert ids == library.encode_ordinary(text or ""), repr(text)
    assert model.decode(got) == [(t or "").encode() for t in texts]
    assert model.decode(got.slice(7, 5)) == [t.encode() for t in texts[7:12]]


def test_ranks_in_any_order_match_the_library(tmp_path):
    """Ranks that no training gives: merges may allow others of lower rank."""
    from base64 import b64encode

    rng = random.Random(5)
    for n in range(30):
        longer = sorted({bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)})
        rng.shuffle(longer)
        path = tmp_path / str(n)
        tokens = [bytes([b]) for b in range(256)] + longer
        path.write_text("\n".join(f"{b64encode(t).decode()} {i}" for i, t in enumerate(tokens)))
        texts = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(200)]
        library = library_model(path)
        assert BytePairModel(str(path)).encode(pa.array(texts)).to_pylist() == [library.encode_ordinary(t) for t in texts]


def test_documents_match_the_library(spark, sf001, library):
    documents = read_table(spark, sf001, "documents")
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    rows = decode_byte_pairs(encode_byte_pairs(documents, ranks_path()), ranks_path()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.content) == texts[r.doc_id].encode()


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "a b", 5), (1, "a b", 5), (2, None, 6), (None, "", 7)]
    found = encode_byte_pairs(spark.createDataFrame(rows, "doc_id long, text string, ids int"), ranks_path()).collect()
    assert sorted((r.doc_id or 0, len(r.ids)) for r in found) == [(0, 0), (1, 2), (1, 2), (2, 0)]
    assert encode_byte_pairs(spark.createDataFrame([], "doc_id long, text string"), ranks_path()).count() == 0
