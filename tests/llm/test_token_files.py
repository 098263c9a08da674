import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartera.llm.token_files import read_token_files, write_token_files
from cartera.sources.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def check(df, library, folder):
    texts = {r.doc_id: r.text or "" for r in df.collect()}
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(write_token_files(df, PATH, folder)).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = [*library.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        assert got.pop(doc_id) == (start, ids), repr(texts[doc_id][:200])
        start += len(ids)
    assert not got


def test_odd_texts_match_the_library(spark, library, tmp_path):
    rng = random.Random(9)
    parts = ["a", "The", " ", "  ", "\n", "\x00", "É", "é", "ß", "ÿ", "×", "µ", "ª", "Σ", "ΑΣ", "İ", "梦", "😀", "<|endoftext|>", "<|", "'s", "'", "it's", "12", ".", ",,", "_", "$$$", "&&&", "\x85", "\xa0", "\x1c", "ǅ", "²", "-", "K"]
    rows = [(i * 7 % 3001, "".join(rng.choices(parts, k=rng.randint(0, 12)))) for i in range(3000)] + [(4000, None), (-5, "x " * 50_000)]
    check(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), library, str(tmp_path / "new"))


def test_documents_match_the_library(spark, sf001, library, tmp_path):
    check(read_table(spark, sf001, "documents"), library, f"file://{tmp_path}")


def test_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "doc_id long, text string, base long")
    assert read_token_files(write_token_files(df, PATH, str(tmp_path))).count() == 0
