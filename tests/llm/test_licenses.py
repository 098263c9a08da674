import random
import re

import pytest

from cartera.llm.licenses import NOTICES, TEMPLATES, _key_start, find_licences

# Made-up texts around real notices.
WORDS = ["the", "under", "mit", "license", "cc", "by", "nc", "apache", "version", "2", "é2", "of", "gnu", "public"]


def test_short_notices_match_a_plain_search(spark):
    rng = random.Random(4)
    pieces = WORDS + [n.text for n in NOTICES]
    rows = [(i, rng.choice([" ", ", ", "-\n"]).join(rng.choices(pieces, k=rng.randint(0, 40)))) for i in range(300)]
    rows = [(i, t.upper() if i % 3 == 0 else t) for i, t in rows] + [(900, None), (901, ""), (902, "cc by nc cc by nc"), (903, "Kit")]
    want = {}
    for i, t in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        found = sorted(
            (p, n.label) for n in NOTICES for p in range(len(words)) if words[p : p + len(n.text.split())] == n.text.split()
        )
        want[i] = (len(words), found)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_words, [(p.start, p.label) for p in r.places]) for r in find_licences(df, NOTICES).collect()}
    assert got == want


def test_altered_sentence_keeps_its_label(spark):
    text = (
        "x Permission is hereby granted, free of charge, to any person obtaining a copy of these programs. "
        "Redistribution and use in binary forms."
    )
    row = find_licences(spark.createDataFrame([(1, text, "a")], "doc_id long, text string, words string")).first()
    assert [(p.start, p.label) for p in row.places] == [(1, "mit")]
    assert row.places[0].share == pytest.approx(14 / 20)


def test_very_long_text_of_notices(spark):
    """Five megabytes of notices: time must not grow with the square of them."""
    notice = "This is released under the MIT license, not CC BY-NC. "
    row = find_licences(spark.createDataFrame([(1, notice * 95_000)], "doc_id long, text string")).selectExpr(
        "n_words", "size(places) AS places", "size(array_distinct(places.start)) AS starts"
    ).first()
    assert tuple(row) == (11 * 95_000, 2 * 95_000, 2 * 95_000)


def test_templates_hold_their_key_phrases(spark):
    for t in TEMPLATES:
        at, key = _key_start(t), t.key.split()
        assert t.text.split()[at : at + len(key)] == key
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
