"""Finding licence notices in documents.

Templates are short notices and opening sentences of licence texts, as word
sequences.  An index holds, for the two words of each template that the fewest
documents contain, where in the template they stand.  Where both occur in a
document at the right distance, a notice may begin; the template's key phrase
must then stand there word by word.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.sources.tables import read_table


class Template(NamedTuple):
    """A notice; ``key`` is the part of ``text`` that must stand word by word."""

    label: str
    text: str
    key: str
    base: bool = False


# Short notices count every place they stand at; they are their own key phrase.
NOTICES = [
    Template("mit", "under the mit license", "under the mit license", True),
    Template("apache-2", "apache license version 2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", "cc by nc", True),
    Template("cc-by-sa", "cc by sa", "cc by sa"),
    Template("cc-by-nd", "cc by nd", "cc by nd"),
    Template("gpl", "gnu general public license", "gnu general public license"),
    Template("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license", "gnu affero general public license"),
    Template("mpl-2", "mozilla public license version 2", "mozilla public license version 2"),
    Template("bsd", "under the bsd license", "under the bsd license"),
]
# Sentences of the licences' own texts.
SENTENCES = [
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files",
        "granted free of charge to any person obtaining a copy",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted",
        "distribute this software for any purpose with or without fee",
    ),
    Template(
        "cc-by",
        "this work is licensed under a creative commons attribution 4 0 international license",
        "creative commons attribution 4 0 international license",
    ),
]
TEMPLATES = NOTICES + SENTENCES
# Words of each template that the index holds.
INDEXED_WORDS = 2
# Low bits of a place that hold the template's number; the others are its start.
TEMPLATE_BITS = 16


def licence_words(text: Column) -> Column:
    """Words of ASCII letters and digits and any other characters, A-Z lower-cased."""
    # The Kelvin sign would become an ASCII letter.
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("Ⓚ")))
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def _rare_words(documents: DataFrame, templates: list[Template]) -> list[list[int]]:
    """Positions of each template's rarest words, by documents that hold them."""
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    held = F.array_intersect(licence_words(F.col("text")), F.lit(vocabulary))
    counted = documents.select(F.explode(held).alias("word")).groupBy("word").count()
    frequency = {r.word: r["count"] for r in counted.collect()}  # one row per template word at most

    def rarest(template: Template) -> list[int]:
        words = template.text.split()
        start = _key_start(template)
        inside = range(start, start + len(template.key.split()))
        return sorted(inside, key=lambda i: (frequency.get(words[i], 0), words[i], i))[:INDEXED_WORDS]

    return [rarest(t) for t in templates]


def _key_start(template: Template) -> int:
    """The word of the template's text that its key phrase begins at."""
    before = f" {template.text} ".index(f" {template.key} ")
    return template.text[:before].count(" ")


def _constant_map(entries: dict[str, Column]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), v) for k, v in sorted(entries.items())))


def find_licences(documents: DataFrame, templates: list[Template] | None = None) -> DataFrame:
    """Find the places where licence notices stand.

    Returns ``doc_id, n_words`` and ``places``: an array of ``start`` (the
    first word, from 0), ``label, base`` and ``share`` (of the template's words
    that stand in their places), sorted.  NULL and empty texts have none.
    """
    templates = templates or TEMPLATES
    rare = _rare_words(documents, templates)

    def postings(rank: int) -> dict[str, list[tuple[int, int]]]:
        found: dict[str, list[tuple[int, int]]] = {}
        for number, (template, positions) in enumerate(zip(templates, rare, strict=True)):
            found.setdefault(template.text.split()[positions[rank]], []).append((number, positions[rank]))
        return found

    def starts(rank: int) -> Column:
        """Where templates would begin, judged by their rarest words of a rank.

        Start and template are packed into one number, which Spark hashes; arrays
        of structs would be compared pair by pair.
        """
        index = postings(rank)
        entry = lambda n, at: F.lit(n - (at << TEMPLATE_BITS))
        lookup = _constant_map({w: F.array(*(entry(*e) for e in entries)) for w, entries in index.items()})
        hits = F.filter("rare", lambda h: h["word"].isin(list(index)))
        return F.flatten(
            F.transform(
                hits,
                lambda h: F.transform(lookup[h["word"]], lambda e: F.shiftleft(h["at"].cast("long"), TEMPLATE_BITS) + e),
            )
        )

    indexed = sorted({t.text.split()[i] for t, positions in zip(templates, rare, strict=True) for i in positions})
    placed = F.transform("words", lambda w, i: F.struct(F.when(w.isin(indexed), w).alias("word"), i.alias("at")))
    rows = documents.select("doc_id", licence_words(F.col("text")).alias("words")).select(
        "doc_id",
        "words",
        F.when(F.arrays_overlap("words", F.lit(indexed)), F.filter(placed, lambda h: h["word"].isNotNull()))
        .otherwise(F.array().cast("array<struct<word:string,at:int>>"))
        .alias("rare"),
    )
    aligned = F.array_distinct(starts(0))
    for rank in range(1, INDEXED_WORDS):
        aligned = F.array_intersect(aligned, starts(rank))

    details = F.array(
        *(
            F.struct(
                F.lit(t.label).alias("label"),
                F.lit(t.base).alias("base"),
                F.lit(t.text.split()).alias("text"),
                F.lit(t.key.split()).alias("key"),
                F.lit(_key_start(t)).alias("key_at"),
            )
            for t in templates
        )
    )
    run = lambda start, n: F.transform(F.sequence(start, start + n - 1), lambda i: F.get("words", i))

    start = lambda found: F.shiftright(found, TEMPLATE_BITS).cast("int")
    template_of = lambda found: F.get(details, found.bitwiseAND(F.lit((1 << TEMPLATE_BITS) - 1)).cast("int"))

    def place(found: Column) -> Column:
        template = template_of(found)
        equal = F.zip_with(
            run(start(found), F.size(template["text"])), template["text"], lambda a, b: F.coalesce(a == b, F.lit(False))
        )
        return F.struct(
            start(found).alias("start"),
            template["label"].alias("label"),
            template["base"].alias("base"),
            (F.size(F.filter(equal, lambda e: e)) / F.size(template["text"])).alias("share"),
        )

    def has_key(found: Column) -> Column:
        template = template_of(found)
        return run(start(found) + template["key_at"], F.size(template["key"])) == template["key"]

    return rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.array_sort(F.transform(F.filter(aligned, has_key), place)).alias("places"),
    )


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of every document.

    ``n_base, first_word, last_word`` and ``base_labels`` tell of the notices
    "under the MIT license", "Apache license version 2" and "CC BY-NC";
    ``labels`` has those of all templates and ``score`` is the largest share of
    a template found.
    """
    found = find_licences(read_table(spark, sf_dir, "documents"))
    base = F.filter("places", lambda p: p["base"])
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(base, lambda p: p["start"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names(base).alias("base_labels"),
        names(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )
