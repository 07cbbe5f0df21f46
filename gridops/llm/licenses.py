"""Licence scan: exact set-similarity join of text blocks with licence templates, natively in Spark.

A block is a run of as many words as the template has. It matches if it holds at least ``SHARE`` of
the template's distinct words, among them all that tell the licence from others (``NAMES``). Template
words are put in global order, rarest in the corpus first. A matching block must hold one of the template's first ``size - needed + 1`` words (prefix filter), so
only places near such a word are looked at, which most texts don't have at all. Around each place, the
words not rarer than the one found must suffice (positional filter), and only then are blocks compared
word by word (length filter: a block has the template's length). The filters lose no matching block.

Fixed phrases are found as well, at every place where their words stand consecutively.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.llm.statistics import bind

SHARE = 0.8
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrase and the label that it gives.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label and well-known wording of the licence or notice.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

# Words that tell a licence from others with the same wording; a block must hold those of its template.
NAMES = {"2", "apache", "cc", "general", "gnu", "mit", "mozilla", "nc"}


def template_words(text: str) -> list[str]:
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


def license_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, in lower case; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def word_order(docs: DataFrame, templates: list[tuple[str, str]], text: str = "text") -> list[str]:
    """All template words, those in the fewest documents first. The result is as small as the templates."""
    vocabulary = sorted({w for _, t in templates for w in template_words(t)})
    found = F.array_intersect(F.array(*map(F.lit, vocabulary)), license_words(F.col(text)))
    counts = {r["word"]: r["count"] for r in docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _literals(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _containment(words: Column, template: str, order: list[str], share: float) -> tuple[list[str], Column]:
    """The template's prefix words, and the largest share of it in any block near them (0 below ``share``)."""
    listed = template_words(template)
    length, ranked = len(listed), sorted(set(listed), key=order.index)
    needed = math.ceil(share * len(ranked) - 1e-9)
    prefix = ranked[: len(ranked) - needed + 1]
    part = lambda start, size: F.slice(words, F.greatest(start, F.lit(0)) + 1, size)
    common = lambda start, size, of: F.size(F.array_intersect(_literals(of), part(start, size)))
    enough = lambda i: reduce(lambda a, b: a | b, ((F.get(words, i) == w) & (common(i - length + 1, F.lit(2 * length - 1), ranked[n:]) >= needed) for n, w in enumerate(prefix)))
    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).isin(prefix))
    starts = F.array_distinct(F.flatten(F.transform(F.filter(places, enough), lambda i: F.sequence(F.greatest(i - length + 1, F.lit(0)), i))))
    names = [w for w in ranked if w in NAMES]
    named = F.filter(starts, lambda s: common(s, F.lit(length), names) == len(names)) if names else starts
    best = F.coalesce(F.array_max(F.transform(named, lambda s: common(s, F.lit(length), ranked))), F.lit(0))
    return prefix, bind(best, lambda b: F.when(b >= needed, b / F.lit(float(len(ranked)))).otherwise(0.0))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: list[tuple[str, str]] | None = None, share: float = SHARE) -> DataFrame:
    """One row per row of ``docs``: licence phrases and templates found in its whole text.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how many places hold a phrase, and their
    smallest and largest first word; ``base_labels`` and ``labels`` (templates too): distinct, sorted,
    comma-joined; ``score``: 1 with a phrase, else the largest containment of a template, 0 without any.
    Null and empty texts have no words and no labels. Repeated rows and null keys stay.
    """
    templates = TEMPLATES if templates is None else templates
    order = word_order(docs, templates, text)
    rows = docs.select(F.col(key).alias(key), license_words(F.col(text)).alias("words"))

    phrases = [(p.split(), label) for p, label in PHRASES.items()]
    stands = lambda p: lambda i: reduce(lambda a, b: a & b, (F.get(F.col("words"), i + n) == w for n, w in enumerate(p)))
    # The last word of a phrase is rarer than the first, so most texts are done after one look.
    rare = F.arrays_overlap("words", _literals(sorted({p[-1] for p, _ in phrases})))
    every = F.sequence(F.lit(0), F.size("words") - 1)
    hits = [F.when(rare, F.filter(every, stands(p))).otherwise(F.array().cast("array<int>")) for p, _ in phrases]

    found = [(label, *_containment(F.col("words"), t, order, share)) for label, t in templates]
    prefixes = sorted({w for _, prefix, _ in found for w in prefix})
    rows = rows.select(key, "words", F.array(*hits).alias("hits"), F.array_intersect(_literals(prefixes), F.col("words")).alias("near") if prefixes else F.array().cast("array<string>").alias("near"))
    scores = [F.when(F.arrays_overlap("near", _literals(prefix)), score).otherwise(0.0) for _, prefix, score in found]
    rows = rows.select(key, F.size("words").cast("long").alias("n_words"), F.flatten("hits").alias("places"), "hits", F.array(F.lit(0.0), *scores).alias("scores"))

    names = lambda labels, has: F.filter(F.array(*(F.when(has(i), F.lit(label)) for i, label in enumerate(labels))), lambda x: x.isNotNull())
    base = names([label for _, label in phrases], lambda i: F.size(F.get("hits", F.lit(i))) > 0)
    more = names([label for label, _ in templates], lambda i: F.get("scores", F.lit(i + 1)) > 0) if templates else F.array().cast("array<string>")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return rows.select(
        key,
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, more)).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.array_max("scores")).alias("score"),
    )
