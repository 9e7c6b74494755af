"""License notices in texts: by exact phrases, and by sharing most words with a known notice.

The second way is a set-similarity join between blocks of text and templates.  The words
of a template are ordered from the rarest in all documents to the commonest.  A block that
holds enough of them has to hold one of the first few, so only those are indexed.
Before words are compared, a pair is dropped if too few words are left in the block from
the first common one on.  No block that meets the threshold is missed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that name a license by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Customary notices of licenses, by family.  In one block only the best match of a family counts.
NOTICES = {
    "permissive": [
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
        ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
        ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
        ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ],
    "copyleft": [
        ("gpl-2", "GNU General Public License version 2"),
        ("gpl-3", "GNU General Public License version 3"),
        ("lgpl-2", "GNU Lesser General Public License version 2"),
        ("lgpl-3", "GNU Lesser General Public License version 3"),
        ("agpl-3", "GNU Affero General Public License version 3"),
        ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ],
    "creative commons": [
        ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
        ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
        ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
        ("cc-by-nd", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ],
    "public domain": [
        ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
        ("unlicense", "This is free and unencumbered software released into the public domain"),
    ],
}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Any stretch of up to 33 words lies in one of the blocks, which start every 32 words.
BLOCK_WORDS, BLOCK_STEP = 64, 32
CONTAINMENT = 0.9


def word_list(text: Column) -> Column:
    """Words of a text: runs of digits, letters a to z in lower case and characters beyond ASCII; null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), "")


def _template_words(notice: str) -> list[str]:
    return list(dict.fromkeys(w for w in re.split(BETWEEN, notice.translate(str.maketrans(UPPER, LOWER))) if w))


def _texts(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def notice_blocks(docs: DataFrame, notices: Mapping[str, list[tuple[str, str]]] = NOTICES, threshold: float = CONTAINMENT) -> DataFrame:
    """Every block of 64 words that holds at least ``threshold`` of a notice's different words.

    ``notices`` gives (label, text) pairs by family; each text has 33 words at most.
    Returns ``doc_id``, ``text_hash``, ``start`` (the block's first word, from 0), ``family``, ``label``,
    ``size`` (different words of the notice) and ``containment`` (their share in the block).
    """
    templates = [(family, label, _template_words(text)) for family, pairs in notices.items() for label, text in pairs]
    vocabulary = sorted({w for *_, words in templates for w in words})
    words = docs.select(F.col("doc_id"), F.xxhash64("text").alias("text_hash"), word_list(F.col("text")).alias("words"))
    counted = words.select(F.explode(F.array_intersect("words", _texts(vocabulary))).alias("word")).groupBy("word").count()
    texts_with = {r["word"]: r["count"] for r in counted.collect()}
    vocabulary.sort(key=lambda w: (texts_with.get(w, 0), w))

    index = []
    for family, label, chosen in templates:
        chosen.sort(key=vocabulary.index)
        need = math.ceil(threshold * len(chosen) - 1e-9)
        index.append((chosen[: len(chosen) - need + 1], family, label, chosen, need))
    least = min(need for *_, need in index)
    indexed = sorted({w for words, *_ in index for w in words})
    entries = F.array(*[F.struct(_texts(first).alias("words"), F.lit(family).alias("family"), F.lit(label).alias("label"),
                                 _texts(template).alias("template"), F.lit(need).alias("need")) for first, family, label, template, need in index])
    lookup = docs.sparkSession.range(1).select(F.inline(entries)).withColumn("word", F.explode("words")).drop("words")

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - BLOCK_STEP - 1, F.lit(0)), F.lit(BLOCK_STEP))
    blocks = words.where(F.arrays_overlap("words", _texts(indexed))).select(
        "doc_id", "text_hash", "words", F.explode(starts).alias("start")).select(
        "doc_id", "text_hash", "start",
        # In the vocabulary's order, from the rarest word.
        F.array_intersect(_texts(vocabulary), F.slice("words", F.col("start") + 1, F.lit(BLOCK_WORDS))).alias("block"))
    pairs = blocks.where(F.size("block") >= least).select("*", F.posexplode("block").alias("at", "word")).join(F.broadcast(lookup), "word")
    common = F.array_intersect("template", "block")
    return (pairs.where(F.size("block") - F.col("at") >= F.col("need"))
            .withColumn("common", common)
            # A pair is found once for each indexed word that it shares; the first one counts.
            .where((F.size("common") >= F.col("need")) & (F.get("common", F.lit(0)) == F.col("word")))
            .select("doc_id", "text_hash", "start", "family", "label", F.size("template").alias("size"),
                    (F.size("common") / F.size("template")).alias("containment")))


def _phrase_places(phrase: str) -> list[Column]:
    """How often ``phrase`` stands in the column ``spaced``, and its first and last start as word numbers (null without)."""
    between = phrase.split()
    wanted = "".join(f" {w} " for w in between)
    spaced, count = F.col("spaced"), lambda text, part: (F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)
    before = lambda text, part: count(F.substring(text, F.lit(1), F.instr(text, part) - 1), " ") / 2
    found = F.instr(spaced, wanted) > 0
    first = F.when(found, before(spaced, wanted))
    last = F.when(found, F.col("n_words") - len(between) - before(F.reverse(spaced), wanted[::-1]))
    return [x.cast("long") for x in (F.when(found, count(spaced, wanted)).otherwise(0), first, last)]


def scan_licenses(docs: DataFrame, notices: Mapping[str, list[tuple[str, str]]] = NOTICES, threshold: float = CONTAINMENT) -> DataFrame:
    """Licenses that each text names.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row for each
    row of ``docs``: ``doc_id``, ``n_words``, ``n_phrases`` (places where a phrase of
    ``PHRASES`` stands), ``first_word`` and ``last_word`` (their smallest and greatest start,
    words counted from 0; null without any), ``phrase_labels``, ``notice_labels`` (by
    :func:`notice_blocks`, for each block and family that of the best match) and ``score``: 1
    with a phrase, else the greatest containment of a notice, else 0.  A null or empty
    text has no words and no labels.  Repeated rows get equal results.
    """
    matches = notice_blocks(docs, notices, threshold).groupBy("doc_id", "text_hash", "start", "family").agg(
        F.max(F.struct("containment", "size", "label")).alias("best"))
    found = matches.groupBy("doc_id", "text_hash").agg(F.collect_set("best.label").alias("_labels"), F.max("best.containment").alias("_containment"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_list(F.col("text")).alias("words")).select(
        "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
        F.concat(F.lit(" "), F.array_join("words", "  "), F.lit(" ")).alias("spaced"))
    places = [F.struct(*[x.alias(n) for x, n in zip(_phrase_places(p), ("count", "first", "last"), strict=True)], F.lit(label).alias("label"))
              for p, label in PHRASES.items()]
    texts = texts.select("doc_id", "text_hash", "n_words", F.array(*places).alias("places")).alias("t")
    joined = texts.join(found.alias("f"), F.col("t.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("t.text_hash") == F.col("f.text_hash")), "left")
    named = F.filter("places", lambda p: p["count"] > 0)
    return joined.select(
        "t.doc_id", "n_words", F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + p["count"]).alias("n_phrases"),
        F.array_min(F.transform(named, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(named, lambda p: p["last"])).alias("last_word"),
        F.array_sort(F.array_distinct(F.transform(named, lambda p: p["label"]))).alias("phrase_labels"),
        F.array_sort(F.coalesce("_labels", F.array().cast("array<string>"))).alias("notice_labels"),
        F.when(F.size(named) > 0, 1.0).otherwise(F.coalesce("_containment", F.lit(0.0))).alias("score"))
