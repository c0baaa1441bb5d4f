"""License scans as an exact set-similarity join of text blocks with templates.

A block meets a template when it holds enough of the template's distinct words.
Words are ordered by the number of documents that hold them, rarest first. A
block that misses all of a template's first words (its prefix) cannot hold
enough of it, so only places of prefix words lead to candidates. A candidate is
dropped when the words left in the template or in the block are too few;
the others are compared in full. Short phrases, whose words must stand in order,
are found by their rarest word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.words import bind

#: What stands between words of lower-case text.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.85
#: Phrases that name a license.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Sentences of well-known licenses and of the notices that refer to them.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "the person who associated a work with this deed has dedicated the work to the public domain": "cc0",
    "licensed under a creative commons attribution license": "cc-by",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
}


def license_words(text: Column) -> Column:
    """Runs of letters and digits with A-Z in lower case; characters outside ASCII count as letters."""
    text = F.coalesce(text, F.lit(""))
    # Lower-casing whole texts is quicker, but would also change letters outside ASCII.
    small = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    # Splitting at gaps takes less time than extracting words; a gap at either end leaves an empty one.
    return F.array_remove(F.split(small, GAP), "")


@dataclass(frozen=True)
class Template:
    """Words of a phrase or notice, and of its distinct words the number that a block must hold."""

    label: str
    words: tuple[str, ...]
    needed: int

    @classmethod
    def read(cls, text: str, label: str, share: float) -> Template:
        words = tuple(text.split())
        return cls(label, words, math.ceil(share * len(set(words))))

    def ordered(self, seen: dict[str, int]) -> list[str]:
        """Its distinct words, rarest first."""
        return sorted(set(self.words), key=lambda w: (seen.get(w, 0), w))

    def prefix(self, seen: dict[str, int]) -> list[str]:
        """Words of which every block that meets the template holds one."""
        return self.ordered(seen)[: len(set(self.words)) - self.needed + 1]


def _literal(values: list, kind: str) -> Column:
    """A constant array; an empty one keeps its type."""
    return F.array(*[v if isinstance(v, Column) else F.lit(v) for v in values]).cast(f"array<{kind}>")


def _index(entries: list[tuple[str, int, int]]) -> Column:
    """``word -> [(template, at)]`` as a constant map."""
    words = sorted({w for w, *_ in entries})
    pairs = [F.struct(F.lit(w), _literal([F.struct(F.lit(t).alias("t"), F.lit(at).alias("at")) for word, t, at in entries if word == w], "struct<t:int,at:int>")) for w in words]
    return F.map_from_entries(_literal(pairs, "struct<word:string,found:array<struct<t:int,at:int>>>"))


def _fetched(index: Column, word: Column) -> Column:
    return F.coalesce(F.try_element_at(index, word), F.array().cast("array<struct<t:int,at:int>>"))


def phrase_places(words: Column, hits: Column, phrases: list[Template], seen: dict[str, int]) -> Column:
    """``(t, start)`` of every place where the words of a phrase stand in order."""
    rarest = [p.prefix(seen)[0] for p in phrases]
    index = _index([(word, t, p.words.index(word)) for t, (p, word) in enumerate(zip(phrases, rarest, strict=True))])
    texts = _literal([_literal(list(p.words), "string") for p in phrases], "array<string>")

    def at_hit(i: Column) -> Column:
        starts = F.transform(_fetched(index, F.get(words, i)), lambda e: F.struct(e["t"].alias("t"), (i - e["at"]).alias("start")))
        stands = lambda p: (p["start"] >= 0) & (F.slice(words, F.greatest(p["start"], F.lit(0)) + 1, F.size(F.get(texts, p["t"]))) == F.get(texts, p["t"]))
        return F.filter(starts, stands)

    return F.flatten(F.transform(hits, at_hit))


def notice_blocks(words: Column, hits: Column, notices: list[Template], seen: dict[str, int]) -> Column:
    """``(t, share)`` of every block that meets a notice.

    Blocks are twice as long as the notice and start at every multiple of its
    length, so each passage of that length lies in one."""
    index = _index([(word, t, at) for t, n in enumerate(notices) for at, word in enumerate(n.prefix(seen))])
    about = _literal(
        [F.struct(_literal(n.ordered(seen), "string").alias("set"), F.lit(len(n.words)).alias("n"), F.lit(n.needed).alias("needed")) for n in notices], "struct<set:array<string>,n:int,needed:int>"
    )

    def at_hit(i: Column) -> Column:
        def blocks(e: Column) -> Column:
            of = F.get(about, e["t"])
            last = F.floor(i / of["n"]).cast("int")
            found = F.transform(F.sequence(F.greatest(last - 1, F.lit(0)), last), lambda b: F.struct(e["t"].alias("t"), (b * of["n"]).alias("start")))
            held = lambda b: F.least(2 * of["n"], F.size(words) - b["start"])
            # the hit itself, and what can still follow it in the template and in the block
            return F.filter(found, lambda b: 1 + F.least(F.size(of["set"]) - e["at"] - 1, held(b) - 1) >= of["needed"])

        return F.flatten(F.transform(_fetched(index, F.get(words, i)), blocks))

    def compared(b: Column) -> Column:
        of = F.get(about, b["t"])
        return bind(F.size(F.array_intersect(of["set"], F.slice(words, b["start"] + 1, 2 * of["n"]))), lambda n: F.struct(b["t"].alias("t"), F.when(n >= of["needed"], n / F.size(of["set"])).alias("share")))

    candidates = F.array_distinct(F.flatten(F.transform(hits, at_hit)))
    return F.filter(F.transform(candidates, compared), lambda b: b["share"].isNotNull())


def held_words(rows: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``word``: each word of the vocabulary that a text holds, once a text; NULL for a text without any.

    Leaving such texts out would need a filter that splits every text into words once more."""
    return rows.select(F.explode_outer(F.array_intersect(_literal(vocabulary, "string"), "words")).alias("word"))


def scan_licenses(
    documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Licenses that every document names or quotes.

    ``phrases`` and ``notices`` map lower-case words to a label. Returns one row
    per input row: ``id_col``, ``n_words``, ``n_base`` (places where a phrase's
    words stand in order), ``first_word`` and ``last_word`` (the first and last
    of these places, in words from 0), ``base_labels`` (of phrases), ``labels``
    (of notices too) and ``score`` (the largest share of a phrase or notice
    that a block holds).

    A null text is empty. A text without a license has no places, empty labels
    and a score of 0. Whole texts are searched, however long. Repeated rows are
    judged alike. An empty table gives an empty result; other columns are
    ignored.
    """
    exact = [Template.read(text, label, 1.0) for text, label in phrases.items()]
    loose = [Template.read(text, label, containment) for text, label in notices.items()]
    rows = documents.select(F.col(id_col).alias("id"), license_words(F.col(text_col)).alias("words"))
    vocabulary = sorted({w for t in exact + loose for w in t.words})
    # one row per word of a template at most, and one for texts without any
    seen = {r.word: r["count"] for r in held_words(rows, vocabulary).groupBy("word").count().collect()}

    first = sorted({t.prefix(seen)[0] for t in exact} | {w for t in loose for w in t.prefix(seen)})
    places = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(first), i)))
    hits = F.when(F.arrays_overlap("words", _literal(first, "string")), places).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("hits", hits)
    rows = rows.select("id", F.size("words").alias("n_words"), phrase_places(F.col("words"), F.col("hits"), exact, seen).alias("base"), notice_blocks(F.col("words"), F.col("hits"), loose, seen).alias("met"))

    named = lambda found, of: F.transform(found, lambda p: F.get(_literal([t.label for t in of], "string"), p["t"]))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return rows.select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        joined(named(F.col("base"), exact)).alias("base_labels"),
        joined(F.concat(named(F.col("base"), exact), named(F.col("met"), loose))).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(F.array_max("met.share"), F.lit(0.0))).alias("score"),
    )
