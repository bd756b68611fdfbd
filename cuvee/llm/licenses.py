"""Scan of documents for known licence notices.

Windows of a document, as long as a notice and half, overlap so that each
stretch of a notice's length lies whole in one of them.  A window without any
shingle of a notice matches none and is left out.  For the others, MinHash bands
retrieve the notices a window may hold; the number of bands follows from the
lowest similarity a true match can have, so that a match is missed with a
chance of at most ``MISS``.  Exact containment of the notice's word shingles
then decides.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
MISS = 1e-3

GNU = (("GPL", "General", "1"), ("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Library General", "2"),
       ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3"))
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"))


def _full(version: str) -> str:
    return version if "." in version else version + ".0"


# Notices as they commonly stand in documents: name and wording.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License "
                   "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    *((f"{name}-{_full(v)}", f"This work is licensed under the GNU {kind} Public License, version {number}.")
      for name, kind, v in GNU for number in sorted({v, _full(v)})),
    *((f"{name}-{_full(v)}-or-later", f"under the terms of the GNU {kind} Public License as published by the Free "
       f"Software Foundation, either version {v} of the License, or (at your option) any later version")
      for name, kind, v in GNU),
    *((f"{name}-or-later", f"either version {v} of the License, or (at your option) any later version")
      for name, v in (("GPL-1.0", "1"), ("GPL-2.0", "2"), ("LGPL-2.1", "2.1"), ("GPL-3.0", "3"))),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *((f"CC-{name}-{v[:3]}", f"This work is licensed under a Creative Commons {kind} {v} License")
      for name, kind in CREATIVE_COMMONS for v in ("3.0 Unported", "4.0 International")),
    *((f"CC-{name}-{v}", f"Licensed under CC {name} {v}.") for name, _ in CREATIVE_COMMONS for v in ("3.0", "4.0")),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication"),
)


def _words(text):
    """Lower-case words without the punctuation around them."""
    bare = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.+-]+|[.+-]+(?![\p{L}\p{N}])", " ")
    return F.split(F.trim(bare), " +")


def _shingles(words):
    """Hashes of all runs of SHINGLE words; none for shorter texts."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0))),
                       lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(words, i + k) for k in range(SHINGLE)])))


def _part(values, start, length):
    """``slice`` of a long array, which would copy the whole array each time."""
    return F.transform(F.sequence(start, F.least(start + length - 1, F.size(values))), lambda i: F.get(values, i - 1))


def _bands(shingles, bands: int):
    """One (band, smallest hash) key per band."""
    return F.transform(F.sequence(F.lit(1), F.lit(bands)), lambda band: F.xxhash64(
        band, F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band)))))


def notice_shingles(spark: SparkSession, notices) -> DataFrame:
    """The notices with their ``words``, their number, ``length``, and the
    shingles ``wanted``."""
    words = F.col("words")
    return (spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, wording string")
            .select("notice", "license", _words(F.col("wording")).alias("words"))
            .select("notice", "license", F.size(words).alias("length"), "words",
                    F.array_distinct(_shingles(words)).alias("wanted")))


def notice_windows(docs: DataFrame, known: DataFrame, min_share: float) -> DataFrame:
    """The windows that hold a shingle of a known notice: doc_id, ``length`` of
    the notices it is for, ``at``, where it begins, and the shingles ``held``."""
    c = F.col
    listed = known.select("length", "words", "wanted").collect()
    # A match holds a shingle of the notice whole, so the document has one of
    # the words which together occur in more shingles than may be missing.
    words = {w for r in listed for w in _anchors(r.words, min_share)}
    anchors = F.array(*[F.lit(w) for w in sorted(words) if not any(other in w for other in words - {w})])
    # As an array's element, a text is lower-cased once for all words.
    named = F.exists(F.array(F.lower("text")), lambda text: F.exists(anchors, lambda word: F.contains(text, word)))
    shingled = (docs.select(c("doc_id").cast("bigint").alias("doc_id"), c("text").cast("string").alias("text")).filter(named)
                .select("doc_id", _words(c("text")).alias("words")).filter(F.size("words") >= SHINGLE)
                .select("doc_id", _shingles(c("words")).alias("all")))
    wanted = sorted({s for r in listed for s in r.wanted})
    known_in = lambda shingles: F.exists(shingles, lambda shingle: shingle.isin(wanted))
    lengths = F.array(*[F.lit(n) for n in sorted({r.length for r in listed})])
    step = F.greatest(F.floor(c("length") / 2), F.lit(1)).cast("int")
    # Windows are cut before they become rows, so that no row but a document's own holds all its shingles.
    windows = F.transform(F.sequence(F.lit(1), F.size("all"), step), lambda at: F.struct(
        at.alias("at"), _part(c("all"), at, c("length") + step - SHINGLE + 1).alias("held")))
    return (shingled.select("doc_id", "all", F.explode(F.when(known_in("all"), lengths)).alias("length"))
            .select("doc_id", "length", F.inline(F.filter(windows, lambda window: known_in(window["held"])))))


def license_matches(docs: DataFrame, notices=NOTICES, min_share: float = 0.8) -> DataFrame:
    """One row per document and licence found: doc_id, ``license``, the
    ``share`` of the best notice's shingles present and ``first_word``, where
    the first window holding it begins.

    A notice matches when one window holds at least ``min_share`` of its
    five-word shingles, case and punctuation aside, unless another notice
    explains them and more: versions of a licence share most of their words.
    Null, empty and short
    texts match nothing.  Repeated rows give one result.  Notices of fewer
    than five words are refused.
    """
    c = F.col
    known = notice_shingles(docs.sparkSession, notices)
    listed = known.select("length", F.size("wanted").alias("n")).collect()
    if any(r.length < SHINGLE for r in listed):
        raise ValueError(f"a notice needs at least {SHINGLE} words")
    # A true match shares min_share of its shingles with a window of its
    # length and half; that bounds their similarity from below.
    lowest = min(min_share * r.n / (r.length + r.length // 2 + 1 - SHINGLE + 1 + (1 - min_share) * r.n) for r in listed)
    bands = math.ceil(math.log(MISS) / math.log(1 - lowest))

    windows = notice_windows(docs, known, min_share)
    keyed = windows.select("*", F.explode(F.array_distinct(_bands(c("held"), bands))).alias("band"))
    by_band = known.select("notice", "license", "length", "wanted", F.explode(_bands(c("wanted"), bands)).alias("band"))
    share = F.size(F.array_intersect("held", "wanted")) / F.size("wanted")
    best = (keyed.join(F.broadcast(by_band), ["length", "band"]).withColumn("share", share)
            .filter(c("share") >= min_share).withColumn("found", F.array_intersect("held", "wanted"))
            .groupBy("doc_id", "notice", "license")
            .agg(F.max("share").alias("share"), F.max_by("found", "share").alias("found"), F.min("at").alias("at")))
    matches = best.groupBy("doc_id").agg(F.collect_list(F.struct("license", "share", "found", "at")).alias("matches"))
    own = F.filter("matches", lambda m: ~F.exists("matches", lambda other: (
        F.size(other["found"]) > F.size(m["found"])) & (F.size(F.array_except(m["found"], other["found"])) == 0)))
    return (matches.select("doc_id", F.explode(own).alias("m")).groupBy("doc_id", c("m.license").alias("license"))
            .agg(F.max("m.share").alias("share"), (F.min("m.at") - 1).alias("first_word")))


def _anchors(words: list[str], min_share: float) -> list[str]:
    """Words, the longest first, that lie in so many of a notice's shingles
    that a match cannot do without all of them."""
    shingles = {tuple(words[i:i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)}
    free, chosen = set(shingles), []
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if len(free) < min_share * len(shingles):
            break
        chosen.append(word)
        free = {s for s in free if word not in s}
    return chosen
