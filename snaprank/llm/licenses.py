"""Find license statements in documents: short names, and notices by similarity.

A notice matches where a stretch of text contains most of a template's distinct words. With
the words of all templates ordered by their frequency in the corpus, such a stretch must
contain one of a template's few rarest words (its prefix). So only texts with a prefix word and
enough words of the template in all are looked at, and only around the prefix word's positions.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names that state a license wherever their words stand one after another.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening sentences of common license notices.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in"
     " compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are"
     " permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License. To"
     " view a copy of this license, visit"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms"
     " of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
     " without fee is hereby granted, provided that the above copyright notice and this permission"
     " notice appear in all copies"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
     " software and associated documentation files, to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License. If a copy of"
     " the MPL was not distributed with this file, You can obtain one at"),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is"
     " free to copy, modify, publish, use, compile, sell, or distribute this software"),
]
#: Percentage of a notice's distinct words that a match must contain.
CONTAINMENT = 80

SEPARATORS = r"[\x00-/:-`{-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")


def _places(words: Column, phrase: str) -> Column:
    """Positions at which the phrase's words stand one after another."""
    first, *rest = phrase.split()
    starts = F.filter(
        F.transform(words, lambda word, at: F.when(word == first, at)), lambda at: at.isNotNull()
    )
    follows = lambda k, part: lambda at: F.get(words, at + k) == part
    for k, part in enumerate(rest, start=1):
        starts = F.filter(starts, follows(k, part))
    none = F.array().cast("array<int>")
    return F.when(F.array_contains(words, first), starts).otherwise(none)


def _array(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def notice_matches(texts: DataFrame, notices: list[tuple[str, str]], percent: int) -> DataFrame:
    """Texts with a stretch that contains at least `percent` of a notice's distinct words.

    `texts` has the columns id and words; the result has one row (id, labels, containment) per
    matching id. A stretch is at most twice as long as the notice.
    """
    spark = texts.sparkSession
    split = re.compile("[^0-9a-z]+").split
    texts_of = [(label, [w for w in split(text.lower()) if w]) for label, text in notices]
    every = sorted({w for _, words in texts_of for w in words})
    known = texts.select(F.explode(F.array_intersect("words", _array(every))).alias("word"))
    # One row per word of the notices, however large the corpus.
    frequency = dict(known.groupBy("word").count().collect())
    rows = []
    for label, words in texts_of:
        distinct = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
        needed = -(-percent * len(distinct) // 100)
        for word in distinct[: len(distinct) - needed + 1]:
            rows.append((word, label, distinct, needed, 2 * len(words)))
    prefixes = spark.createDataFrame(
        rows, "word string, label string, notice array<string>, needed int, stretch int"
    )
    rare = sorted({row[0] for row in rows})
    found = texts.select(
        "id", "words", F.explode(F.array_intersect("words", _array(rare))).alias("word")
    ).join(F.broadcast(prefixes), "word")
    found = found.filter(F.size(F.array_intersect("words", "notice")) >= F.col("needed"))
    occurrences = F.filter(
        F.transform("words", lambda word, at: F.when(word == F.col("word"), at)),
        lambda at: at.isNotNull(),
    )
    common = lambda start: F.size(F.array_intersect(
        F.slice("words", start + 1, F.col("stretch")), F.col("notice")))
    best = lambda at: F.array_max(F.transform(
        F.sequence(F.greatest(at - F.col("stretch") + 1, F.lit(0)), at), common))
    found = found.withColumn("common", F.array_max(F.transform(occurrences, best)))
    return found.filter("common >= needed").groupBy("id").agg(
        F.collect_set("label").alias("labels"),
        F.max(F.col("common") / F.size("notice")).alias("containment"),
    )


def license_statements(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    percent: int = CONTAINMENT,
) -> DataFrame:
    """Licenses stated in each document.

    One row per row of `docs`: doc_id, n_words, n_base (places where a phrase's words stand
    consecutively), first_word and last_word (the smallest and largest of these places, words
    counted from 0; null if there is none), base_labels (of the phrases), labels (of the notices
    too; both distinct, sorted, comma-joined) and score (1 for a phrase, else the best share of
    a notice's words found in one stretch, else 0). Null counts as an empty text. Rows repeated
    with their doc_id give equal rows. Other columns of `docs` are not read.
    """
    texts = docs.select(F.col(doc_id).alias("id"), words_of(F.col(text)).alias("words"))
    places = [_places(F.col("words"), phrase).alias(f"p{k}") for k, phrase in enumerate(phrases)]
    rows = texts.select("id", F.size("words").cast("long").alias("n_words"), *places)
    found = [F.when(F.size(f"p{k}") > 0, F.lit(label)) for k, label in enumerate(phrases.values())]
    every = F.flatten(F.array(*(f"p{k}" for k in range(len(phrases)))))
    rows = rows.select("id", "n_words", every.alias("at"), F.array_compact(F.array(*found)).alias("base"))
    matches = notice_matches(texts, notices, percent)
    rows = rows.join(matches, "id", "left")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return rows.select(
        F.col("id").alias("doc_id"), "n_words", F.size("at").cast("long").alias("n_base"),
        F.array_min("at").cast("long").alias("first_word"),
        F.array_max("at").cast("long").alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.coalesce("labels", _array([])))).alias("labels"),
        F.when(F.size("at") > 0, F.lit(1.0)).otherwise(F.coalesce("containment", F.lit(0.0)))
        .alias("score"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License statements in all documents."""
    return license_statements(spark.read.parquet(f"{base_dir}/documents.parquet"))
