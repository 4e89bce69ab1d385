"""Licence notices in texts: matching word pairs vote for the place where a notice would start."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.config import materialize
from gridcast.operators.lookup import bounded_broadcast

#: Words are separated by ASCII characters other than letters and digits.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a row that are matched at once.
GRAM = 2
#: Share of a notice's word pairs that must stand in the text, and how much longer than the notice the place may be.
MIN_COVERAGE, MAX_STRETCH = 0.8, 1.25

#: Short phrases that count wherever they stand word for word.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

#: Usual notices and opening sentences of public licences.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"
            " the following conditions are met"),
    ("bsd", "released under the bsd license"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights"),
    ("gpl-2.0", "licensed under the gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "released under the mit license"),
    ("mit", "licensed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
            " documentation files"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]


def _table(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    rows = [F.struct(F.lit(label).alias("label"), F.lit(text).alias("text")) for label, text in templates]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _small(text: Column) -> Column:
    """A-Z in lower case, other letters as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def _leading(words: Column) -> Column:
    """1 if a text starts with a separator, which leaves an empty word in front."""
    return F.when(F.get(words, F.lit(0)) == "", 1).otherwise(0)


def word_count(text: str = "text") -> Column:
    """Number of words; a null text has none."""
    parts = F.regexp_count(text, F.lit(GAPS.replace("[", "[^", 1)))
    return F.coalesce(parts, F.lit(0)).cast("long")


def rolling_grams(texts: DataFrame, keys: list[str], gram: int = GRAM) -> DataFrame:
    """``keys``, ``place``, ``hash`` and ``words`` (an array) of every run of ``gram`` words of column ``text``.

    Places count words from 0. The hash ignores case.
    """
    split = texts.select(*keys, F.split("text", GAPS, -1).alias("all"))
    each = split.select(*keys, "all", F.posexplode("all").alias("at", "word"))
    words = [F.col("word"), *(F.get("all", F.col("at") + i) for i in range(1, gram))]
    present = reduce(Column.__and__, (w != "" for w in words))  # also false behind the last word
    return each.where(present).select(
        *keys, (F.col("at") - _leading(F.col("all"))).alias("place"), F.xxhash64(*[F.lower(w) for w in words]).alias("hash"), F.array(*words).alias("words"))


def diagonals(docs: DataFrame, templates: DataFrame, gram: int = GRAM) -> DataFrame:
    """Votes of every document for the places where a template would start.

    ``docs`` has ``doc_id``, ``version`` and ``text``, ``templates`` has ``template``, ``label``
    and ``text``. The difference of a word run's place in the document and in
    the template is the ``diagonal``: an unchanged copy has all its runs on one.
    Returns also ``hits``, the sorted places in the template that matched, and
    ``runs``, how many the template has. Equal hashes only count with equal words.
    """
    places = rolling_grams(templates, ["template", "label"], gram)
    runs = places.groupBy("template").agg(F.count("*").cast("int").alias("runs"))
    known = bounded_broadcast(places.join(runs, "template").select(
        "template", "label", "runs", "hash", F.col("place").alias("hit"), F.transform("words", _small).alias("expected")))
    # Words are compared for equal hashes only. As a plain equation this would be a second join key, computed for all rows.
    same = F.array_contains(F.array("expected"), F.transform("words", _small))
    found = rolling_grams(docs, ["doc_id", "version"], gram).join(known, "hash").where(same)
    start = (F.col("place") - F.col("hit")).alias("diagonal")
    return found.groupBy("doc_id", "version", "template", "label", "runs", start).agg(F.sort_array(F.collect_set("hit")).alias("hits"))


def merged(votes: DataFrame, gram: int = GRAM) -> DataFrame:
    """Places where a template stands with few changes: ``start`` and ``end`` in words, and ``coverage``.

    A word more or less moves the rest of a copy to the next diagonal, so
    neighbouring diagonals are one candidate. It is kept if enough of the
    template's word runs stand in a place that is not much longer than the
    template. Of templates that start at the same word the closest one counts.
    """
    order = Window.partitionBy("doc_id", "version", "template").orderBy("diagonal")
    fresh = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > 1, F.lit(True)).cast("int")
    islands = votes.withColumn("fresh", fresh).withColumn("island", F.sum("fresh").over(order))
    spans = islands.groupBy("doc_id", "version", "template", "label", "runs", "island").agg(
        F.min(F.col("diagonal") + F.get("hits", F.lit(0))).alias("start"),
        F.max(F.col("diagonal") + F.element_at("hits", -1) + gram).alias("end"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("found"),
    )
    close = (F.col("found") >= F.col("runs") * MIN_COVERAGE) & (F.col("end") - F.col("start") <= (F.col("runs") + gram - 1) * MAX_STRETCH)
    kept = spans.where(close).withColumn("coverage", F.col("found") / F.col("runs"))
    best = F.max("coverage").over(Window.partitionBy("doc_id", "version", "start"))
    return kept.withColumn("best", best).where("coverage = best").select("doc_id", "version", "label", "start", "end", "coverage")


def license_spans(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licence phrases and notices in every text: ``doc_id``, ``version``, ``label``, ``exact``, ``start``, ``end``, ``coverage``.

    Phrases (``exact``) count where their words stand one after the other,
    notices also with a few words changed. ``start`` and ``end`` count words from
    0. ``version`` (a hash of the text) tells rows apart that share a doc_id; rows
    repeated as a whole are one document. Null and empty texts have no spans.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    listed = _table(spark, phrases + notices)
    template = F.xxhash64("label", "text").alias("template")
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    votes = materialize(diagonals(rows, listed.select(template, "label", "text")), "license-votes")
    names = [F.xxhash64(F.lit(label), F.lit(text)) for label, text in phrases]
    is_phrase = F.col("template").isin(*names)
    whole = votes.where(is_phrase & (F.size("hits") == F.col("runs"))).select(
        "doc_id", "version", "label", F.lit(True).alias("exact"), F.col("diagonal").alias("start"),
        (F.col("diagonal") + F.col("runs") + GRAM - 1).alias("end"), F.lit(1.0).alias("coverage"))
    changed = merged(votes.where(~is_phrase)).select("doc_id", "version", "label", F.lit(False).alias("exact"), "start", "end", "coverage")
    return whole.unionByName(changed)


def with_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its number of words, its phrases and notices, and how sure they are.

    ``base_labels`` names the phrases found, ``labels`` these and the notices, both as
    sorted arrays. ``n_base`` counts the phrases' places; the first and last of them
    start at ``first_word`` and ``last_word``. ``score`` is the largest coverage of any
    span, 0 without one. A null doc_id keeps its row.
    """
    exact = F.when(F.col("exact"), F.col("start"))
    found = license_spans(docs).groupBy(F.col("doc_id").alias("found_id"), "version").agg(
        F.count(exact).alias("n_base"), F.min(exact).cast("long").alias("first_word"), F.max(exact).cast("long").alias("last_word"),
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base_labels"),
        F.sort_array(F.collect_set("label")).alias("labels"), F.max("coverage").alias("score"),
    ).withColumnRenamed("version", "found_version")
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), word_count().alias("n_words"))
    none = F.array().cast("array<string>")
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", none).alias("base_labels"), F.coalesce("labels", none).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
