"""Spelling variants: words one character apart, found by sorting their permuterm rotations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import materialize

RUN = "[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Marks the end of a word in its rotations; no word may hold it.
END = "\0"
#: How many times more often than a word its usual form must occur.
FACTOR = 5


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in the whole corpus, with A-Z lower-cased.

    Shorter and rarer words are left out. Null and empty texts have no words.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    written = runs.where(F.length("run") >= min_length).groupBy("run").agg(F.count("*").alias("n"))
    word = F.translate("run", UPPER, UPPER.lower())
    return written.groupBy(word.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def rotation_groups(words: DataFrame) -> DataFrame:
    """Rotations of all marked words, grouped by the text that is left without the last character.

    A rotation that ends with the character at place i starts behind it, so
    ``rest`` skips exactly that character. Words that differ by a replaced
    character share ``rest``. A word that lacks the character has ``rest`` as one
    of its whole rotations and is a member with an empty ``last``. A group has at
    most one member per letter of the alphabet, however large the corpus.
    """
    turned = words.select("n", "word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")).select(
        "n", F.concat(F.expr("substr(word, at + 1)"), F.lit(END), F.expr("substr(word, 1, at)")).alias("rotation"))
    whole = F.struct(F.col("rotation").alias("rest"), F.lit("").alias("last"))
    short = F.struct(F.expr("left(rotation, length(rotation) - 1)").alias("rest"), F.right("rotation", F.lit(1)).alias("last"))
    members = turned.select("n", F.inline(F.array(whole, short))).where(F.col("last") != END)
    return members.groupBy("rest").agg(F.collect_list(F.struct("last", "n")).alias("members")).where(F.size("members") > 1)


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n``: every pair of words one edit apart, once in each direction.

    An edit is one inserted, deleted or replaced code point. ``words`` has the
    columns ``word`` and ``n`` and no word twice.
    """
    groups = rotation_groups(words)

    def near(other):
        # Any of several equal characters in a row can be the one that is missing: only the first counts.
        first = ~F.endswith(F.col("rest"), F.greatest(other["last"], F.col("one.last")))
        return (other["last"] != F.col("one.last")) & ((F.least(other["last"], F.col("one.last")) != "") | first)

    pairs = groups.select("rest", "members", F.explode("members").alias("one")).select(
        "rest", "one", F.explode(F.filter("members", near)).alias("other"))
    before, behind = F.substring_index("rest", END, -1), F.substring_index("rest", END, 1)
    return pairs.select(
        F.concat(before, "one.last", behind).alias("word"), F.col("one.n").alias("n"),
        F.concat(before, "other.last", behind).alias("near"), F.col("other.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last word reached by following ``form``. Each step of a chain doubles its reach."""
    reached = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(reached.join(further, "root", "left"), "spelling-roots")
        reached = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return reached


def variants(words: DataFrame, factor: int = FACTOR) -> DataFrame:
    """One row per word: ``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.

    ``words`` has the columns ``word`` and ``n``; repeated words add up; null
    and empty ones and those that never occur are left out. ``n_near`` counts the words one edit away. The
    most frequent of them (ties: the first in code-point order) is the word's
    ``form`` if it occurs at least ``factor`` times as often, else ``form`` and
    ``form_n`` are null. ``root`` is where following the forms ends: the word
    itself without a form. An empty table gives an empty result.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more, or forms could lead in a circle")
    once = materialize(words.where("word <> '' AND n > 0").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "words")
    alone = once.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word"))))
    usual = neighbours(once).unionByName(alone).groupBy("word", "n").agg(F.count("near").alias("n_near"), best.alias("best"))
    found = -F.col("best.rank") >= F.col("n") * factor
    formed = materialize(usual.select(
        "word", "n", "n_near", F.when(found, F.col("best.word")).alias("form"), F.when(found, -F.col("best.rank")).alias("form_n"),
    ), "spelling-forms")
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
