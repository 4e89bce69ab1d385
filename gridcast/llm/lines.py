"""Removal of multi-line passages that repeat across a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import materialize

#: A repeated passage is removed from so many lines with text or from so many words on; less is an everyday phrase.
MIN_LINES, MIN_WORDS = 3, 40


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\S+"))


def rolling_hashes(docs: DataFrame, min_words: int) -> DataFrame:
    """Every window of lines: ``doc_id``, ``version``, ``place``, ``size`` and the hashes ``a`` and ``b`` of its lines.

    A window is two lines, or one that alone has ``min_words`` (``b`` is 0
    then). Windows of blank lines are left out. ``version`` tells rows apart
    that share a doc_id but not a text. ``words_a`` and ``words_b`` count the words
    of the lines.
    """
    hashed = F.transform(F.split("text", "\n", -1), lambda line: F.struct(F.xxhash64(line).alias("hash"), _words(line).alias("words")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), hashed.alias("lines"))
    following = F.slice("lines", F.lit(2), F.greatest(F.size("lines"), F.lit(0)))
    windows = F.zip_with("lines", following, lambda x, y: F.array(
        F.struct(F.lit(2).alias("size"), F.when(x["words"] + y["words"] > 0, x["hash"]).alias("a"), y["hash"].alias("b"),
                 x["words"].alias("words_a"), y["words"].alias("words_b")),
        F.struct(F.lit(1).alias("size"), F.when(x["words"] >= min_words, x["hash"]).alias("a"), F.lit(0).cast("long").alias("b"),
                 x["words"].alias("words_a"), F.lit(0).alias("words_b")),
    ))
    each = rows.select("doc_id", "version", F.posexplode(windows).alias("place", "windows"))
    return each.select("doc_id", "version", "place", F.inline("windows")).where("a IS NOT NULL AND b IS NOT NULL")


def ambiguous_hashes(docs: DataFrame) -> DataFrame:
    """Hashes that stand for more than one line, found by comparing the bytes of all lines."""
    texts = docs.select(F.explode(F.split("text", "\n", -1)).alias("line")).select(F.xxhash64("line").alias("hash"), "line")
    return texts.distinct().groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")


def _copies(windows: DataFrame, source: list[Column], min_lines: int, min_words: int) -> DataFrame:
    """``first`` and ``last`` place of all runs of windows that stand in the same order, without a gap, in one earlier text.

    ``source`` is the doc_id, version and place of each window there; without a
    place there is none. The windows of a copied passage are all equally far
    from it, so a run breaks where the text is new or goes on like another one.
    """
    text = ["doc_id", "version"]
    path = [*text, "size", "source_id", "source_version", "distance"]
    placed = windows.select(
        *text, "size", "place", "words_a", "words_b", source[0].alias("source_id"), source[1].alias("source_version"),
        (F.col("place") - source[2]).alias("distance")).where("distance IS NOT NULL")
    runs = placed.withColumn("run", F.col("place") - F.row_number().over(Window.partitionBy(*path).orderBy("place")))
    passages = runs.groupBy(*path, "run").agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.sum("words_a").alias("words"),
        F.count(F.when(F.col("words_a") > 0, 1)).alias("filled"), F.max_by("words_b", "place").alias("end"))
    long = (F.col("words") + F.col("end") >= min_words) | (F.col("filled") + (F.col("end") > 0).cast("int") >= min_lines)
    return passages.where(long).select(*text, "first", (F.col("last") + F.col("size") - 1).alias("last"))


def repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``version`` and the sorted ``places`` of all lines in passages that stand earlier in the corpus.

    Earlier means a smaller doc_id, or the same one further up. A passage counts
    if all of it stands in a row where its windows occur for the first time, or
    further up in its own text. Only equal bytes count as equal: a window with
    an ambiguous hash, of which a corpus of a billion lines has less than one,
    is taken for new.
    """
    windows = materialize(rolling_hashes(docs, min_words), "line-windows")
    place_columns = ["doc_id", "version", "place"]
    place = F.struct(*place_columns)
    window = ["a", "b", "size"]
    firsts = windows.groupBy(*window).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    known = windows.join(firsts, window).withColumns({f"first_{c}": F.col(f"first.{c}") for c in place_columns}).drop("first")
    ambiguous = materialize(ambiguous_hashes(docs), "ambiguous-hashes")
    for name in ("a", "b"):
        known = known.join(ambiguous.withColumnRenamed("hash", name), name, "left_anti")
    # Repeated rows are one document.
    known = known.repartition("doc_id", "version").dropDuplicates(["doc_id", "version", "place", "size"])
    new = F.col("doc_id").eqNullSafe(F.col("first_doc_id")) & (F.col("version") == F.col("first_version")) & (F.col("place") == F.col("first_place"))
    above = F.lag("place").over(Window.partitionBy("doc_id", "version", *window).orderBy("place"))
    copies = _copies(known, [F.col("first_doc_id"), F.col("first_version"), F.when(~new, F.col("first_place"))], min_lines, min_words).unionByName(
        _copies(known.withColumn("above", above), [F.col("doc_id"), F.col("version"), F.col("above")], min_lines, min_words))
    covered = copies.select("doc_id", "version", F.explode(F.sequence("first", "last")).alias("place"))
    return covered.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("place")).alias("places"))


def _chunks(text: str, places: str) -> Column:
    """The lines of ``text`` in runs that lie wholly in or wholly outside of ``places``, by turns."""
    steps = F.zip_with(places, F.concat(F.array(F.lit(-1)), F.col(places)), lambda at, before: F.struct(at.alias("at"), before.alias("before")))
    # A mark for every line up to the last place; lines behind it have none and count as outside.
    inside = F.flatten(F.transform(F.filter(steps, lambda s: s["at"].isNotNull()), lambda s: F.concat(
        F.array_repeat(F.lit(False), s["at"] - s["before"] - 1), F.array(F.lit(True)))))
    marks = F.arrays_zip(F.split(text, "\n", -1).alias("line"), inside.alias("own"), F.concat(F.array(F.lit(False)), inside).alias("before"))

    def marked(m: Column, i: Column) -> Column:
        turns = F.coalesce(m["own"], F.lit(False)) != F.coalesce(m["before"], F.lit(False))
        # Every line feed is followed by a mark, so a line's own text is never taken for a boundary.
        return F.concat(F.when(i == 0, "").when(turns, "\n!").otherwise("\n "), m["line"])

    joined = F.array_join(F.transform(F.filter(marks, lambda m: m["line"].isNotNull()), marked), "")
    return F.transform(F.split(joined, "\n!", -1), lambda chunk: F.replace(chunk, F.lit("\n "), F.lit("\n")))


def drop_repeated_chunks(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS, count: str | None = "chunks_removed") -> DataFrame:
    """``docs`` without the passages that stand earlier in the corpus, and their number in column ``count``, unless that is None.

    A hash rolls over the hashes of neighbouring lines. Chunk boundaries lie
    where it stops to repeat those of one earlier text, so they depend on the
    passage alone, wherever it stands. A repeated chunk goes if it has
    ``min_lines`` lines with text or ``min_words`` words; lines that no earlier text
    holds in this order stay.

    Every row stays, if with an empty text; a null text stays null. ``n_chars``,
    where there is one, follows the text. Repeated rows count as one document
    and stay alike. All other columns keep their names and values, except for
    an own column named ``count``, which is replaced.
    """
    repeats = repeated_lines(docs, min_lines, min_words).withColumnsRenamed({"doc_id": "found_id", "version": "found_version"})
    # Given columns stay inside one struct, so that their names cannot clash with those used here.
    given = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    same = F.col("row.doc_id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version"))
    rows = docs.select(given, F.xxhash64("text").alias("version")).join(repeats, same, "left")
    starts_inside = F.get("places", F.lit(0)) == 0
    rows = rows.withColumn("chunks", F.when(F.col("places").isNotNull(), _chunks("row.text", "places")))
    rows = rows.withColumn("kept", F.filter("chunks", lambda chunk, i: (i % 2 == 0) != starts_inside))
    removed = F.coalesce(F.size("chunks") - F.size("kept"), F.lit(0))
    removed = F.when(F.col("chunks").isNull(), 0).otherwise(removed)
    changed = {"text": F.when(removed > 0, F.array_join("kept", "\n")).otherwise(F.col("row.text"))}
    if "n_chars" in docs.columns:
        size = F.length(changed["text"]).cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(removed > 0, size).otherwise(F.col("row.n_chars"))
    columns = [changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c != count]
    return rows.select(*columns, *([removed.alias(count)] if count else []))
