"""Spans of pattern matches in texts, located with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


@dataclass(frozen=True)
class Kind:
    """A kind of span: leftmost, non-overlapping matches of a Java pattern that also pass a test.

    ``hint`` is a substring without which a text cannot match, if there is one.
    """

    name: str
    pattern: str
    test: Callable[[Column], Column] = lambda value: F.lit(True)
    hint: str | None = None

    def passing(self, spans: Column) -> Column:
        return F.filter(spans, lambda span: self.test(span["value"]))


def located(text: str, hits: str, pattern: str | Column, rank: int, kind: str) -> Column:
    """Spans of the matches in array column ``hits``, found in ``text`` by ``pattern``.

    The texts between the matches come from splitting at the same pattern, so
    running sums of lengths give every start, in code points.
    """
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
    steps = F.zip_with(gaps, F.col(hits), lambda gap, hit: F.struct(F.length(gap).alias("skip"), hit.alias("hit")))

    def add(seen: Column, step: Column) -> Column:
        start = seen["at"] + step["skip"]
        end = start + F.length(step["hit"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), step["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span.cast(SPAN))).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    found = F.aggregate(steps, none, add, lambda seen: seen["spans"])
    return F.when(F.size(hits) > 0, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def with_spans(rows: DataFrame, kinds: list[Kind], text: str = "text", to: str = "spans") -> DataFrame:
    """``rows`` with an array of the spans of all ``kinds``, by start and then by kind as listed.

    ``text`` must not be null. Spans of one kind never overlap; those of different kinds may.
    """
    hits = {f"_hits{i}": F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)) for i, k in enumerate(kinds)}
    for (name, found), k in zip(list(hits.items()), kinds):
        if k.hint:
            hits[name] = F.when(F.contains(F.col(text), F.lit(k.hint)), found).otherwise(F.array().cast("array<string>"))
    parts = [k.passing(located(text, f"_hits{i}", k.pattern, i, k.name)) for i, k in enumerate(kinds)]
    return rows.withColumns(hits).withColumn(to, F.array_sort(F.concat(*parts))).drop(*hits)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replaced(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """``text`` with every span replaced by ``by(span)``; of overlapping spans the first counts, and covers both."""

    def add(seen: Column, s: Column) -> Column:
        fresh = s["start"] >= seen["at"]
        parts = F.array(F.substring(text, seen["at"] + 1, s["start"] - seen["at"]), by(s))
        return F.struct(
            F.greatest(seen["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(seen["parts"], parts)).otherwise(seen["parts"]).alias("parts"),
        )

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(
        spans, none, add,
        lambda seen: F.concat(F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.length(text))),
    )


def with_added(rows: DataFrame, added: DataFrame, to: str) -> DataFrame:
    """``rows`` with array ``to``: their ``spans`` and those of ``added`` (``doc_id``, ``span``), in order."""
    more = added.groupBy(F.col("doc_id").alias("added_id")).agg(F.collect_set("span").alias("more"))
    return (
        rows.join(more, F.col("doc_id").eqNullSafe(F.col("added_id")), "left")
        .withColumn(to, F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast(f"array<{SPAN}>")))))
        .drop("added_id", "more")
    )
