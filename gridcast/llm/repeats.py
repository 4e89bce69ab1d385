"""Removal of byte strings that already stand earlier in a corpus, however they are aligned.

The work is in three steps:

1. Every string of LENGTH bytes is filed under an anchor: the run of GRAM bytes
   in it with the least hash. Equal strings have the same anchor at the same
   place. Consecutive strings with one anchor form a cell, so a cell stands for
   about 40 strings. A cell whose content stands earlier is a repeat as a whole.
2. Cells that share an anchor but not their content repeat in part. Their texts,
   aligned at the anchor, are a small collection of documents. Its sorted order
   and common prefixes are built column by column: each round puts one more
   symbol in front of every document.
3. The bytes covered by repeated strings are cut out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridcast.config import materialize
from gridcast.llm.batches import blocks, prepare_workers

LENGTH, GRAM = 100, 24
WINDOW = LENGTH - GRAM + 1
#: Cells in one collection; an anchor with more different cells than this is resolved by grouping strings instead.
COLLECTION = 20_000
#: Bytes of text whose hashes are held at a time, at about a hundred times their size.
BLOCK_BYTES = 1 << 20
_MASK = 2**64 - 1
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    found = np.full(count, base & _MASK, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def cells(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Cells of all texts: text number, first string's start, number of strings, anchor's offset, and two hashes."""
    sizes = np.array([len(t) for t in texts], np.int64)
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    counts = np.maximum(sizes - LENGTH + 1, 0)
    empty = np.zeros(0, np.int64)
    if not counts.sum():
        return {"text": empty, "start": empty, "strings": empty, "offset": empty, "anchor": empty, "content": empty}
    # A sum of symbols times powers of an odd base gives the hash of any stretch from two of its values.
    forth, back = _powers(_BASE, len(symbols)), _powers(pow(_BASE, -1, 2**64), len(symbols))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[symbols] * forth, dtype=np.uint64)))
    grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * back[: len(symbols) - GRAM + 1])
    least = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while span * 2 <= WINDOW:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < WINDOW:
        least = np.minimum(least[: span - WINDOW], least[WINDOW - span :])
    text = np.repeat(np.arange(len(texts)), counts)
    begins = np.cumsum(sizes) - sizes
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + begins[text]
    anchor = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cut = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))))
    first, strings, anchor, text = at[cut], np.diff(np.append(cut, len(at))), anchor[cut], text[cut]
    content = (sums[first + strings - 1 + LENGTH] - sums[first]) * back[first]
    shape = (strings << 8 | (anchor - first)).astype(np.uint64)
    return {
        "text": text, "start": first - begins[text], "strings": strings, "offset": anchor - first,
        "anchor": grams[anchor].view(np.int64), "content": _mixed(_mixed(content) + shape).view(np.int64),
    }


def _file_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of whole documents. Repeats within a batch are marked, and spread by a number of their own."""
    for batch in batches:
        parts, done = [], 0
        for block in blocks(((t.as_py() or "").encode("utf-8", "replace") for t in batch.column("text")), BLOCK_BYTES):
            parts.append(pd.DataFrame(cells(block)))
            parts[-1]["text"] += done
            done += len(block)
        if not parts:
            continue
        found = pd.concat(parts, ignore_index=True)
        found["doc_id"] = batch.column("doc_id").take(pa.array(found.pop("text"))).to_pandas(types_mapper=pd.ArrowDtype).array
        found = found.sort_values(["doc_id", "start"], kind="stable", na_position="first").drop_duplicates(["doc_id", "start"])
        found["known"] = found.duplicated(["anchor", "content"])
        own = _mixed(np.arange(len(found), dtype=np.uint64) + np.uint64(len(found))).view(np.int64)
        found["anchor"] = np.where(found["known"], own, found["anchor"])
        yield pa.RecordBatch.from_pandas(found[["doc_id", "start", "strings", "offset", "anchor", "content", "known"]], preserve_index=False)


def repeated_columns(texts: np.ndarray, anchors: np.ndarray, first: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Which strings of aligned texts also stand in an earlier row with the same anchor.

    ``texts`` has one row per text, earlier ones first, with its own symbols from
    column ``first`` on and ``strings`` strings of LENGTH symbols to judge. Going
    from the last column to the first, every round inserts one symbol in front
    of each text. The sorted order follows from the one before by a stable sort
    on the new symbol, and a common prefix from the least of those in between.
    """
    rows, width = texts.shape
    groups = np.unique(anchors, return_inverse=True)[1].astype(np.int64) << 8
    order, prefix = np.argsort(groups, kind="stable"), np.zeros(rows + 1, np.int64)
    repeated = np.zeros((rows, width), bool)
    for column in range(width - 1, -1, -1):
        keys = (groups | texts[:, column])[order]
        moved = np.argsort(keys, kind="stable")
        keys, order = keys[moved], order[moved]
        same = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        fresh = np.zeros(rows + 1, np.int64)
        if len(same):
            between = np.column_stack((moved[same - 1] + 1, moved[same] + 1)).ravel()
            if column == width - 1:
                fresh[same] = 1
            else:
                fresh[same] = np.minimum.reduceat(prefix, between)[::2] + 1
        prefix = fresh
        judged = (first <= column) & (column < first + strings)
        if judged.any():
            starts = np.flatnonzero(prefix[:rows] < LENGTH)
            rank = np.where(judged[order], order, rows)
            earliest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, rows)))
            repeated[order, column] = judged[order] & (rank > earliest)
    return repeated


def _resolve(rows: pd.DataFrame) -> pd.DataFrame:
    """Byte ranges of a collection's cells that are covered by repeated strings."""
    rows = rows.sort_values(["doc_id", "start"], kind="stable", na_position="first").drop_duplicates(["doc_id", "start"], ignore_index=True)
    first = WINDOW - 1 - rows["offset"].to_numpy(np.int64)
    texts = np.zeros((len(rows), 2 * WINDOW + LENGTH), np.uint8)
    for row, at, content in zip(texts, first.tolist(), rows["content"]):
        row[at : at + len(content)] = np.frombuffer(content, np.uint8)
    texts = texts[:, : max(a + len(c) for a, c in zip(first.tolist(), rows["content"]))]
    found = repeated_columns(texts, rows["anchor"].to_numpy(), first, rows["strings"].to_numpy(np.int64))
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    start = rows["start"].to_numpy(np.int64)[row] + begin - first[row]
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row], "start": start, "end": start + (end - begin) + LENGTH - 1})


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges ``doc_id``, ``start``, ``end`` covered by strings that stand earlier; ranges may overlap."""
    spark = docs.sparkSession
    prepare_workers(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    filed = docs.mapInArrow(
        _file_cells, "doc_id long, start long, strings long, offset long, anchor long, content long, known boolean"
    ).select("doc_id", F.col("start").cast("int"), F.col("strings").cast("short"), F.col("offset").cast("short"), "anchor", "content", "known")
    by_anchor = W.partitionBy("anchor")
    place = F.struct("doc_id", "start")
    first = F.first(place).over(W.partitionBy("anchor", "content").orderBy("doc_id", "start"))
    shared = (
        filed.withColumn("mixed", F.min("content").over(by_anchor) != F.max("content").over(by_anchor))
        .withColumn("whole", F.col("known") | ~place.eqNullSafe(first))
        .where("whole OR mixed").drop("content", "known", "mixed")
    )
    shared = materialize(shared, "repeated-cells")
    whole = shared.where("whole").select("doc_id", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))

    parts = shared.where("NOT whole").drop("whole")
    per_doc = parts.groupBy(F.col("doc_id").alias("own_id")).agg(F.collect_list(F.struct("start", "strings", "offset", "anchor")).alias("cells"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, own in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("cells").to_pylist()):
                raw = (text.as_py() or "").encode("utf-8", "replace")
                out += [(doc_id, c["start"], c["strings"], c["offset"], c["anchor"], raw[c["start"] : c["start"] + c["strings"] + LENGTH - 1]) for c in own]
            kinds = (pa.int64(), pa.int32(), pa.int16(), pa.int16(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 6, kinds)],
                names=["doc_id", "start", "strings", "offset", "anchor", "content"],
            )

    schema = "doc_id long, start int, strings short, offset short, anchor long, content binary"
    texts = docs.join(per_doc, F.col("doc_id").eqNullSafe(F.col("own_id"))).select("doc_id", "text", "cells")
    texts = materialize(texts.mapInArrow(cut, schema), "partial-cells")
    sizes = texts.groupBy("anchor").agg(F.count("*").alias("members"))
    hot = materialize(sizes.where(F.col("members") > COLLECTION).select("anchor"), "frequent-anchors")
    groups = max(1, math.ceil(texts.count() / COLLECTION))
    resolved = (
        texts.join(hot, "anchor", "left_anti").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)))
        .applyInPandas(_resolve, "doc_id long, start long, end long")
    )
    strings = (
        texts.join(hot, "anchor", "left_semi").withColumn("i", F.explode(F.sequence(F.lit(0), F.col("strings").cast("int") - 1)))
        .select("doc_id", (F.col("start") + F.col("i")).alias("start"), F.substring("content", F.col("i") + 1, F.lit(LENGTH)).alias("string"))
    )
    earliest = strings.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("earliest"))
    frequent = strings.join(earliest, "string").where(~F.struct("doc_id", "start").eqNullSafe(F.col("earliest"))).select(
        "doc_id", "start", (F.col("start") + LENGTH).alias("end")
    )
    return whole.unionByName(resolved).unionByName(frequent)


def _cut_out(raw: bytes, ranges: list[dict]) -> tuple[bytes, int, int]:
    """What is left of a text without the ranges, the bytes removed and the number of runs they form."""
    kept, at, runs, removed = [], 0, 0, 0
    for start, end in sorted((r["start"], r["end"]) for r in ranges):
        if end <= at and runs:
            continue
        if start > at or not runs:
            kept.append(raw[at:start])
            runs += 1
            at = start
        removed += end - at
        at = end
    return b"".join([*kept, raw[at:]]), removed, runs


def drop_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte of the UTF-8 text goes that lies in a string of LENGTH bytes which
    also starts earlier: in a document of smaller id or further up in the same
    one. Strings are judged on the input. A null text counts as empty. Rows that
    repeat a doc_id are taken for the same document; a null id comes before all others.
    """
    ranges = repeated_ranges(docs).groupBy(F.col("doc_id").alias("own_id")).agg(F.collect_set(F.struct("start", "end")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode("utf-8", "replace") for t in batch.column("text")]
            found = [_cut_out(raw, own or []) for raw, own in zip(texts, batch.column("ranges").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.binary()), pa.array(map(len, texts), pa.int64()),
                 pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.int64())],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    joined = docs.select(F.col("doc_id").cast("long"), "text").join(ranges, F.col("doc_id").eqNullSafe(F.col("own_id")), "left")
    return joined.select("doc_id", "text", "ranges").mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
