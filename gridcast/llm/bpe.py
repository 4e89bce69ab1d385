"""Byte-level BPE encoding and decoding by replaying merges over a whole block of text."""

from __future__ import annotations

import base64
import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridcast.llm.batches import blocks, prepare_workers

#: Unicode white space, as the split pattern means it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: White space other than single spaces between words; \s also covers a few control characters, which is harmless here.
IRREGULAR = regex.compile(r"\s | \s|^ | $")
#: Characters of text whose distinct words are merged together.
BLOCK_CHARS = 8_000_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank from a rank file of lines ``<base64 token> <rank>``."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    return [ranked[i] for i in range(len(ranked))]


class Merger:
    """Encodes many words at once by replaying merges in rank order.

    An inverted index leads from each merge to the positions of its pair in the
    block. The lowest rank present is merged everywhere, left to right, and only
    the pairs next to the merged positions are indexed anew.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs: dict[int, int] = {}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair makes, or -1."""
        codes, where = left.astype(np.int64) << 32 | right, slice(None)
        if len(codes) > 100:
            codes, where = np.unique(codes, return_inverse=True)
        known, tokens = self.pairs, self.tokens
        found = []
        for code in codes.tolist():
            rank = known.get(code)
            if rank is None:
                rank = known[code] = self.ranks.get(tokens[code >> 32] + tokens[code & 0xFFFFFFFF], -1)
            found.append(rank)
        return np.array(found, np.int64)[where]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after another, and the number of ids of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbol = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        total = len(symbol)
        if not total:
            return symbol, sizes
        following = np.arange(1, total + 1)
        ends = np.cumsum(sizes)
        following[ends[sizes > 0] - 1] = -1
        before = np.arange(-1, total - 1)
        before[(ends - sizes)[sizes > 0]] = -1

        pair = np.full(total, -1, np.int32)  # rank of the pair that starts at a position
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def add(at: np.ndarray) -> None:
            pair[at] = ranks = self._pair_ranks(symbol[at], symbol[following[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, part in zip(ranks[np.concatenate(([0], cuts))].tolist(), np.split(at, cuts)):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(waiting, rank)
                index[rank].append(part)

        add(np.flatnonzero(following >= 0))
        while waiting:
            rank = heapq.heappop(waiting)
            at = np.sort(np.concatenate(index.pop(rank)))
            at = at[pair[at] == rank]
            if len(at) > 1:
                at = at[np.concatenate(([True], at[1:] != at[:-1]))]
            if not len(at):
                continue
            right = following[at]
            if len(at) > 1 and (right[:-1] == at[1:]).any():  # pairs that share a symbol: the left one wins
                keep, last = [], -1
                for i, (a, b) in enumerate(zip(at.tolist(), right.tolist())):
                    if a != last:
                        keep.append(i)
                        last = b
                at, right = at[keep], right[keep]
            after = following[right]
            symbol[at], symbol[right] = rank, -1
            pair[at] = pair[right] = -1
            following[at] = after
            before[after[after >= 0]] = at[after >= 0]
            previous = before[at]
            add(np.concatenate((previous[previous >= 0], at[after >= 0])))
        alive = symbol >= 0
        counts = np.concatenate(([0], np.cumsum(alive)))
        return symbol[alive], counts[ends] - counts[ends - sizes]


class _Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + size]``, one after another."""
    ends = np.cumsum(sizes)
    if not len(ends):
        return values[:0]
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])]


def encode_texts(texts: list[str], merger: Merger) -> list[np.ndarray]:
    """Token ids of every text.

    A text is cut at its single spaces first, where the split pattern always
    cuts too, so that the pattern and the merges see each distinct piece once.
    A piece stands for itself after a space; a key that begins with a space
    stands for the rest of the key, literally.
    """
    pieces, sizes, numbers = [], [], _Numbers()
    for text in texts:
        if IRREGULAR.search(text):
            keys = [" " + token for token in SPLIT.findall(text)]
        else:
            keys = text.split(" ")
            keys[0] = " " + keys[0]
        pieces.append(np.fromiter(map(numbers.__getitem__, keys), np.int64, len(keys)))
        sizes.append(len(keys))
    words = _Numbers()
    parts = [[words[w] for w in SPLIT.findall(key[1:] if key[:1] == " " else " " + key)] for key in numbers]
    ids, counts = merger.encode([w.encode("utf-8", "replace") for w in words])
    part_sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    flat = np.fromiter(itertools.chain.from_iterable(parts), np.int64, int(part_sizes.sum()))
    ids = _gather(ids, (np.cumsum(counts) - counts)[flat], counts[flat])
    sums = np.concatenate(([0], np.cumsum(counts[flat])))
    stops = np.cumsum(part_sizes)
    starts, lengths = sums[stops - part_sizes], sums[stops] - sums[stops - part_sizes]
    return [_gather(ids, starts[own], lengths[own]) for own in pieces]


def decode_ids(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    """The bytes that a sequence of token ids stands for."""
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def encode(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``docs`` with its whole ``text`` replaced by ``ids``, an array of token ids.

    Without special tokens: their strings are ordinary text. A null or empty
    text has no ids. Other columns, null or not, pass through; an own column
    ``ids`` is replaced.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(tokens)
    others = [c for c in docs.columns if c not in ("text", "ids")]
    schema = T.StructType([docs.schema[c] for c in others] + [T.StructField("ids", T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = Merger(shared.value)
        for batch in batches:
            texts, done = batch.column("text"), 0
            for block in blocks((x.as_py() or "" for x in texts), BLOCK_CHARS):
                found = encode_texts(block, merger)
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).astype(np.int32)))
                rows = batch.slice(done, len(block))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), ids], names=[*others, "ids"])
                done += len(block)

    return docs.select(*others, "text").mapInArrow(run, schema)


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for, and ``packed``,
    the ids as little-endian unsigned 32-bit integers."""
    spark = encoded.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(tokens)
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType()), T.StructField("packed", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.asarray(x.values if x.is_valid else [], np.int64) for x in batch.column("ids")]
            decoded = pa.array([decode_ids(ids, shared.value) for ids in rows], pa.binary())
            packed = pa.array([ids.astype("<u4").tobytes() for ids in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded, packed], names=[*batch.schema.names, "decoded", "packed"])

    return encoded.mapInArrow(run, schema)
