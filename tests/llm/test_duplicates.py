"""Near duplicates, repeated strings, leaks and vectors against brute force."""

import random

import numpy as np
import pytest
import xxhash

from gridcast.llm import decontaminate, embeddings, repeats, simhash
from gridcast.llm.components import connected_components

SCHEMA = "doc_id long, text string, simhash string, start string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def smallest_reachable(ids, linked):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(50)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_counts_bits_of_all_shingles():
    words = "the Quick brown fox JUMPS over the lazy dog É the quick brown".split()
    lowered = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(lowered[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    bits = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    assert simhash.fingerprint("\t".join(words) + "\n") & (2**64 - 1) == bits
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("limit", [128, 1])
def test_near_links_connect_what_brute_force_connects(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "PAIRWISE_LIMIT", limit)  # 1: every shared bucket lists neighbours instead of pairs
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(60)}
    values |= {v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for v in list(values) for _ in range(6)}
    signed = [v - 2**64 if v >> 63 else v for v in values]
    linked = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    got = connected_components(simhash.near_links(spark.createDataFrame([(v,) for v in signed], "simhash long")))
    want = smallest_reachable({x for pair in linked for x in pair}, linked)
    assert {r.node: r.component for r in got.collect()} == want


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, "other words here"), (5, None), (4, ""), (None, "a b c d")]
    docs = table(spark, rows)
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [1, 2, 4]
    assert simhash.near_duplicates(docs).count() == len(rows)
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def without_repeats(rows):
    seen, out = set(), {}
    for i, text in sorted({r[0]: (r[1] or "").encode() for r in rows}.items()):
        covered = np.zeros(len(text), bool)
        for s in range(len(text) - 99):
            if text[s : s + 100] in seen:
                covered[s : s + 100] = True
            seen.add(text[s : s + 100])
        runs = int((np.diff(np.concatenate(([0], covered.astype(int)))) == 1).sum())
        out[i] = (np.frombuffer(text, np.uint8)[~covered].tobytes(), len(text), int(covered.sum()), runs)
    return out


@pytest.mark.parametrize("collection", [20_000, 2])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, collection):
    monkeypatch.setattr(repeats, "COLLECTION", collection)  # 2: most anchors count as too frequent for one collection
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 7)))
    base = [" ".join(word() for _ in range(80)) for _ in range(4)]
    texts = [None, "", "short", "x" * 99, "x" * 100, "x" * 350, "ab" * 120]
    for _ in range(40):
        text = rng.choice(base)
        a, b = sorted(rng.sample(range(len(text)), 2))
        texts.append(word() * 3 + text[a:b] + word() + rng.choice(base)[: rng.randint(50, 200)])
    rows = list(enumerate(texts)) + [(9, texts[9])]
    got = repeats.drop_repeats(table(spark, rows)).collect()
    want = without_repeats(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) == want[r.doc_id], r.doc_id


def test_leaks_are_found_with_edits_and_clean_texts_are_not(spark):
    rng = random.Random(2)
    words = ["w%d" % i for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(12, 60)))) for i in range(40)] + [(98, None), (99, "too short")]
    rows, want = [], set()
    for i, text in items[:40]:
        edited = text.upper().split()
        for _ in range(i % 3):
            edited[rng.randrange(len(edited))] = "changed"
        rows.append((i, " ".join(rng.choices(words, k=200) + edited + rng.choices(words, k=200))))
        want.add((i, i))
    rows += [(1000 + i, " ".join(rng.choices(words, k=500))) for i in range(40)] + [(2000, None), (2001, "too short")]
    want.add((2001, 99))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = table(spark, rows)
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == want
    assert decontaminate.drop_leaked(docs, benchmark).count() == 41
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_as_in_brute_force(monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_PLACES", 5)  # so that places are compared in several blocks
    rng = random.Random(5)
    items = [(i, rng.choices("abcdefgh", k=1 + i % 7)) for i in range(70)]
    index = decontaminate.LeakIndex([(i, " ".join(words)) for i, words in items] + [(70, ""), (71, None)])

    def edits(item, text):
        row = [0] * (len(text) + 1)
        for i, word in enumerate(item, 1):
            new = [i]
            for j, other in enumerate(text, 1):
                new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    for size in [*range(12)] * 12 + [60]:
        text = rng.choices("abcdefghxyz", k=size)
        want = [(i, n, len(words)) for i, words in items if (n := edits(words, text)) <= len(words) // 5]
        assert index.leaks(" ".join(text)) == want


def test_vectors_link_as_in_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 20)  # so that cells are cut into several blocks
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(12, 8))
    vectors = [centers[i % 12] + rng.normal(size=8) * 0.3 for i in range(150)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)] + [(200 + i, vectors[0].tolist(), 0) for i in range(5)]
    odd = [(300, None, 0), (301, [0.0] * 8, 0), (302, [float("nan")] * 8, 0), (303, vectors[0].tolist(), None), (304, [None] * 8, 0), (305, [], 0), (306, [1.0], 0)]
    got = embeddings.near_vectors(spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>, label int")).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: k for i, _, k in rows}
    linked = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    want = smallest_reachable([r[0] for r in rows + odd], linked)
    assert len(got) == len(rows) + len(odd)
    for r in got:
        assert r.n_links == sum(r.vec_id in pair for pair in linked)
        assert r.component_id == want[r.vec_id] and r.kept == (r.vec_id == r.component_id)


def test_very_long_benchmark_items_take_little_memory():
    import pickle
    import random

    draw = random.Random(8)
    item = [f"w{draw.randrange(9000)}" for _ in range(20_000)]
    index = decontaminate.LeakIndex([(1, " ".join(item)), (2, " ".join(reversed(item)))])
    assert len(pickle.dumps(index)) < 20_000_000
    edited = [f"new{i}" if i % 50 == 7 else word for i, word in enumerate(item)]
    assert index.leaks(" ".join(["before"] * 9 + edited + ["after"] * 9)) == [(1, 400, 20_000)]
