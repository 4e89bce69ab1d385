"""The prefix trie against dictionaries of whole prefixes. All conversations are made up."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from gridcast.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(turns, ids):
    """Per prefix: smallest member, depth, parent's, members, children, leaves, saved code points, digest of the ids that end there."""
    rows = defaultdict(list)
    for conv, turn, role, text in turns:
        rows[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv in sorted(ids | set(rows)):
        path = tuple(t[2:] for t in sorted(rows[conv]))
        ends[path].append(str(conv))
        for d in range(len(path) + 1):
            members[path[:d]].add(conv)
    out = []
    for node, inside in members.items():
        below = [u for u in members if u[:len(node)] == node]
        childless = [u for u in below if not any(len(w) == len(u) + 1 and w[:len(u)] == u for w in below)]
        out.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                    sum(len(u) == len(node) + 1 for u in below), len(childless),
                    sum((len(members[u]) - 1) * len(u[-1][1]) for u in below if u),
                    sha256(",".join(ends[node]).encode()).hexdigest() if ends[node] else None))
    return sorted(out, key=str)


def got(spark, turns, ids=()):
    more = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    nodes, ends = C.prefix_trie(spark.createDataFrame(turns, SCHEMA), more)
    rows = nodes.join(C.id_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ids_sha256")
    return sorted((tuple(r) for r in rows.collect()), key=str)


def talk(rng, conv, length, words):
    return [(conv, i, ["user", "assistant"][i % 2], "é" * rng.choice(words)) for i in range(length)]


@pytest.mark.parametrize("seed,longest,words", [(1, 5, [1, 2]), (2, 40, [1]), (3, 24, [1] * 9 + [2]), (4, 3, list(range(9)))])
def test_trie_matches_prefixes(spark, seed, longest, words, monkeypatch):
    rng = random.Random(seed)
    ids = rng.sample(range(-50, 40_000), 60)
    turns = [row for conv in ids[:55] for row in talk(rng, conv, rng.randint(1, longest), words)]
    assert got(spark, turns, ids) == expected(turns, set(ids))


def test_batches_of_a_worker_merge(spark):
    rng = random.Random(5)
    trie, paths = C.ZFastTrie(), []
    for conv in range(300):
        path = [C.ROOT]
        for _ in range(rng.randint(0, 30)):
            path.append(sha256(path[-1] + bytes([rng.random() < 0.15])).digest()[:16])
        paths.append(path)
        known = max(sum(p == q for p, q in zip(path, other)) for other in paths[:-1]) - 1 if conv else 0
        assert trie.exit_node(path)[1] == known
        trie.insert(path, [0] * len(path), conv, 1)
    rows = trie.expanded().to_pylist()
    assert len(rows) == len({d for p in paths for d in p})
    assert all(r["n_convs"] == sum(r["node"] in p for p in paths) for r in rows)


def test_odd_rows(spark):
    turns = [(1, None, None, None), (1, 3, "user", "hi"), (2, None, "", ""), (2, 3, "user", "hi"), (2, 3, "user", "hi"), (3, 1, "u", "ser"), (4, 1, "us", "er")]
    assert got(spark, turns) == expected(turns, set())
    assert got(spark, turns + [(None, 1, "user", "lost")]) == got(spark, turns)
    assert got(spark, []) == []
    assert got(spark, [], [7, 8]) == expected([], {7, 8})


def test_many_copies_and_one_long_conversation(spark):
    turns = [(c, t, "user", "same") for c in range(400) for t in range(3)] + [(9000, t, "user", "same") for t in range(700)]
    found = {r[1]: r for r in got(spark, turns)}
    assert len(found) == 701 and found[3][3] == 401 and found[4][3] == 1
    assert found[0][6] == 400 * 3 * 4 and found[3][7] == sha256(",".join(map(str, range(400))).encode()).hexdigest()
