"""Licence phrases and notices against plain Python. All texts are made up around public licence names."""

import random
import re

from gridcast.llm import licenses as L

SCHEMA = "doc_id long, text string, version string, label string, start long"
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def scan(spark, texts):
    rows = L.with_licenses(spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    return [tuple(r)[1:] for r in sorted(rows)]


def phrases(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
    places = [(i, label) for label, phrase in L.PHRASES for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({label for _, label in places})


def test_phrases_match_plain_search(spark):
    rng = random.Random(3)
    parts = ["cc", "by", "CC-BY", "general", "General Public", "license", "LICENSE", "all rights", "reserved.", "Kelvin", "É", "(c) 2020", "\n", "...", "licenſe", ""]
    texts = [None, "", " ", "...", "cc by", "-CC-BY-", "cc BY cc by by", "all rights reserved " * 3000] + [
        " ".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(150)]
    assert [r[:5] for r in scan(spark, texts)] == [phrases(t) for t in texts]


def test_notices_may_differ_in_a_few_words(spark):
    grant = dict((text[:10], text) for _, text in L.NOTICES)["permission"]
    assert grant.startswith("permission")
    words = grant.split()
    texts = [
        "Released under the MIT License.",
        "Licensed under the Apache License, Version 2.0.",
        "This work is licensed under the GNU General Public License, version 3.",
        "x " * 50 + " ".join(words),
        " ".join(words[:9] + ["really"] + words[9:]),
        " ".join(words[:9] + words[10:]),
        " ".join(words[::-1]),
        "released under pressure, the license expired",
        "\n".join(w for word in words for w in (word, "x", "y")),
    ]
    found = scan(spark, texts)
    assert [r[5] for r in found] == [["mit"], ["apache-2.0"], ["gpl", "gpl-3.0"], L_of(grant), L_of(grant), L_of(grant), [], [], []]
    assert found[0][6] == 1.0 and 0.8 <= found[4][6] < 1.0 and found[6][6] == 0.0


def L_of(text):
    return [label for label, known in L.NOTICES if known == text]


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "CC BY"), (1, "CC BY"), (1, "no"), (None, "cc by"), (None, None)]
    found = L.with_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_base) for r in found) == [(0, 0, 0), (0, 2, 1), (1, 1, 0), (1, 2, 1), (1, 2, 1)]
    assert L.with_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
