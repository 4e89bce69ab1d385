"""Personal data, secrets and repeated lines against plain Python on small texts. All identifiers and keys are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from gridcast.llm import credentials, lines, pii
from gridcast.llm.spans import listed

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start string, spans string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, f"s{i % 4}", None, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits(match):
    return re.sub("[^0-9]", "", match.group())


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.group().split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
]
SECRET = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m.group(2)) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m.group()) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m.group()) >= 24),
]


def expected(text, kinds):
    found = [(m.start(), k, m.end(), name) for k, (name, pattern, test) in enumerate(kinds) for m in re.finditer(pattern, text or "") if test(m)]
    return ",".join(f"{name}:{start}:{end}" for start, _, end, name in sorted(found))


PERSONAL_TEXTS = [
    None, "", "no data", "a@b.c_x@y.z and ..@a@b.cc.", "é😀 me.x@mail.example.com, 10.0.0.1 10.0.0.256 1.2.3.4.5.6.7.8 007.08.9.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 0", "+1 (555) 010-9999 +12 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6",
    "x" * 30000 + "@" + "y." * 20000, "1" * 40000, "1.1.1.1" * 3000, "a@b.cd " * 400,
]


def test_identifiers_match_plain_patterns(spark):
    got = {r[0]: r[1] for r in pii.personal_data(table(spark, PERSONAL_TEXTS)).select("doc_id", listed(F.col("spans"))).collect()}
    assert got == {i: expected(t, PERSONAL) for i, t in enumerate(PERSONAL_TEXTS)}


def test_terms_that_give_an_identifier_away_are_added_and_removed(spark):
    filler = ["red", "blue", "green", "black", "white", "brown"]
    texts = [f"the {a} note from zorblax is me.z@mail.example.com the {b}" for a in filler for b in filler if a != b]
    texts += [f"the {a} and the {b}" for a in filler for b in filler] * 5
    docs = table(spark, texts)
    found = {r.doc_id: r.all_spans for r in pii.personal_data(docs).select("doc_id", "all_spans").collect()}
    values = {s.value for s in found[0] if s.kind in ("remove", "generalise")}
    assert "zorblax" in values and "the" not in values
    assert not found[len(texts) - 1]
    clean = {r.doc_id: r.text for r in pii.sanitised(docs).collect()}
    assert "zorblax" not in clean[0] and "[email]" in clean[0] and clean[len(texts) - 1] == texts[-1]


def disclosed(spark, texts):
    """By document, the terms marked and where they start. All names and addresses are made up."""
    rows = pii.personal_data(table(spark, texts)).select("doc_id", "all_spans").collect()
    return {r.doc_id: [(s.value, s.start) for s in r.all_spans if s.kind in ("remove", "generalise")] for r in rows}


def test_copies_do_not_hide_a_term_that_gives_an_identifier_away(spark):
    texts = [f"the {a} zorblax me.z@mail.example.com the" for a in ("red", "blue", "green")] * 40 + [f"the {i}" for i in range(300)]
    found = disclosed(spark, texts)
    assert all(found[i] == [("zorblax", texts[i].index("zorblax"))] for i in range(120)) and not found[120]


def test_terms_far_from_the_identifier_are_marked_wherever_they_stand(spark):
    gap = "and so on " * 30
    texts = [f"Dear Zorblax, {gap} me.z@mail.example.com {gap} {a} ZORBLAX" for a in ("red", "blue", "green")]
    found = disclosed(spark, texts + [f"dear {gap} {i}" for i in range(300)])
    assert all(found[i] == [("zorblax", 5), ("zorblax", len(texts[i]) - 7)] for i in range(3))


SECRET_TEXTS = [
    None, "", 'token = "0123456789abcdef0123456789" password:abc SECRET: token: abcdefgh', "AKIA" + "A1" * 8, "xAKIA12 AKIA" + "B" * 30,
    "api_key=Zx9kQ2mLp8 apikey='q' ApiKey : /a/b/c/d/e", "deadbeef" * 3000, "token=token=abcdefgh",
] + ["password=exampleexample1"] * 4


def test_secrets_match_plain_patterns_and_owners_decide(spark):
    docs = table(spark, SECRET_TEXTS)
    rows = credentials.secrets(docs, F.col("source"), F.col("source")).collect()
    by_id = {r.doc_id: r for r in rows}
    got = {i: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.spans) for i, r in by_id.items()}
    assert got == {i: expected(t, SECRET) for i, t in enumerate(SECRET_TEXTS)}
    verdicts = lambda i: {s.kind for s in by_id[i].all_spans} - {"assign", "access", "hex"}
    assert verdicts(len(SECRET_TEXTS) - 1) == {"example"} and verdicts(2) == {"live"}


def test_how_widely_a_secret_is_copied_decides(spark):
    # Made-up values; each has the (owner, repository) pairs that hold it, and the verdict it should get.
    cases = {
        "Ab3dEf6hIj": ([("a", "1"), ("a", "2"), ("a", "2")], "live"),
        "Bb3dEf6hIj": ([("a", str(i)) for i in range(4)], None),
        "Cb3dEf6hIj": ([("a", "1"), ("b", "1")], None),
        "Db3dEf6hIj": ([("a", "1"), ("a", "2"), ("b", "1"), ("b", "2")], "example"),
        "Eb3dEf6hIj": ([("a", "1"), ("b", "1"), ("c", "1")], "example"),
        "aaaaaaaaaa": ([("a", "1")], None),
    }
    rows = [(f"token={value}", *place) for value, (places, _) in cases.items() for place in places]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, owner string, repository string")
    for r in credentials.secrets(docs, F.col("repository"), F.col("owner")).collect():
        want = cases[rows[r.doc_id][0].removeprefix("token=")][1]
        assert {s.kind for s in r.all_spans} == {"assign"} | ({want} if want else set())


def passages(windows, source, min_lines, min_words):
    """Places of runs of windows (place, size, words of both lines) whose sources lie equally far away in one text."""
    found = set()
    for size in (1, 2):
        ordered = [w for w in windows if w[1] == size and source[w[:2]]]
        path = lambda w: (source[w[:2]][0], w[0] - source[w[:2]][1])
        runs = []
        for w in ordered:
            if runs and runs[-1][-1][0] == w[0] - 1 and path(runs[-1][-1]) == path(w):
                runs[-1].append(w)
            else:
                runs.append([w])
        for run in runs:
            words = [w[2] for w in run] + [run[-1][3]]
            if sum(words) >= min_words or sum(n > 0 for n in words) >= min_lines:
                found |= set(range(run[0][0], run[-1][0] + size))
    return found


def without_repeated_lines(texts, min_lines, min_words):
    first, out = {}, {}
    for i, text in enumerate(texts):
        rows = (text or "").split("\n")
        count = [len(row.split()) for row in rows] + [0]
        windows = [(at, 2, count[at], count[at + 1]) for at in range(len(rows) - 1) if count[at] + count[at + 1]]
        windows += [(at, 1, count[at], 0) for at in range(len(rows)) if count[at] >= min_words]
        earlier, above, last = {}, {}, {}
        for at, size, *_ in windows:
            key = tuple(rows[at : at + size])
            where = first.setdefault(key, (i, at))
            earlier[at, size] = where if where != (i, at) else None
            above[at, size] = (i, last[key]) if key in last else None
            last[key] = at
        gone = passages(windows, earlier, min_lines, min_words) | passages(windows, above, min_lines, min_words)
        out[i] = None if text is None else "\n".join(row for at, row in enumerate(rows) if at not in gone)
    return out


def kept_texts(spark, texts, **limits):
    return [r.text for r in sorted(lines.drop_repeated_chunks(table(spark, texts), **limits).collect())]


def test_new_text_made_of_known_pairs_stays(spark):
    """Every two neighbouring lines stand in an earlier document, but no document holds three of them in a row."""
    six = [f"line {i} has a good ten words that were written before" for i in range(6)]
    texts = ["\n".join(six[i : i + 2]) for i in range(5)] + ["\n".join(six)]
    assert kept_texts(spark, texts) == texts


def test_short_footers_go(spark):
    footer = "Home | About\nContact us\nAll content is free"
    texts = [f"text {i}\nits second line {i}\n{footer}" for i in range(50)]
    assert kept_texts(spark, texts) == texts[:1] + [t[: -len(footer) - 1] for t in texts[1:]]


def test_lines_repeated_over_and_over_go(spark):
    assert kept_texts(spark, ["a\n" + "same\n" * 40 + "b"]) == ["a\nsame\nb"]


def test_clashing_columns_keep_their_values(spark):
    names = ["row", "version", "found_id", "found_version", "places", "chunks", "kept", "first", "last", "_id", "_kept"]
    docs = spark.createDataFrame([(1, "a\nb\nc"), (2, "a\nb\nc")], "doc_id long, text string").selectExpr("*", *(f"'own {n}' AS {n}" for n in names))
    got = lines.drop_repeated_chunks(docs.withColumn("chunks_removed", F.lit("x"))).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["a\nb\nc", ""] and [r.chunks_removed for r in got] == [0, 1]
    assert all(r[n] == f"own {n}" for r in got for n in names)


def test_repeated_passages_go_wherever_they_stand(spark):
    rng = random.Random(3)
    line = lambda: " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.choice([0, 1, 4, 9, 14])))
    passages = [[line() for _ in range(rng.randint(1, 6))] for _ in range(6)]
    texts = [None, "", "\n\n!\n \n", "single", "single", "\n".join("ab" * 50)]
    for _ in range(60):
        parts = [[line() for _ in range(rng.randint(0, 3))], rng.choice(passages), [line()], rng.choice(passages)]
        texts.append("\n".join(x for part in parts for x in part))
    docs = table(spark, texts)
    got = {r.doc_id: r for r in lines.drop_repeated_chunks(docs.union(docs.where("doc_id = 20")), min_lines=3, min_words=10).collect()}
    want = without_repeated_lines(texts, 3, 10)
    assert {i: r.text for i, r in got.items()} == want
    changed = [i for i in want if want[i] != texts[i]]
    assert len(changed) > 20 and all(got[i].chunks_removed and got[i].n_chars == len(want[i]) for i in changed)


def test_rows_that_share_an_id_but_not_a_text_lose_only_their_own_lines(spark):
    passage = "\n".join(f"a shared line of the passage, number {i}" for i in range(8))
    rows = [(1, passage), (2, "before\n" + passage), (2, "\n".join(f"line {i} of another text" for i in range(12)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in lines.drop_repeated_chunks(docs).collect()) == sorted([passage, "before", rows[2][1]])


@pytest.mark.parametrize("job", [pii.personal_data, lines.drop_repeated_chunks, lambda d: credentials.secrets(d, F.col("source"), F.col("source"))])
def test_empty_tables_and_null_ids(spark, job):
    assert job(table(spark, [])).count() == 0
    odd = spark.createDataFrame([(None, "a\nb\nc", None, None, None, None, None)] * 2 + [(None,) * 7], SCHEMA)
    assert job(odd).count() == 3
