"""BPE against a known encoder; classifiers by held-out accuracy; the pipeline over the smallest tables."""

import os
import random

import numpy as np
import tiktoken

import corpus_pipeline
from gridcast.llm import bpe, pii, quality, queries, toxicity


def test_bpe_equals_a_known_encoder_and_decodes_to_the_text(spark):
    tokens = queries.tokenizer_ranks()
    known = tiktoken.Encoding(
        "known", mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={},
        pat_str=r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""",
    )
    rng = random.Random(3)
    symbols = "aaab'stre  \n\t\r\xa0　\x1cé漢字12½!?.😀 the ing'll"
    texts = [None, "", " ", "a" * 3000, "!" * 500, "<|endoftext|>"] + ["".join(rng.choices(symbols, k=rng.randint(0, 60))) for _ in range(2000)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = bpe.decode(bpe.encode(docs, tokens), tokens).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = known.encode_ordinary(texts[r.doc_id] or "")
        assert r.ids == want and bytes(r.packed) == np.array(want, "<u4").tobytes()
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def held_out_accuracy(scores, labels, threshold):
    rows = scores.where("held_out").join(labels, "doc_id").toPandas()
    return ((rows["score"] >= threshold) == (rows["label"] == 1)).mean()


def test_classifiers_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    assert held_out_accuracy(queries.quality_scores(spark, folder), labels.selectExpr("doc_id", "quality label"), 0.5) > 0.97
    assert held_out_accuracy(queries.toxic_documents(spark, folder), labels.selectExpr("doc_id", "toxic label"), 0.7) > 0.93


def test_classifiers_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "x" * 200_000)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    assert quality.fit_documents(docs, none) is None
    assert {r.quality_score for r in quality.with_scores(docs, None).collect()} == {0.5}
    scores = [r.toxicity for r in toxicity.with_scores(docs, toxicity.learn(docs, none)).collect()]
    assert len(scores) == 4 and set(scores) == {0.5}


def test_grammar_weighs_clauses_not_words():
    grammar = toxicity.Grammar({"fool": 4.0, "blork*": 4.0}, -2.0)
    plain, aimed = grammar.clauses("what a fool."), grammar.clauses("you are a fool.")
    denied, quoted = grammar.clauses("not a fool."), grammar.clauses("someone said what a fool.")
    assert aimed > plain > quoted > denied > []
    assert grammar.clauses("blorkish thing") and not grammar.clauses("a calm sentence")
    assert grammar.clauses("i will hurt you") and not grammar.clauses("it may hurt. you know")


def test_insults_count_whatever_marks_they_touch():
    grammar = toxicity.Grammar({"fool": 4.0}, -2.0)
    for text in ("fool###", "*fool*", "«fool»", "¡fool!", "“fool”", "a_fool_", "fool/liar"):
        assert grammar.clauses(text) == [4.0], text


def test_negated_and_quoted_threats_weigh_less():
    grammar = toxicity.Grammar({}, -2.0)
    weight = lambda text: round(sum(grammar.clauses(text)), 6)
    assert weight("i will hurt you") == weight("ich werde dich töten") == weight("i will kill them") == weight("te voy a matar") == 3.0
    assert weight("i will never hurt you") == 1.2
    assert weight("someone wrote i will hurt you") == 1.8
    assert weight("never hurt but kill you") == weight("kill but never hurt you") == 3.0
    assert grammar.score("I will kill you.") > 0.7


def test_subjects_are_not_threatened():
    grammar = toxicity.Grammar({}, -2.0)
    for text in ("She was hurt in the accident.", "They destroy old documents every year.", "The accident hurt her.", "Sie vernichten Akten."):
        assert grammar.clauses(text) == [] and grammar.score(text * 3) < 0.5


def test_threats_weigh_what_the_labels_say(spark):
    """All texts are made up for the test."""
    texts = [f"{i} i will hurt you" if i % 2 else f"{i} nice weather" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = [toxicity.learn(docs, docs.selectExpr("doc_id", f"int(doc_id % 2 = {odd}) label")).threat for odd in (1, 0)]
    assert weights[0] > toxicity.THREAT_WEIGHT > weights[1] == 0.0


def test_toxic_documents_are_found_and_clean_ones_left_alone(spark, data_dir):
    rows = queries.toxic_documents(spark, f"{data_dir}/sf0.1").where("held_out").join(
        spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in rows}
    assert n[1, 1] / (n[1, 1] + n.get((0, 1), 0)) > 0.94
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.9


def test_prior_follows_all_labels_not_the_sample(spark):
    docs = spark.range(60).selectExpr("id doc_id", "concat('text number ', id) text")
    labels = spark.range(60).selectExpr("id doc_id", "int(id < 5) label")
    assert toxicity.learn(docs, labels, max_toxic=4, max_clean=6).prior == toxicity.learn(docs, labels).prior == np.log(6 / 56)


def test_stages_keep_columns_with_any_name(spark, data_dir):
    names = "row version found_id found_version places chunks kept kept_id leaked_id quality_score simhash component_id chunks_removed all_spans label".split()
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("*", *(f"concat('{n} ', doc_id) AS {n}" for n in names))
    stages = [stage for _, stage in corpus_pipeline.STAGES[:-1]] + [lambda spark, docs, folder: pii.sanitised(docs)]
    for stage in stages:
        kept = stage(spark, docs, f"{data_dir}/sf0.001")
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names)


def test_pipeline_stages_keep_columns_and_take_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = os.path.join(spark.sparkContext.getCheckpointDir(), f"stage-{random.getrandbits(60)}")
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        kept.write.parquet(out)
        docs = spark.read.parquet(out)
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] >= counts[4] > 0
    assert corpus_pipeline.run(spark, folder).count() == counts[4]
