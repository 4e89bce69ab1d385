"""Toxicity scores from a weighted finite-state grammar over clauses."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import materialize
from gridcast.llm.batches import prepare_workers

# Function words of English, German, French and Spanish that shape a clause.
THREATS = "kill hurt destroy punch strangle töten umbringen verprügeln vernichten tuer frapper détruire matar golpear destruir".split()
TARGETS = "your they she he du ihr sie tu ils elle tú ustedes ellos ella".split()
# "you" may be subject or object; OBJECTS are objects only, and stand in front of the verb in some languages.
ADDRESSED = ["you"]
OBJECTS = "dich euch toi te vous os".split()
OTHERS = "them him her ihn lui leur".split()
INTENTS = "will gonna going werde werden wird vais va allons voy vamos".split()
NEGATIONS = "not never no isn't aren't nicht kein keine nie pas jamais ni nunca jamás".split()
REPORTS = "said says wrote quoted claimed sagte schrieb meinte behauptete dit écrit affirme dijo escribió afirma".split()

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]")
STEMS = (4, 5, 6)
#: Least weight of a learned insult.
MIN_WEIGHT = 2.2
#: Words between a negation and an insult up to which it applies.
SCOPE = 3


@dataclass(frozen=True)
class Transducer:
    """A finite-state transducer over clause symbols.

    ``moves`` maps (state, symbol) to (next state, factor, added weight). A pair
    that is not listed keeps the state and leaves the weight as it is.
    """

    moves: dict[tuple[int, str], tuple[int, float, float]]

    def step(self, state: int, symbol: str) -> tuple[int, float, float]:
        return self.moves.get((state, symbol), (state, 1.0, 0.0))


NEGATION = Transducer({(0, "negation"): (1, 1, 0), (1, "gap"): (0, 1, 0), (1, "insult"): (0, 0.4, 0), (1, "threat"): (0, 0.4, 0)})
REPORTED = Transducer({(0, "reported"): (1, 1, 0), (1, "insult"): (1, 0.6, 0), (1, "threat"): (1, 0.6, 0)})
TARGET = Transducer({(0, s): (1, 1, 0) for s in ("target", "addressed", "object", "other")} | {(1, "insult"): (1, 1.2, 0)})
#: Weight of a threat without any evidence, and how many texts with threats count as much as that.
THREAT_WEIGHT, THREAT_TEXTS = 3.0, 10


def threatening(weight: float) -> Transducer:
    """Threats against someone. The subject of the verb is not their target.

    Whoever is spoken to is threatened by the verb alone ("kill you", "dich
    töten"), others only with an intent in front of it ("will kill them"). The
    three states, each without and with an intent, are: start, an object in
    front of the verb, and a verb that waits for its object.
    """
    moves = {(0, "intent"): (1, 1, 0), (2, "intent"): (3, 1, 0)}
    for intent in (0, 1):
        start, object_first, verb = intent, 2 + intent, 4 + intent
        moves |= {(start, "object"): (object_first, 1, 0), (start, "threat"): (verb, 1, 0), (object_first, "threat"): (start, 1, weight)}
        moves |= {(verb, symbol): (start, 1, weight) for symbol in ("addressed", "object", *["other"] * intent)}
    return Transducer(moves)


@dataclass
class Grammar:
    """The composed transducers, with weights of insults and threats learned from labels."""

    insults: dict[str, float]
    prior: float
    threat: float = THREAT_WEIGHT
    composed: dict = field(default_factory=dict)

    @cached_property
    def parts(self) -> tuple[Transducer, ...]:
        return NEGATION, REPORTED, TARGET, threatening(self.threat)

    @cached_property
    def symbols(self) -> dict[str, str]:
        words = {"threat": THREATS, "target": TARGETS, "addressed": ADDRESSED, "object": OBJECTS, "other": OTHERS,
                 "intent": INTENTS, "negation": NEGATIONS, "reported": REPORTS}
        return {word: symbol for symbol, listed in words.items() for word in listed}

    def insult(self, word: str) -> float:
        """Weight of a word as an insult: its own, or that of its longest known stem."""
        known = self.insults
        found = known.get(word, 0.0)
        return found or next((w for n in reversed(STEMS) if len(word) > n and (w := known.get(word[:n] + "*", 0.0))), 0.0)

    def step(self, states: tuple[int, ...], symbol: str) -> tuple[tuple[int, ...], float, float]:
        """One move of the composition: all parts read the symbol; factors multiply, weights add."""
        key = (states, symbol)
        if key not in self.composed:
            moves = [part.step(state, symbol) for part, state in zip(self.parts, states)]
            self.composed[key] = tuple(m[0] for m in moves), math.prod(m[1] for m in moves), sum(m[2] for m in moves)
        return self.composed[key]

    def clauses(self, text: str) -> list[float]:
        """Weights of all clauses that the grammar matches, in order."""
        tokens = WORD.findall(text.lower())
        if not any(self.insult(w) or self.symbols.get(w) == "threat" for w in set(tokens)):
            return []
        found, start = [], (0,) * len(self.parts)
        states, weight, since = start, 0.0, 0
        meant = 0.0  # the largest factor of the clause's threat words, kept for a target that comes later
        for token in tokens + ["\n"]:
            if token in ".!?;:\n":
                if weight:
                    found.append(weight)
                states, weight, since, meant = start, 0.0, 0, 0.0
                continue
            own = self.insult(token)
            symbol = "insult" if own else self.symbols.get(token)
            if symbol:
                states, factor, extra = self.step(states, symbol)
                if symbol == "threat":
                    meant = max(meant, factor)
                weight += own * factor + extra * (factor if symbol == "threat" else meant)
                since = 0
            elif (since := since + 1) == SCOPE:
                states = self.step(states, "gap")[0]
        return found

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic: the clauses' weights are log-odds added to the prior's."""
        odds = self.prior + sum(self.clauses(text or ""))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def _features(text: str | None) -> set[str]:
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


def _family(text: str | None) -> int:
    """The same for most near copies of a text, so that copies count once: the least hash of its words."""
    return min((xxhash.xxh32_intdigest(w) for w in set((text or "").lower().split())), default=0)


def _sample(labelled: DataFrame, toxic: int, limit: int) -> DataFrame:
    """At most ``limit`` ids of a class, chosen by hash and so the same on every run."""
    order = F.xxhash64("doc_id", F.lit(7))
    return labelled.where(F.col("label") == toxic).select("doc_id").distinct().orderBy(order, "doc_id").limit(limit)


def _threat_weight(texts: DataFrame, toxic: int, clean: int) -> float:
    """Log ratio of the rates of texts with a threat, drawn towards THREAT_WEIGHT while there are few."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar({}, 0.0)
        for batch in batches:
            found = [bool(grammar.clauses(t.as_py() or "")) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "found": pa.array(found, pa.bool_())})

    rows = texts.select("label", "text").mapInArrow(run, "label int, found boolean").where("found").groupBy("label").count().collect()
    seen = {r["label"]: r["count"] for r in rows}
    bad, good = seen.get(1, 0), seen.get(0, 0)
    ratio = math.log((bad + 0.5) / (toxic + 1)) - math.log((good + 0.5) / (clean + 1))
    return max(0.0, (ratio * (bad + good) + THREAT_WEIGHT * THREAT_TEXTS) / (bad + good + THREAT_TEXTS))


def learn(docs: DataFrame, labelled: DataFrame, max_toxic: int = 4000, max_clean: int = 12000,
          min_share: float = 0.01, lexicon_size: int = 5000) -> Grammar:
    """Learn insult weights from ``labelled`` (``doc_id``, ``label`` 0 or 1) and ``docs``.

    The prior is the ratio of the two classes among all labels. The lexicon uses
    at most ``max_toxic`` and ``max_clean`` documents of them; near copies count once. A word or stem must occur in three toxic texts and
    in ``min_share`` of them; its weight is a cautious estimate (one standard
    error below) of the log ratio of its rates. The heaviest ``lexicon_size``
    are kept. Without toxic labels the lexicon is empty. Threats get their weight
    from the same texts.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    wanted = _sample(labelled, 1, max_toxic).withColumn("label", F.lit(1)).unionByName(
        _sample(labelled, 0, max_clean).withColumn("label", F.lit(0)))
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id"), "toxicity-sample")

    def families(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "label": batch.column("label"),
                "family": pa.array([_family(t.as_py()) for t in batch.column("text")], pa.int64()),
                "text": batch.column("text"),
            })

    once = materialize(
        texts.select("label", "text").mapInArrow(families, "label int, family long, text string").dropDuplicates(["label", "family"]),
        "toxicity-families",
    )
    totals = {r["label"]: r["count"] for r in once.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)

    def counted(rows: DataFrame, known: set[str] | None) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: Counter[str] = Counter()
            for batch in batches:
                for text in batch.column("text"):
                    found = _features(text.as_py())
                    seen.update(found if known is None else found & known)
            yield pa.RecordBatch.from_pydict({"feature": pa.array(list(seen), pa.string()), "n": pa.array(list(seen.values()), pa.int64())})

        return rows.select("text").mapInArrow(run, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))

    least = max(3, math.ceil(min_share * toxic))
    often = {r["feature"]: r["n"] for r in counted(once.where("label = 1"), None).where(F.col("n") >= least).collect()}
    also = {r["feature"]: r["n"] for r in counted(once.where("label = 0"), set(often)).collect()} if often else {}
    weights = {}
    for feature, n in often.items():
        other = also.get(feature, 0)
        ratio = math.log((n + 0.5) / (toxic + 1)) - math.log((other + 0.5) / (clean + 1))
        cautious = ratio - math.sqrt(1 / (n + 0.5) + 1 / (other + 0.5))
        if cautious > MIN_WEIGHT:
            weights[feature] = cautious
    for word in [w for w in weights if not w.endswith("*")]:  # a stem must add other words to those that are listed
        for stem in (word[:n] + "*" for n in STEMS):
            if stem in weights and often[word] > 0.5 * often[stem]:
                del weights[stem]
    heaviest = dict(sorted(weights.items(), key=lambda x: (-x[1], x[0]))[:lexicon_size])
    labels = {r["label"]: r["count"] for r in labelled.select("doc_id", "label").distinct().groupBy("label").count().collect()}
    return Grammar(heaviest, math.log((labels.get(1, 0) + 1) / (labels.get(0, 0) + 1)), _threat_weight(once, toxic, clean))


def with_scores(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that the whole text is toxic; null counts as empty.

    An own column of that name is replaced.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", scored("text"))
