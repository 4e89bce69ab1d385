"""Personal data: identifiers by pattern, and terms in the same document that give their owner away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.config import materialize
from gridcast.llm.spans import Kind, located, replaced, with_added, with_spans

#: Different texts that a term must share with the same identifier.
MIN_TEXTS = 3
#: Shares of an identifier's information above which a term is generalised, or removed.
GENERALISE, REMOVE = 0.6, 0.85
WORD = r"\p{L}{3,}+"


def _luhn(value: Column) -> Column:
    """Whether 12 to 19 digits, among spaces and hyphens, carry a valid check digit."""
    digits = F.regexp_replace(value, "[^0-9]", "")

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    valid = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0
    return F.when(F.length(digits).between(12, 19), valid).otherwise(False)


def _digits_between(low: int, high: int):
    return lambda value: F.length(F.regexp_replace(value, "[^0-9]", "")).between(low, high)


# Possessive repeats and the look-behinds keep the patterns linear on long runs; they match the same texts.
IDENTIFIERS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", hint="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?(?:\.|$)){4}$")),
    Kind("card", r"[0-9](?:[ -]?[0-9]){11,}+", _luhn),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _digits_between(9, 15), hint="+"),
]


def identifiers(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``spans``, ``digest`` and ``text`` of every row of ``docs``; a null text counts as empty.

    ``digest`` is the same for copies of a text. ``text`` is null where there are no spans.
    """
    rows = with_spans(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), IDENTIFIERS)
    return rows.select("doc_id", "spans", F.xxhash64("text").alias("digest"), F.when(F.size("spans") > 0, F.col("text")).alias("text"))


def _words(text: str) -> Column:
    """The different words of a text as they are written, without those in e-mail addresses; no other identifier has letters."""
    email = IDENTIFIERS[0]
    rest = F.when(F.contains(F.col(text), F.lit(email.hint)), F.regexp_replace(text, email.pattern, " ")).otherwise(F.col(text))
    return F.array_distinct(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0)))


def _terms(text: str) -> Column:
    return F.array_distinct(F.transform(_words(text), F.lower))


def _entities(found: DataFrame, *columns: str) -> DataFrame:
    """One row per row of ``found`` and identifier in it."""
    return found.select(*columns, F.explode(F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))).alias("entity"))


def _text_counts(docs: DataFrame) -> DataFrame:
    """In how many different texts each term occurs."""
    once = docs.select("text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest")).dropDuplicates(["digest"])
    return once.select(F.explode(_terms("text")).alias("term")).groupBy("term").agg(F.count("*").alias("texts"))


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Spans of terms that reveal an identifier in the same document: ``doc_id``, ``span``.

    The pointwise mutual information of a term and an identifier, over the whole
    corpus, is compared with the identifier's own information: a share of 1
    means that the term gives it away completely. All counts are of different
    texts, so copies prove nothing, and only terms that share MIN_TEXTS of them
    with the identifier are weighed. Every occurrence in a document that holds
    the identifier is marked, however far away it stands.
    """
    total = found.select("digest").distinct().count()
    holders = found.where(F.size("spans") > 0)
    once = materialize(holders.dropDuplicates(["digest"]), "pii-texts")
    often = _entities(once).groupBy("entity").agg(F.count("*").alias("mentions")).where(F.col("mentions") >= MIN_TEXTS)
    near = _entities(once, "digest", "text").join(often, "entity").select("entity", "mentions", F.explode(_terms("text")).alias("term"))
    pairs = near.groupBy("entity", "mentions", "term").agg(F.count("*").alias("together")).where(F.col("together") >= MIN_TEXTS)
    pairs = materialize(pairs, "pii-pairs")
    own = F.log2(F.lit(float(total)) / F.col("mentions"))
    shared = F.log2(F.col("together") * F.lit(float(total)) / (F.col("mentions") * F.col("texts")))
    strong = (
        pairs.join(_text_counts(docs), "term")
        .withColumn("share", F.when(own > 0, shared / own))
        .where(F.col("share") >= GENERALISE)
        .select("entity", "term", F.when(F.col("share") >= REMOVE, "remove").otherwise("generalise").alias("kind"))
    )
    strong = materialize(strong, "pii-terms")
    # Where a term reveals several identifiers, the stricter kind counts, which is also the later one by name.
    marked = (
        _entities(once, "digest").join(strong, "entity").groupBy("digest", "term").agg(F.max("kind").alias("kind"))
        .groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("term", "kind"))).alias("kinds"))
    )
    written = F.filter(_words("text"), lambda w: F.map_contains_key("kinds", F.lower(w)))
    texts = once.join(marked, "digest").withColumn("written", written).where(F.size("written") > 0)
    texts = texts.withColumn("pattern", F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("written", "|"), F.lit(r")(?!\p{L})")))
    texts = texts.withColumn("hits", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))
    terms = texts.select("digest", "spans", "kinds", F.explode(located("text", "hits", F.col("pattern"), len(IDENTIFIERS), "term")).alias("t"))
    outside = ~F.exists("spans", lambda s: (s["start"] < F.col("t.end")) & (s["end"] > F.col("t.start")))
    value = F.lower("t.value")
    span = F.struct("t.start", "t.rank", "t.end", F.col("kinds")[value].alias("kind"), value.alias("value"))
    spans = terms.where(outside).groupBy("digest").agg(F.collect_list(span).alias("terms"))
    return holders.select("doc_id", "digest").join(spans, "digest").select("doc_id", F.explode("terms").alias("span"))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``spans`` of identifiers, and ``all_spans`` with disclosing terms.

    Rows that repeat a doc_id are taken for the same document. An empty table
    gives an empty result.
    """
    found = materialize(identifiers(docs), "pii-identifiers")
    return with_added(found.select("doc_id", "spans"), disclosing_terms(docs, found), "all_spans")


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers replaced by their kind, generalised terms by [term], and removed terms gone."""
    found = personal_data(docs).select(F.col("doc_id").alias("found_id"), "all_spans").dropDuplicates(["found_id"])
    label = lambda s: F.when(s["kind"] == "remove", "").when(s["kind"] == "generalise", "[term]").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
    text = replaced(F.coalesce(docs["text"], F.lit("")), found["all_spans"], label).alias("text")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"])).select(*(text if c == "text" else docs[f"`{c}`"] for c in docs.columns))
