r"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Spans that follow the strict formats always count. Looser spellings (an address
written with "(at)", a phone number without country code, a card number with a
wrong check digit, an IPv6 address) are candidates. Over all spans, three kinds
of labelers vote for, against, or not at all: the format itself, gazetteers of
endings, issuer digits and reserved numbers, and the words just before. How
reliable each labeler is follows from how they agree, by expectation
maximisation, and the votes so weighted train a logistic regression over votes
and shape that decides which candidates join the spans. Of two added spans that share
characters, the likelier one stays.

All work on texts is done by Spark's own expressions. Expectation maximisation
sees only how often each combination of votes occurs. The patterns run in linear
time on any text.

Offsets count characters, ends are exclusive. Defined results: a null text
counts as empty; repeated rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.llm.components import written
from tripscope.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]

# Sources of spans: kind, whether strict, pattern, and a cheap test that a text can match it.
# Possessive runs, bounded look-behinds and fixed-length groups keep matching linear and free of recursion.
SOURCES = [
    ("email", True, r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-](?:[A-Za-z0-9.-](?<!\.\.))*(?<!\.)", "@"),
    ("ip", True, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    ("card", True, r"[0-9](?:[0-9 -](?<![ -]{2}))*(?<=[0-9])", "[0-9]{2}|[0-9][ -][0-9]"),
    ("phone", True, r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
    ("email", False, r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63}){1,5}", r"[\[(]at[\])]"),
    ("ip", False, r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])", "[0-9A-Fa-f]:[0-9A-Fa-f]"),
    # Shortened by one "::", with one to seven groups left.
    (
        "ip",
        False,
        r"(?<![0-9A-Za-z_:])(?!(?:::)?(?:[0-9A-Fa-f]{1,4}::?){7}[0-9A-Fa-f])(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?"
        r"|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){6}::|::[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})(?![0-9A-Za-z_:]|\.[0-9])",
        "::",
    ),
    ("phone", False, r"(?<![0-9+.(-])\(?[0-9]{3,4}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])", "[0-9]{3}[ .-][0-9]{4}"),
]

# Gazetteers: endings of real mail hosts, first digits of card issuers, first parts of
# reserved IPv4 addresses, and first digits of numbers that no one can call.
MAIL_ENDINGS = ["com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "it", "nl", "uk", "eu", "ch", "at", "us", "ca", "jp", "cn", "br", "ru", "pl"]
CARD_ISSUERS = "^(4|5[1-5]|2[2-7]|3[47]|6011|65|35|30|36|38)"
RESERVED_IPS = r"^(0|127|255|22[4-9]|23[0-9])\."
NO_PHONE = "^0{4}|^1{6}|^123456"

# Words just before a span that speak for its kind, and words that speak against any.
CONTEXT_WORDS = {
    "email": "e-?mail|mail|contact|write|correo|courriel|kontakt",
    "ip": r"\bip\b|host|server|address|client|adresse",
    "card": "card|visa|master|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|call|fax|mobile|cell|whatsapp|telefon|appel",
}
OTHER_NUMBERS = "version|isbn|issn|order|invoice|serial|section|ticket|part no|article"
CONTEXT_CHARS = 40

LABELERS = ["format_vote", "gazetteer_vote", "context_vote"]
FEATURES = [*LABELERS, "strict", "mixed", *KINDS[1:]]


def _found_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every match of every source: ``id``, ``text_hash``, ``source``, ``start``, ``end``, ``span``, ``before``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    matches = F.array(
        *(
            F.struct(
                F.lit(i).alias("source"),
                F.when(F.col("text").rlike(test), F.arrays_zip(F.split("text", p, -1).alias("gap"), F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias("span"))).alias("found"),
            )
            for i, (_, _, p, test) in enumerate(SOURCES)
        )
    )
    rows = (
        texts.select("id", "text_hash", F.explode(matches).alias("m"))
        .where("m.found is not null")
        .select("id", "text_hash", "m.source", F.posexplode("m.found").alias("n", "pair"))
        .where("pair.span is not null")
        .select("id", "text_hash", "source", "n", F.length("pair.gap").cast("long").alias("gap"), "pair.span", F.lower(F.expr(f"right(pair.gap, {CONTEXT_CHARS})")).alias("before"))
    )
    text_key = ["id", "text_hash", "source"]
    once = rows.repartition(*text_key).dropDuplicates([*text_key, "n"])
    end = F.sum(F.col("gap") + F.length("span")).over(Window.partitionBy(*text_key).orderBy("n").rowsBetween(Window.unboundedPreceding, 0))
    return once.withColumn("end", end).withColumn("start", F.col("end") - F.length("span")).drop("n", "gap")


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit counts double, digit by digit."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    weighed = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d) % 10 == 0


def _judged(spans: DataFrame) -> DataFrame:
    """Spans of plausible length with ``kind``, ``strict`` and the labelers' votes (1, 0 or -1)."""
    kind = F.element_at(F.array(*(F.lit(s[0]) for s in SOURCES)), F.col("source") + 1)
    loose = F.element_at(F.array(*(F.lit(not s[1]) for s in SOURCES)), F.col("source") + 1)
    n = F.length("digits")
    # Parts may be longer than any number type holds, so they are compared as text.
    parts_fit = F.forall(F.transform(F.split("span", r"\."), lambda p: F.ltrim(p, F.lit("0"))), lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))
    passes = F.when(F.col("kind") == "ip", parts_fit).when(F.col("kind") == "card", F.when(n.between(13, 19), _passes_luhn(F.col("digits")))).when(F.col("kind") == "phone", n.between(9, 15)).otherwise(True)
    possible = F.when(F.col("kind") == "card", n.between(13, 19)).otherwise(F.col("loose") | F.col("passes"))
    gazetteer = (
        F.when(F.col("kind") == "email", F.when(F.regexp_extract(F.lower("span"), "([a-z]+)$", 1).isin(MAIL_ENDINGS), 1).otherwise(-1))
        # Issuer digits say little of a number whose check digit is wrong.
        .when(F.col("kind") == "card", F.when(F.col("digits").rlike(CARD_ISSUERS), F.col("strict")).otherwise(-1))
        .when(F.col("kind") == "ip", F.when(F.col("span").rlike(RESERVED_IPS), -1).otherwise(0))
        .otherwise(F.when(F.col("digits").rlike(NO_PHONE), -1).otherwise(0))
    )
    speaks_for = F.lit(False)
    for k, words in CONTEXT_WORDS.items():
        speaks_for = speaks_for | ((F.col("kind") == k) & F.col("before").rlike(words))
    return (
        spans.withColumn("kind", kind)
        .withColumn("loose", loose)
        .withColumn("digits", F.regexp_replace("span", "[^0-9]", ""))
        .withColumn("passes", F.coalesce(passes, F.lit(False)))
        .where(possible)
        .withColumn("strict", (F.col("passes") & ~F.col("loose")).cast("int"))
        .withColumn("mixed", F.col("span").rlike("[0-9][^0-9]+[0-9]").cast("int"))
        .withColumn("format_vote", F.when(F.col("strict") == 1, 1).when(F.col("passes"), 0).otherwise(-1))
        .withColumn("gazetteer_vote", gazetteer)
        .withColumn("context_vote", F.when(speaks_for, 1).when(F.col("before").rlike(OTHER_NUMBERS), -1).otherwise(0))
        .drop("source", "passes", "loose", "digits", "before", "span")
    )


def labeler_weights(votes: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[float]]:
    """Prior log odds, and each labeler's log odds of being right, from counted vote combinations.

    Expectation maximisation over two hidden classes; abstaining says nothing.
    Labelers count as better than chance, which fixes which class is which.
    """
    prior, right = 0.5, [0.8] * len(LABELERS)
    for _ in range(rounds):
        weights = [math.log(a / (1 - a)) for a in right]
        belief = [1 / (1 + math.exp(-math.log(prior / (1 - prior)) - sum(v * w for v, w in zip(vote, weights)))) for vote, _ in votes]
        total = sum(n for _, n in votes)
        prior = min(0.95, max(0.05, sum(n * p for (_, n), p in zip(votes, belief)) / total)) if total else 0.5
        for j in range(len(right)):
            cast = [(vote[j], n, p) for (vote, n), p in zip(votes, belief) if vote[j]]
            # One agreeing and one disagreeing vote beforehand keep rare labelers moderate.
            agree = 1 + sum(n * (p if v > 0 else 1 - p) for v, n, p in cast)
            right[j] = min(0.95, max(0.55, agree / (2 + sum(n for _, n, _ in cast))))
    return math.log(prior / (1 - prior)), [math.log(a / (1 - a)) for a in right]


def _span_score(spans: DataFrame) -> Column:
    """Probability that a span is personal data, learnt from all spans."""
    counted = spans.groupBy(*FEATURES[:5], "kind").count().withColumns({k: (F.col("kind") == k).cast("int") for k in KINDS[1:]})
    votes = [(tuple(r[v] for v in LABELERS), r["n"]) for r in counted.groupBy(*LABELERS).agg(F.sum("count").alias("n")).collect()]
    if not votes:
        return F.lit(0.0)
    prior, weights = labeler_weights(votes)
    odds = sum((F.col(v) * w for v, w in zip(LABELERS, weights)), F.lit(prior))
    labelled = counted.withColumn("belief", 1 / (1 + F.exp(-odds))).select(
        array_to_vector(F.array(*(F.col(f).cast("double") for f in FEATURES))).alias("features"),
        F.explode(F.array(F.struct(F.lit(1.0).alias("label"), (F.col("belief") * F.col("count")).alias("weight")), F.struct(F.lit(0.0).alias("label"), ((1 - F.col("belief")) * F.col("count")).alias("weight")))).alias("x"),
    )
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(labelled.select("features", "x.label", "x.weight").coalesce(1))
    features = {f: F.col(f) for f in FEATURES[:5]} | {k: (F.col("kind") == k).cast("int") for k in KINDS[1:]}
    return 1 / (1 + F.exp(-sum((features[f] * float(c) for f, c in zip(FEATURES, fitted.coefficients)), F.lit(float(fitted.intercept)))))


def _without_overlaps(spans: DataFrame) -> DataFrame:
    """Go through each text's spans in order, and of two that share characters keep the one with the higher ``score``."""
    in_order = spans.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("start", "end", "score", "kind", "strict"))).alias("all"))

    def add(kept: Column, span: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        replaced = F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(span))
        return F.when((F.size(kept) == 0) | (last["end"] <= span["start"]), F.concat(kept, F.array(span))).when(span["score"] > last["score"], replaced).otherwise(kept)

    kept = F.aggregate("all", F.slice("all", 1, 0), add)
    return in_order.select("id", "text_hash", F.explode(kept).alias("s")).select("id", "text_hash", "s.kind", "s.strict", "s.start", "s.end")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with ``spans``: an array of ``kind_no``, ``start``, ``end``, ``kind`` and ``strict``, in that order."""
    spans = written(_judged(_found_spans(docs, id_col, text_col)), "personal_data_spans")
    score = _span_score(spans)
    strict = spans.where("strict = 1")
    near = strict.select("id", "text_hash", F.col("start").alias("s"), F.col("end").alias("e"))
    clash = F.col("c.id").eqNullSafe(F.col("n.id")) & (F.col("c.text_hash") == F.col("n.text_hash")) & (F.col("start") < F.col("e")) & (F.col("s") < F.col("end"))
    likely = spans.where("strict = 0").withColumn("score", score).where("score >= 0.5")
    added = _without_overlaps(likely.alias("c").join(near.alias("n"), clash, "left_anti"))
    kind_no = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    per_text = (
        strict.select("id", "text_hash", "kind", "strict", "start", "end").unionByName(added)
        .groupBy(F.col("id").alias("span_id"), F.col("text_hash").alias("span_hash"))
        .agg(F.sort_array(F.collect_list(F.struct(kind_no.alias("kind_no"), "start", "end", "kind", (F.col("strict") == 1).alias("strict")))).alias("spans"))
    )
    texts = docs.select(F.col(id_col), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"))
    same = F.col(id_col).eqNullSafe(F.col("span_id")) & (F.col("text_hash") == F.col("span_hash"))
    return texts.join(per_text, same, "left").select(id_col, F.coalesce("spans", F.array().cast(per_text.schema["spans"].dataType)).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_counts(docs: DataFrame) -> DataFrame:
    """Per document its strict spans by kind, their digest, and all spans as text."""
    found = personal_data(docs)
    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def personal_data_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every stored document."""
    return personal_data_counts(read_table(spark, data_dir, "documents"))
