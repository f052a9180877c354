"""Find credentials in whole texts with a trigram index.

Each rule's expression implies a Boolean query over trigrams. The index lists, for every
trigram of the queries, the texts that hold it; intersecting the lists leaves the texts a
rule can match, and only those are searched with its expression. Rules without mandatory
trigrams search every text. All steps are DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tables import row_key, stage
from tradelens.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds spans; with ``group`` set, that group must have ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published shapes of further credentials: code hosting, chat and payment keys, signed web tokens, private keys.
# A private key reaches to its END line. Without one it takes the encoded lines, and a shorter last one.
_GAP = r"""(?:\\[nr]|\+(?=\s)|[^A-Za-z0-9+/=\\-]){0,80}+"""
_KEY_BODY = (
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,32}PRIVATE KEY-----"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info): ?[^\s\\]++)*+(?:{_GAP}[A-Za-z0-9+/]{{24,}}+={{0,2}}+)*+"
    rf"""(?:{_GAP}[A-Za-z0-9+/]++(?:=|(?=\s*$|[ \t]*[\r\n\\"']))=?)?)"""
)
MORE_RULES = (
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,32}PRIVATE KEY-----" + _KEY_BODY),
)
RULES = BASE_RULES + MORE_RULES
REDACTED = "[secret]"


def candidates(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ``rules`` (array of kinds) each ``text_hash`` of ``texts`` can match, by
    intersecting the postings of the rules' trigrams. Texts without any are left out."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    wanted = [
        (kind, c, a, trigram, len(alternative), len(query))
        for kind, query in queries.items() for c, clause in enumerate(query)
        for a, alternative in enumerate(clause) for trigram in sorted(alternative)
    ]
    trigrams = sorted({w[3] for w in wanted})
    spark = texts.sparkSession
    needs = spark.createDataFrame(wanted, "kind string, clause int, alternative int, trigram string, n_trigrams int, n_clauses int")
    lowered = texts.select("text_hash", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    postings = lowered.select("text_hash", F.explode(held).alias("trigram")).distinct()
    alternatives = postings.join(F.broadcast(needs), "trigram").groupBy("text_hash", "kind", "clause", "alternative", "n_trigrams", "n_clauses")
    met = alternatives.agg(F.count("*").alias("n")).where("n = n_trigrams")
    clauses = met.groupBy("text_hash", "kind", "n_clauses").agg(F.count_distinct("clause").alias("n")).where("n = n_clauses")
    return clauses.groupBy("text_hash").agg(F.collect_set("kind").alias("rules"))


def _spans(text: Column, rule: Rule) -> Column:
    """Spans of the rule's matches, left to right without overlap. The texts between the
    matches give their places."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    between = F.split(text, rule.pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,judged:int>>").alias("spans"))
    steps = F.transform(found, lambda m, i: F.struct(F.length(F.get(between, i)).alias("gap"), F.length(m).alias("n"), F.length(F.get(judged, i)).alias("judged")))
    ends = F.aggregate(
        steps, start,
        lambda s, x: F.struct(
            (s["at"] + x["gap"] + x["n"]).alias("at"),
            F.concat(s["spans"], F.array(F.struct((s["at"] + x["gap"]).alias("start"), (s["at"] + x["gap"] + x["n"]).alias("end"), x["judged"].alias("judged")))).alias("spans"),
        ),
        lambda s: s["spans"],
    )
    kept = F.filter(ends, lambda s: s["judged"] >= rule.least)
    return F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def _found(docs: DataFrame, rules: tuple[Rule, ...], text: str, key: str) -> DataFrame:
    """``docs`` with a column ``_spans``: an array of (start, order, kind, end) in order."""
    texts = docs.select(F.col(key).alias("text_hash"), F.col(text).alias("text"))
    able = stage(candidates(texts, rules), "candidates").toDF(key, "_rules")
    scanned = docs.join(able, key, "left")
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    per_rule = []
    for order, rule in enumerate(rules):
        possible = F.array_contains("_rules", rule.kind) if trigram_query(rule.pattern) else F.col(text).rlike(rule.pattern)
        spans = F.transform(_spans(F.col(text), rule), lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), s["end"].alias("end")))
        per_rule.append(F.when(possible, spans).otherwise(none))
    return scanned.withColumn("_spans", F.array_sort(F.concat(*per_rule))).drop("_rules")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Credentials in every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``text`` and ``secrets``: an array of (start, order, kind, end) by
    start, then rule order; places count code points, the end is exclusive. NULL and empty
    texts have an empty array; repeated rows each give a row.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return _found(rows.withColumn("_key", row_key("text")), rules, "text", "_key").select("doc_id", "text", F.col("_spans").alias("secrets"))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and places of the credentials of each document, with a checksum of the base
    rules' spans for comparing runs."""
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == rule.kind)).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("secrets")).alias("spans")
    )


def redacted_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by a mark, and ``n_chars``, where
    there is such a column, counted anew. Rows and other columns stay as they are."""
    keyed = docs.withColumn("_key", F.xxhash64(F.col("text").cast("string")))
    found = _found(keyed, RULES, "text", "_key")
    # Overlapping spans of different rules are cut once: what a span starts before the last end is skipped.
    pieces = F.aggregate(
        "_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when(x["start"] >= s["at"], F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, x["start"] - s["at"]), F.lit(REDACTED)))
            .otherwise(s["out"]).alias("out"),
        ),
        lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))),
    )
    cleaned = found.withColumn("text", F.when(F.size("_spans") > 0, pieces).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(*[F.col(f"`{c}`") for c in docs.columns])
