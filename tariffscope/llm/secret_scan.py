"""Secret scans with an incremental ledger of scanned contents."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffscope.llm.contents import content_digest, unseen_texts
from tariffscope.llm.storage import stored


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


#: Long-enough runs are asked for in the pattern itself where no shorter match could hide one.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
LEDGER_SCHEMA = "digest string, rules_digest string, findings array<struct<start:int,rule:int,end:int>>"


def rules_digest(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()


def scan_secrets(blobs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id, findings)``, one row per row of ``blobs`` (every version of every path).

    ``findings`` lists ``(start, rule, end)`` by start, then by the rule's place in
    ``rules``; places count code points and the end is exclusive. Matches of a rule are
    leftmost and don't overlap. The Parquet table at ``ledger_path`` names each content by
    its SHA-256 and keeps what each version of the rules found in it; only contents that it
    lacks are scanned, one copy each. A null text is an empty one and holds no secrets.
    """
    spark, version = blobs.sparkSession, rules_digest(rules)
    texts = blobs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = stored(texts.select("id", content_digest(F.col("text")).alias("digest")), "blobs")
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)  # so that it exists
    found = [_matches(rule, place) for place, rule in enumerate(rules)]
    (unseen_texts(texts, rows, _scanned(spark, ledger_path, version))
     .select("digest", F.lit(version).alias("rules_digest"), F.sort_array(F.concat(*found)).alias("findings"))
     .write.mode("append").parquet(ledger_path))
    return (rows.join(_scanned(spark, ledger_path, version), "digest", "left")
            .select(F.col("id").alias(id_col), "findings"))


def _scanned(spark, ledger_path: str, version: str) -> DataFrame:
    return (spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
            .where(F.col("rules_digest") == version).select("digest", "findings").dropDuplicates(["digest"]))


def _matches(rule: Rule, place: int) -> Column:
    """All matches of a rule in ``text``, with their places.

    The pieces between matches and the matches themselves alternate, so their lengths add
    up to the places.
    """
    pattern = F.lit(rule.pattern)
    between = F.split("text", rule.pattern, -1)
    steps = F.arrays_zip(between.alias("gap"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["gap"])
        end = start + F.coalesce(F.length(step["match"]), F.lit(0))
        one = F.array(F.struct(start.alias("start"), F.lit(place).alias("rule"), end.alias("end")))
        kept = F.coalesce(F.length(step["value"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["found"], one)).otherwise(state["found"]).alias("found"))

    walk = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda s: s["found"])
    return F.when(F.regexp_like("text", pattern), walk).otherwise(none)


def spans(findings: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Findings as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", kinds[f["rule"]], f["start"], f["end"])), ",")
