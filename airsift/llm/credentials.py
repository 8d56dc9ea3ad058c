"""Secrets in every version of every file, scanning each content once.

Contents are addressed by their SHA-256. A ledger table records which rules, in which
wording, have been run over which content and what they found. A scan runs only the pairs
of content and rule that the ledger lacks, appends them, and joins the findings back to all
the paths and versions that hold the content.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airsift.llm.spans import find_spans, listed

# Rules by kind: a Java pattern and the pattern that the whole match must satisfy.
RULES = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
               r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$"""),
    "access": (r"AKIA[A-Z0-9]{16,}+", ""),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", ""),
    "private_key": (r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----", ""),
    "web_token": (r"\beyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", ""),
    "service_key": (r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}+|xox[abeprs]-[A-Za-z0-9-]{10,}+|AIza[A-Za-z0-9_-]{35})", ""),
    "login_url": (r"\b[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,100}:[^\s:/@]{1,100}@", ""),
}
BASE = ("assign", "access", "hex")
LEDGER = "blob string, rules array<string>, found array<struct<start:int,kind:string,end:int>>"


def rule_version(kind: str, rules: dict = RULES) -> str:
    """Names a rule and its wording, so a changed rule counts as unseen."""
    return f"{kind}-{hashlib.sha256(repr(rules[kind]).encode()).hexdigest()[:12]}"


def _scan(text: Column, kind: str, rules: dict) -> Column:
    pattern, accepted = rules[kind]
    spans = find_spans(text, pattern)
    if accepted:
        spans = F.filter(spans, lambda s: s["value"].rlike(accepted))
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def scan_versions(versions: DataFrame, ledger: str, keys: list[str], text_col: str = "text",
                  rules: dict = RULES) -> DataFrame:
    """``keys`` and ``found``, one row per row of ``versions``, from the whole text.

    ``keys`` name the columns that tell versions apart (a path, a revision). ``ledger`` is the
    path of the ledger table, made if missing and only ever appended to; a scan that is
    repeated after a failure may record a finding twice, which is read as one. ``found`` is
    an array of ``start, kind, end`` by start, then by the order of ``rules``. Null texts count
    as empty; an empty table adds nothing.
    """
    spark = versions.sparkSession
    wanted = {rule_version(kind, rules): kind for kind in rules}
    text = F.coalesce(F.col(text_col), F.lit(""))
    held = versions.select(*keys, F.sha2(text, 256).alias("blob"))
    # An empty append makes the table, so that it can be read.
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    records = spark.read.schema(LEDGER).parquet(ledger)
    seen = records.select("blob", F.explode("rules").alias("rule")).filter(F.col("rule").isin(*wanted)) \
        .groupBy("blob").agg(F.collect_set("rule").alias("seen"))

    contents = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")) \
        .groupBy("blob").agg(F.first("text").alias("text"))
    unseen = contents.join(seen, "blob", "left").withColumn(
        "rules", F.array_except(F.array(*[F.lit(v) for v in wanted]), F.coalesce("seen", F.array().cast("array<string>"))))
    nothing = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    found = [F.when(F.array_contains("rules", version), _scan(F.col("text"), kind, rules)).otherwise(nothing)
             for version, kind in wanted.items()]
    unseen.filter(F.size("rules") > 0).select("blob", "rules", F.concat(*found).alias("found")) \
        .write.mode("append").parquet(ledger)

    # A blob has one record per change of the rules, so its findings stay few.
    current = spark.read.schema(LEDGER).parquet(ledger).filter(F.size("found") > 0) \
        .filter(F.arrays_overlap("rules", F.array(*[F.lit(v) for v in wanted]))) \
        .select("blob", "rules", F.explode("found").alias("s")) \
        .filter(F.exists("rules", lambda r: r.isin(*wanted) & r.startswith(F.concat("s.kind", F.lit("-"))))) \
        .groupBy("blob").agg(F.collect_set("s").alias("found"))
    order = F.create_map(*[x for i, kind in enumerate(rules) for x in (F.lit(kind), F.lit(i))])
    by_place = F.array_sort("found", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                            .otherwise(F.element_at(order, a["kind"]) - F.element_at(order, b["kind"])))
    return held.join(current, "blob", "left").select(*keys, "blob", F.coalesce(by_place, nothing).alias("found"))


def credential_digest(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the base rules' spans, and all spans as text."""
    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    return found.select(
        "doc_id", *[F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
                    for kind in BASE],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
