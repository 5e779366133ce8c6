"""Secrets in texts, scanned once for each content and rule version through a ledger."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plankset.llm.tables import let, read, stored


class Rule(NamedTuple):
    """A pattern whose ``group`` must have ``least`` characters; change ``version`` with the pattern."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


BASE_RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", 1, r"[0-9a-f]{16,}", 0, 16),
)
MORE_RULES = (
    Rule("jwt", 1, r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 28),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 0, 27),
    Rule("personal_token", 1, r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
)
RULES = BASE_RULES + MORE_RULES
# Matches whose offsets are added up together.
BLOCK = 256


def _placed(found: Column, gaps: Column) -> Column:
    """``{start, end, match}`` of every match, given the text before each; ``end`` is exclusive.

    Offsets add up inside blocks first and then over the blocks, as a running array is copied at each step.
    """
    steps = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda match, gap: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("size"), match.alias("match")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("done"))
    step = lambda state, x: F.struct(
        (state["at"] + x["gap"] + x["size"]).alias("at"), F.concat(state["done"], F.array(F.struct(
            (state["at"] + x["gap"]).alias("start"), (state["at"] + x["gap"] + x["size"]).alias("end"), x["match"].alias("match")))).alias("done"))
    within = lambda all_steps: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_steps) - 1) / BLOCK).cast("int")), lambda k: F.aggregate(
        F.slice(all_steps, k * BLOCK + 1, F.lit(BLOCK)), nothing, step))
    starts = lambda blocks: F.aggregate(blocks, F.array(F.lit(0)), lambda sums, b: F.concat(
        sums, F.array(F.element_at(sums, -1) + b["at"])))
    return let(let(steps, within), lambda blocks: F.flatten(F.zip_with(
        blocks, F.slice(starts(blocks), F.lit(1), F.size(blocks)), lambda b, before: F.transform(b["done"], lambda m: F.struct(
            (m["start"] + before).alias("start"), (m["end"] + before).alias("end"), m["match"].alias("match"))))))


def spans(text: Column, rule: Rule) -> Column:
    """The matches of ``rule`` in ``text`` as ``{start, end}`` in code points, end exclusive.

    One pass of the pattern gives the matches and, where there are any, another the text between them.
    """
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    located = let(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, _placed(found, F.split(text, rule.pattern, -1))).otherwise(none))
    secret = lambda m: F.regexp_extract(m["match"], rule.pattern, rule.group) if rule.group else m["match"]
    return F.transform(F.filter(located, lambda m: F.length(secret(m)) >= rule.least),
                       lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))


def content_id(text: str = "text") -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_new(versions: DataFrame, rules: tuple[Rule, ...] = RULES, ledger: DataFrame | None = None) -> DataFrame:
    """The ledger's new rows for ``versions`` (``path``, ``text``): every content and rule it has not seen.

    A ledger row is ``blob, kind, version, spans``. The same content is scanned once, whatever the
    number of paths that hold or ever held it, and again only for rules with a new version. Repeated
    rows of one path repeat its ledger rows, which count once in ``findings``.
    """
    blobs = versions.select("path", content_id().alias("blob")).groupBy("blob").agg(F.min("path").alias("path"))
    todo = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    if ledger is not None:
        open_rules = blobs.select("blob", F.explode(todo).alias("r")).select("blob", "r.*").join(
            ledger, ["blob", "kind", "version"], "left_anti")
        blobs = blobs.join(open_rules.groupBy("blob").agg(F.collect_set("kind").alias("kinds")), "blob")
    else:
        blobs = blobs.withColumn("kinds", F.array(*[F.lit(r.kind) for r in rules]))
    # Identifiers travel to the texts, not texts to their copies.
    contents = versions.join(blobs.hint("shuffle_hash"), "path").where(content_id() == F.col("blob"))
    results = [F.when(F.array_contains("kinds", r.kind), F.struct(
        F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), spans(F.col("text"), r).alias("spans"))) for r in rules]
    return contents.select("blob", F.explode(F.filter(F.array(*results), F.isnotnull)).alias("r")).select(
        "blob", "r.kind", "r.version", F.coalesce("r.spans", F.array()).alias("spans"))


def findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(path, found)``: for every path, all spans of its content in order of start, then of ``rules``.

    Each is ``{start, rank, kind, end}``, where ``rank`` is the rule's place in ``rules``.
    """
    rank = F.create_map(*[F.lit(x) for k, r in enumerate(rules) for x in (f"{r.kind}@{r.version}", k)])
    rows = ledger.withColumn("rank", rank[F.concat_ws("@", "kind", "version")]).where("rank is not null and size(spans) > 0")
    by_blob = rows.groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), F.col("rank").alias("rank"), F.col("kind").alias("kind"), s["end"].alias("end"))))))).alias("found"))
    return versions.select("path", content_id().alias("blob")).join(by_blob, "blob", "left").select(
        "path", F.coalesce("found", F.array()).alias("found"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of the secrets in every document; ``base_sha256`` covers the base rules alone."""
    versions = read(spark, root, "documents", "doc_id", "text").withColumnRenamed("doc_id", "path")
    ledger = stored(scan_new(versions), "ledger")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["rank"] < len(BASE_RULES))
    return findings(versions, ledger).select(
        F.col("path").alias("doc_id"), *[count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
