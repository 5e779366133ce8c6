"""Recurring lines found through a tree of line templates, and dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plankset.llm.tables import read, stored

FIELD = "<*>"
MIN_CONTEXTS = 8
# Orders in which a document's other lines are ranked; the first and the last line of each stand for it.
ORDERS = 4


def line_templates(text: Column) -> Column:
    """One template number per line of ``text``; null for blank lines.

    A token with a digit is a variable field and counts as the same mark wherever it stands. Lines share a template when
    they have as many tokens and agree in all others, from the leading ones to the last. A line of which half or more
    is variable has no template but itself, so tables of numbers are not taken for one repeated line.
    """
    masked = F.regexp_replace(text, r"(?<!\S)[^\s\d]*+\d\S*", FIELD)
    tokens = F.transform(F.split(masked, "\n"), lambda line: F.split(F.trim(line), r"\s+"))
    fields = lambda t: F.size(F.filter(t, lambda token: token == FIELD))
    return F.zip_with(tokens, F.split(text, "\n"), lambda t, line: F.when(
        (F.size(t) > 1) | (t[0] != ""), F.when(fields(t) * 2 < F.size(t), F.xxhash64(F.size(t), t)).otherwise(F.xxhash64(line))))


def between_varied_lines(templates: DataFrame) -> DataFrame:
    """The ``template`` of lines whose direct neighbours vary, from ``(doc_id, templates)``.

    A template counts when at least ``MIN_CONTEXTS`` different lines stand before it and as many
    after it. Lines of copied documents always keep the same neighbours, so they are not taken for
    boilerplate, however many copies there are. At a document's edge the next line on the other
    side stands in for the missing neighbour.
    """
    lines = templates.select(F.filter("templates", F.isnotnull).alias("t")).select("t", F.posexplode("t").alias("at", "template"))
    line = lambda at: F.get("t", at)
    at = F.col("at")
    before = F.coalesce(line(at - 1), line(at + 2), F.lit(0))
    after = F.coalesce(line(at + 1), line(at - 2), F.lit(0))
    sides = lines.select("template", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), before.alias("other")), F.struct(F.lit(1).alias("side"), after.alias("other")))).alias("n"))
    contexts = sides.select("template", "n.*").distinct().groupBy("template").agg(
        F.count_if(F.col("side") == 0).alias("before"), F.count_if(F.col("side") == 1).alias("after"))
    return contexts.where(f"before >= {MIN_CONTEXTS} and after >= {MIN_CONTEXTS}").select("template")


def in_varied_documents(templates: DataFrame) -> DataFrame:
    """The ``template`` of lines that stand in many different documents, from ``(doc_id, templates)``.

    The lines of a repeated block keep their neighbours, but not the rest of their documents. Each
    of several random orders picks two other lines of a document, its first and its last, and a
    template counts when at least half of the picks vary. Copies agree in all picks and edited
    copies in most, so they count about once. A pick leaves one of 64 marks on the template, and
    ``MIN_CONTEXTS`` different marks are needed.
    """
    orders = [lambda t, k=k: F.xxhash64(t, F.lit(k)) for k in range(ORDERS)]
    lines = templates.select(F.array_distinct(F.filter("templates", F.isnotnull)).alias("t")).select(
        *[F.sort_array(F.transform("t", order)).alias(f"order{k}") for k, order in enumerate(orders)], "t").select(
        *[F.array(F.get(f"order{k}", F.lit(0)), F.get(f"order{k}", F.lit(1)), F.get(f"order{k}", F.size("t") - 1),
                  F.get(f"order{k}", F.size("t") - 2)).alias(f"order{k}") for k in range(ORDERS)],
        F.explode("t").alias("template"))
    marks = []
    for k, order in enumerate(orders):
        ends, own = F.col(f"order{k}"), order(F.col("template"))
        for at in (0, 2):
            other = F.when(ends[at] == own, ends[at + 1]).otherwise(ends[at])
            marks.append(F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(other, F.lit(64)).cast("int")))))
    varied = sum((F.coalesce(m, F.lit(0)) >= MIN_CONTEXTS).cast("int") for m in marks)
    return lines.groupBy("template").agg(varied.alias("varied")).where(f"varied >= {ORDERS}").select("template")


def recurring_templates(templates: DataFrame) -> DataFrame:
    """The ``template`` of lines that recur across documents, alone or in a block, from ``(doc_id, templates)``."""
    return between_varied_lines(templates).union(in_varied_documents(templates)).distinct()


def without_recurring_lines(documents: DataFrame) -> DataFrame:
    """``documents`` (``doc_id``, ``text`` and any others) with recurring lines cut from ``text``.

    The column ``removed_lines`` is added: the numbers of the lines cut, from 0, null where there
    are none. All other rows and columns stay as they are; a document of nothing but recurring
    lines keeps an empty text. Null and empty texts are unchanged. Rows that share a ``doc_id``
    must share their text.
    """
    templates = stored(documents.select("doc_id", line_templates(F.col("text")).alias("templates")), "templates")
    recurring = stored(recurring_templates(templates), "recurring")
    removed = (templates.select("doc_id", F.posexplode("templates").alias("line", "template"))
               .join(recurring, "template").groupBy(F.col("doc_id").alias("id"))
               .agg(F.sort_array(F.collect_set("line")).alias("lines")))
    d, r = documents.alias("d"), removed.alias("r")
    kept = F.array_join(F.filter(F.split("d.text", "\n"), lambda line, at: ~F.array_contains("r.lines", at)), "\n")
    text = F.when(F.col("r.lines").isNull(), F.col("d.text")).otherwise(kept).alias("text")
    return d.join(r, F.col("d.doc_id") == F.col("r.id"), "left").select(
        *(text if c == "text" else F.col(f"d.`{c}`") for c in documents.columns if c != "removed_lines"), F.col("r.lines").alias("removed_lines"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table's texts without recurring lines."""
    return without_recurring_lines(read(spark, root, "documents", "doc_id", "text"))
