"""Document fingerprints: invertible Bloom lookup sketches of paragraphs, compared by subtraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plankset.llm.tables import let, read

# A paragraph is a line, but the opening of a text is one by itself, up to its first full stop after 40 characters or 80
# in all. So a text of a single line still resembles a version with another ending.
PARAGRAPH = r"\A(?:[^\n]{40,80}?[.!?] |[^\n]{80})|[^\n]+"
# Each paragraph goes to one cell in each of three rows.
ROWS, WIDTH = 3, 8
PEELS = 8
# Paragraphs of both texts for each part of the first larger sketch, and how much larger each next one is.
PART_PARAGRAPHS, GROWTH, RETRIES = 10, 4, 5


def paragraphs(text: Column) -> Column:
    """Digests of the distinct non-blank paragraphs of ``text``."""
    found = F.transform(F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0)), lambda part: F.trim(part))
    return F.array_distinct(F.transform(F.filter(found, lambda part: part != ""), lambda part: F.xxhash64(part)))


def _cell(cell: Column, n: Column, keys: Column, checks: Column) -> Column:
    return F.struct(cell["mask"].alias("mask"), cell["want"].alias("want"), n.alias("n"), keys.alias("keys"), checks.alias("checks"))


def _filled(digests: Column, row: int, place: int) -> Column:
    mask, want = (WIDTH - 1) << (8 * row + 4), place << (8 * row + 4)
    number = lambda value: F.lit(value).cast("long")
    empty = F.struct(number(mask).alias("mask"), number(want).alias("want"), F.lit(0).alias("n"), number(0).alias("keys"),
                     F.lit(0).alias("checks"))
    return F.aggregate(F.filter(digests, lambda d: d.bitwiseAND(number(mask)) == number(want)), empty, lambda c, d: _cell(
        c, c["n"] + 1, c["keys"].bitwiseXOR(d), c["checks"].bitwiseXOR(F.hash(d))))


def sketch(digests: Column) -> Column:
    """The cells of ``digests``: how many fell there, the XOR of them and of their checks.

    A digest belongs to a cell when its bits under the cell's ``mask`` are those of ``want``.
    """
    return F.array(*[_filled(digests, row, place) for row in range(ROWS) for place in range(WIDTH)])


def difference(one: Column, other: Column) -> Column:
    """How many digests only one of two sketches holds; null where they can't be recovered.

    After subtraction only those digests remain. A cell with a single one shows it; taking it out
    of its other cells lays open more, until all cells are empty or none shows any.
    """
    cells = F.zip_with(one, other, lambda a, b: _cell(
        a, a["n"] - b["n"], a["keys"].bitwiseXOR(b["keys"]), a["checks"].bitwiseXOR(b["checks"])))
    single = lambda c: (F.abs(c["n"]) == 1) & (F.hash(c["keys"]) == c["checks"])

    def peel(state: Column, _: Column) -> Column:
        shown = F.array_distinct(F.transform(F.filter(state["cells"], single), lambda c: F.struct(
            c["n"].alias("n"), c["keys"].alias("keys"), c["checks"].alias("checks"))))
        return let(shown, lambda found: F.when(F.size(found) == 0, state).otherwise(F.struct(
            F.transform(state["cells"], lambda cell: F.aggregate(
                F.filter(found, lambda f: f["keys"].bitwiseAND(cell["mask"]) == cell["want"]), cell,
                lambda c, f: _cell(c, c["n"] - f["n"], c["keys"].bitwiseXOR(f["keys"]), c["checks"].bitwiseXOR(f["checks"])))).alias("cells"),
            (state["found"] + F.size(found)).alias("found"))))

    end = F.aggregate(F.sequence(F.lit(1), F.lit(PEELS)), F.struct(cells.alias("cells"), F.lit(0).alias("found")), peel)
    return let(end, lambda e: F.when(F.forall(e["cells"], lambda c: (c["n"] == 0) & (c["keys"] == 0)), e["found"]))


def likeness(one: Column, other: Column, one_sketch: Column, other_sketch: Column) -> Column:
    """The share of two texts' paragraphs that they have in common, from 0 to 1; 1 for two empty texts.

    Where the fingerprints differ too much to be decoded, larger sketches of several parts follow,
    each with the digests of one range, growing until every part can be. Should none do, the
    digests themselves are compared.
    """
    both = F.size(one) + F.size(other)
    part = lambda digests, parts, k: let(F.filter(digests, lambda d: F.pmod(F.shiftright(d, 32), parts) == k), sketch)
    larger = lambda parts: F.aggregate(
        F.sequence(F.lit(0), parts - 1), F.lit(0),
        lambda total, k: F.when(total.isNotNull(), total + difference(part(one, parts, k), part(other, parts, k))))
    parts = F.transform(F.sequence(F.lit(0), F.lit(RETRIES - 1)), lambda k: (
        (F.floor(both / PART_PARAGRAPHS) + 2) * F.pow(F.lit(GROWTH), k)).cast("int"))
    retried = F.aggregate(parts, F.lit(None).cast("int"), lambda done, size: F.when(done.isNotNull(), done).otherwise(larger(size)))
    exact = F.size(F.array_except(one, other)) + F.size(F.array_except(other, one))
    apart = F.coalesce(difference(one_sketch, other_sketch), retried, exact)
    return F.when(both == 0, F.lit(1.0)).otherwise(let(apart, lambda d: (both - d) / (both + d)))


def fingerprint(cells: Column) -> Column:
    """A sketch as text: count, digests and checks of each cell."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(".", c["n"], F.hex(c["keys"]), F.hex(c["checks"]))), " ")


def with_next_text(documents: DataFrame, ranges: int) -> DataFrame:
    """``(doc_id, text, next_text)``, where the next document has the next smaller id, the last one the first.

    Ids are dealt to ranges of about equal size, so each is ordered by itself; only the texts at
    the edges of ranges, one for each, travel to another.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bounds = documents.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [0.5], 10 * ranges)).first()[0]
    limits = F.array(*[F.lit(b).cast("long") for b in sorted(set(bounds or []))])
    ranged = documents.withColumn("range", F.size(F.filter(limits, lambda b: b < F.col("doc_id"))))
    order = Window.partitionBy("range").orderBy(F.desc("doc_id"))
    inside = ranged.select("range", "doc_id", "text", F.lead("text").over(order).alias("next_text"),
                           F.lead("doc_id").over(order).isNull().alias("edge"))
    tops = ranged.groupBy("range").agg(F.max("doc_id").alias("top"))
    every = Window.orderBy(F.desc("range"))
    following = tops.select("range", F.coalesce(F.lead("top").over(every), F.max("top").over(
        every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("top"))
    edges = documents.withColumnRenamed("text", "edge_text").join(
        F.broadcast(following), F.col("doc_id") == F.col("top")).select(F.col("range").alias("edge_range"), "edge_text").dropDuplicates(["edge_range"])
    return inside.join(edges, F.col("edge") & (F.col("range") == F.col("edge_range")), "left").select(
        "doc_id", "text", F.when(F.col("edge"), F.col("edge_text")).otherwise(F.col("next_text")).alias("next_text"))


def compare_edits(documents: DataFrame, ranges: int) -> DataFrame:
    """Fingerprints of every text in ``documents`` (``doc_id``, ``text``) and of an edited version.

    The edited text keeps the first half; the second is replaced by as many code points from the
    start of the next document, or all it has. Null counts as empty, a repeated row as a document of its own. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``, the last two being
    the ``likeness`` to the edited and to the next text.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    texts = with_next_text(documents, ranges).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)))
    versions = texts.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                            paragraphs(F.col("text")).alias("own"), paragraphs(F.col("edited")).alias("edited"),
                            paragraphs(F.col("next_text")).alias("next"))
    sketches = versions.select("*", *[sketch(F.col(c)).alias(f"{c}_sketch") for c in ("own", "edited", "next")])
    near = lambda other: likeness(F.col("own"), F.col(other), F.col("own_sketch"), F.col(f"{other}_sketch"))
    return sketches.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own_sketch")).alias("fingerprint"),
                           fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
                           near("edited").alias("near_edited"), near("next").alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the ``documents`` table, over as many id ranges as shuffles have partitions."""
    return compare_edits(read(spark, root, "documents", "doc_id", "text"), int(spark.conf.get("spark.sql.shuffle.partitions")))
