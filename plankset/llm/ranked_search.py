"""The best documents for each query text, found through sketches of hashed maxima."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plankset.llm.tables import read, stored
from plankset.llm.words import mix, slices, split_words, text_bytes

BEST = 10
# A sketch has 16 to 32 cells for each distinct term, and a term marks three of them: fewer than one
# in two hundred of the terms that a document lacks look as if it held them.
CELLS, MARKS = 16, 3
# Queries answered by one scan of the documents, and terms times queries (the table of weights that each task holds).
QUERIES_PER_SCAN, WEIGHTS_PER_SCAN = 500, 10_000_000
SEPARATORS = np.ones(256, dtype=bool)
SEPARATORS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
IMPACT = 1_000_000_000

RANKED_SQL = """
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
    FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY ALL),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS all_terms FROM sizes),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
            FROM counts, totals GROUP BY term, docs),
query AS (SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                    '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
          FROM benchmark),
scores AS (SELECT item_id, doc_id,
                  sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // all_terms))))::BIGINT AS score
           FROM query JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""


class Counts(NamedTuple):
    """Distinct terms of several texts: the text, the hash and the number of occurrences of each."""

    text: np.ndarray
    term: np.ndarray
    times: np.ndarray
    sizes: np.ndarray  # terms of each text, with repeats


def term_counts(texts: pa.Array) -> Counts:
    words = split_words(*text_bytes(texts), SEPARATORS)
    sizes = np.diff(words.bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((words.hashes, text))
    term, text = words.hashes[order], text[order]
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(term)), bool), (term[1:] != term[:-1]) | (text[1:] != text[:-1]))))
    return Counts(text[new], term[new], np.diff(new, append=len(term)), sizes)


class Queries(NamedTuple):
    """Terms of several query texts: ``vocabulary`` is sorted; the rest names query, term and repeats of each pair."""

    ids: list
    vocabulary: np.ndarray
    query: np.ndarray
    term: np.ndarray
    repeats: np.ndarray

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ``terms`` some query holds, and their places in the vocabulary."""
        at = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        held = np.flatnonzero(self.vocabulary[at] == terms)
        return held, at[held]

    def matrix(self, weights: np.ndarray, kind: type) -> np.ndarray:
        """Weight times repeats for each query (row) and term of the vocabulary."""
        table = np.zeros((len(self.ids), len(self.vocabulary)), kind)
        table[self.query, self.term] = weights[self.term] * self.repeats
        return table


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries in blocks small enough to send to every task; those without terms are left out."""
    def block() -> Queries:
        vocabulary, term = np.unique(np.concatenate([c.term for c in held]), return_inverse=True)
        return Queries(ids, vocabulary, np.repeat(np.arange(len(ids)), [len(c.term) for c in held]), term,
                       np.concatenate([c.times for c in held]).astype(np.int64))

    ids, held, terms = [], [], 0
    for row in queries.toLocalIterator():
        own = term_counts(pa.array([row[1]], pa.string()))
        if not len(own.term):
            continue
        if ids and (len(ids) == QUERIES_PER_SCAN or (len(ids) + 1) * (terms + len(own.term)) > WEIGHTS_PER_SCAN):
            yield block()
            ids, held, terms = [], [], 0
        ids.append(row[0])
        held.append(own)
        terms += len(own.term)
    if ids:
        yield block()


def sketch_cells(terms: np.ndarray, cells: np.ndarray | int) -> Iterator[np.ndarray]:
    """The cells that each term marks in a sketch with that many cells, a power of two."""
    for k in range(MARKS):
        yield (mix(terms, 20 + k) & (np.uint64(cells) - np.uint64(1))).astype(np.int64)


def sketches(counts: Counts) -> list[bytes]:
    """One sketch for each text: a cell holds the greatest number of occurrences among its terms, up to 255.

    A document's impact grows with the occurrences alone, so this is the greatest impact too.
    """
    distinct = np.bincount(counts.text, minlength=len(counts.sizes))
    cells = 1 << np.ceil(np.log2(np.maximum(distinct, 2) * CELLS)).astype(np.int64)
    starts = np.cumsum(cells) - cells
    flat = np.zeros(int(cells.sum()), np.uint8)
    times = np.minimum(counts.times, 255).astype(np.uint8)
    for at in sketch_cells(counts.term, cells[counts.text].astype(np.uint64)):
        np.maximum.at(flat, starts[counts.text] + at, times)
    return [flat[a:a + n].tobytes() for a, n in zip(starts, cells)]


def _index(queries: Queries):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            counts = term_counts(batch.column("text"))
            ends = np.searchsorted(counts.text, np.arange(len(batch) + 1))
            digests = [hashlib.blake2b(counts.term[a:b].tobytes() + counts.times[a:b].tobytes(), digest_size=16).digest()
                       for a, b in zip(ends[:-1], ends[1:])]
            held, at = queries.find(counts.term)
            holders = np.bincount(at, minlength=len(queries.vocabulary))
            seen = np.flatnonzero(holders)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n": pa.array(counts.sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()), "sketch": pa.array(sketches(counts), pa.binary()),
                "seen": pa.array([seen] + [None] * (len(batch) - 1), pa.list_(pa.int32())),
                "holders": pa.array([holders[seen]] + [None] * (len(batch) - 1), pa.list_(pa.int64()))})
    return index


def length_norm(n: int, docs: int, all_terms: int) -> int:
    return 25 + 75 * n * docs // all_terms


def _bounds(queries: Queries, weights: np.ndarray, docs: int, all_terms: int, least: np.ndarray | None):
    """Rows ``(item, doc_id, digest, bound)``: each batch's best documents, or all whose bound reaches ``least``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = queries.matrix(weights, np.float32)
        for batch in (part for whole in batches for part in slices(whole, "sketch")):
            column = batch.column("sketch")
            _, starts, data = column.buffers()
            starts = np.frombuffer(starts, np.int32)[column.offset:column.offset + len(column) + 1]
            data, cells = np.frombuffer(data, np.uint8), np.diff(starts)
            norm = np.array([8 * length_norm(n, docs, all_terms) for n in batch.column("n").to_pylist()], np.float32)
            for size in np.unique(cells):
                rows = np.flatnonzero(cells == size)
                for rows in np.array_split(rows, -(-len(rows) * len(queries.vocabulary) // WEIGHTS_PER_SCAN)):
                    columns = np.ascontiguousarray(np.stack([data[starts[r]:starts[r] + size] for r in rows], axis=1))
                    times = None
                    for at in sketch_cells(queries.vocabulary, int(size)):
                        times = columns[at] if times is None else np.minimum(times, columns[at], out=times)
                    impact = times.astype(np.float32)
                    impact[times == 255] = 1e9
                    impact = IMPACT * impact / np.maximum(1, 1000 * impact + norm[rows])
                    bound = table @ impact * np.float32(1.001)  # above any error of rounding
                    if least is None:
                        at = np.argpartition(bound, -min(BEST, len(rows)), axis=1)[:, -BEST:]
                        query, at = np.repeat(np.arange(len(bound)), at.shape[1]), at.reshape(-1)
                    else:
                        query, at = np.nonzero(bound >= least[:, None])
                    where = pa.array(rows[at])
                    yield pa.record_batch({
                        "query": pa.array(query, pa.int32()), "doc_id": batch.column("doc_id").take(where),
                        "digest": batch.column("digest").take(where), "bound": pa.array(bound[query, at], pa.float32())})
    return search


def _exact(queries: Queries, weights: np.ndarray, docs: int, all_terms: int):
    """The exact score of each document for the ``queries`` listed beside it."""
    def rescore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = queries.matrix(weights, np.int64)
        for batch in (part for whole in batches for part in slices(whole)):
            counts = term_counts(batch.column("text"))
            held, term = queries.find(counts.term)
            ends = np.searchsorted(counts.text[held], np.arange(len(batch) + 1))
            asked = [np.array(q, np.int64) for q in batch.column("queries").to_pylist()]
            scores = []
            for row, own in enumerate(asked):
                part = slice(ends[row], ends[row + 1])
                norm = 8 * length_norm(int(counts.sizes[row]), docs, all_terms)
                times = counts.times[held[part]]
                scores.append(table[np.ix_(own, term[part])] @ (IMPACT * times // (1000 * times + norm)))
            yield pa.record_batch({
                "query": pa.array(np.concatenate(asked), pa.int32()),
                "doc_id": batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(batch)), [len(q) for q in asked]))),
                "score": pa.array(np.concatenate(scores), pa.int64())})
    return rescore


def _best_for_block(documents: DataFrame, queries: Queries) -> DataFrame:
    index = stored(documents.mapInArrow(
        _index(queries), "doc_id long, n long, digest binary, sketch binary, seen array<int>, holders array<long>"), "sketches", "zstd")
    totals = index.where("n > 0").agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    docs, all_terms = totals.docs, totals.terms
    holders = np.zeros(len(queries.vocabulary), np.int64)
    for row in index.where("seen is not null").select(F.explode(F.arrays_zip("seen", "holders")).alias("s")).groupBy(
            "s.seen").agg(F.sum("s.holders").alias("df")).collect():  # one row at most for each term of the block
        holders[row.seen] = row.df
    weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    own = queries, weights, docs, all_terms

    def bounds(least: np.ndarray | None) -> DataFrame:
        found = index.where("n > 0").select("doc_id", "n", "digest", "sketch").mapInArrow(
            _bounds(*own, least), "query int, doc_id long, digest binary, bound float")
        if least is None:
            return found.withColumn("at", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id"))).where(
                f"at <= {BEST}")
        copies = Window.partitionBy("query", "digest").orderBy("doc_id")  # equal texts score alike: the first ones will do
        return found.withColumn("at", F.row_number().over(copies)).where(f"at <= {BEST}")

    def scored(found: DataFrame) -> DataFrame:
        asked = stored(found.groupBy("doc_id").agg(F.collect_set("query").alias("queries")), "candidates")
        scores = documents.join(asked, "doc_id").select("doc_id", "text", "queries").mapInArrow(
            _exact(*own), "query int, doc_id long, score long").distinct()
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        return scores.where("score > 0").withColumn("rank", place).where(f"rank <= {BEST}")

    least = np.ones(len(queries.ids), np.float32)
    for row in scored(bounds(None)).where(f"rank = {BEST}").collect():
        least[row["query"]] = row.score
    ids = documents.sparkSession.createDataFrame(list(enumerate(queries.ids)), "query int, item_id long")
    return scored(bounds(least)).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def best_documents(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """The ten best ``documents`` (``doc_id, text``) for each of the ``queries`` (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``, best first; equal scores go by ``doc_id``. Terms are
    runs of letters and digits (every character beyond ASCII counts as one); rare terms weigh more, and repeats in a long
    document less. Fewer documents come back where fewer hold any term of the query.

    Every document is folded into a sketch from which an upper bound of its score follows. The
    documents with the highest bounds are scored exactly; the tenth best score is the threshold, and
    exactly the documents whose bound reaches it are scored in turn. So the result is that of scoring
    all documents. Null and empty texts have no terms and match nothing. A repeated row ranks once, but
    counts again in the statistics. Of several texts with one ``item_id`` the first in order is used.
    """
    documents = documents.select("doc_id", "text")
    queries = queries.groupBy(F.col("item_id").cast("long")).agg(F.min("text")).orderBy("item_id")
    result = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in query_blocks(queries):
        result = result.union(_best_for_block(documents, block))
    return result


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The best documents of the ``documents`` table for each ``benchmark`` item."""
    return best_documents(read(spark, root, "documents", "doc_id", "text"), read(spark, root, "benchmark", "item_id", "text"))
