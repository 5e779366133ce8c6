"""Phrases that occur more often than their parts suggest, counted by weighted automata."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plankset.llm.tables import read, stored
from plankset.llm.transducers import Transducer
from plankset.llm.words import mix, slices, split_words, text_bytes

MIN_COUNT, MAX_WORDS, PHRASES_PER_LANGUAGE = 100, 5, 2000
SHARD_WORDS = 4_000_000
# Bits of the table that marks frequent words and pairs. It is as large for any input; where it fills up, more rare
# phrases are counted before they are dropped.
FILTER_BITS = 1 << 27
BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = BREAKS.copy()
SEPARATORS[[0x20, 0x09]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

PHRASES_SQL = r"""
WITH pieces AS (
    SELECT doc_id, coalesce(lang, 'und') AS lang, unnest(string_split_regex(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
words AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
starts AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM words),
grams AS (SELECT lang, k, array_to_string(list_slice(w, i, i + k - 1), ' ') AS phrase
          FROM starts, range(1, 6) AS sizes(k) WHERE i + k - 1 <= len(w)),
counts AS (SELECT lang, k, phrase, count(*) AS a FROM grams GROUP BY ALL),
totals AS (SELECT lang, sum(a)::HUGEINT AS n FROM counts WHERE k = 1 GROUP BY ALL),
frequent AS (SELECT *, string_split(phrase, ' ') AS w FROM counts WHERE a >= 100),
cuts AS (
    SELECT f.lang, f.k, f.phrase, f.a, l.a AS l, r.a AS r, n, (1000 * f.a::HUGEINT * n) // (l.a::HUGEINT * r.a) AS score,
           row_number() OVER (PARTITION BY f.lang, f.phrase ORDER BY (1000 * f.a::HUGEINT * n) // (l.a::HUGEINT * r.a), cut.c) AS place
    FROM frequent f JOIN range(1, 5) AS cut(c) ON cut.c < f.k
    JOIN frequent l ON l.lang = f.lang AND l.phrase = array_to_string(list_slice(f.w, 1, cut.c), ' ')
    JOIN frequent r ON r.lang = f.lang AND r.phrase = array_to_string(list_slice(f.w, cut.c + 1, f.k), ' ')
    JOIN totals t ON t.lang = f.lang),
whole AS (
    SELECT * FROM cuts c WHERE place = 1 AND NOT EXISTS (
        SELECT 1 FROM frequent o WHERE o.lang = c.lang AND o.k > c.k AND o.a >= c.a AND contains(' ' || o.phrase || ' ', ' ' || c.phrase || ' ')))
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase))::BIGINT AS rank,
       phrase, a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM whole QUALIFY rank <= 2000
"""


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each word's key, whether the next word follows it in the same piece, its text, and where it stands in which bytes.

    Equal words of different languages have different keys.
    """
    data, bounds = text_bytes(batch.column("text"))
    words = split_words(data, bounds, SEPARATORS)
    langs = batch.column("lang").to_pylist()
    salt = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    text = np.repeat(np.arange(len(langs)), np.diff(words.bounds))
    keys = mix(words.hashes + np.array([salt[lang] for lang in langs], np.uint64)[text])
    piece = np.searchsorted(np.flatnonzero(BREAKS[data]), words.starts) + text
    return np.maximum(keys, np.uint64(1)), piece[1:] == piece[:-1], text, (data, words.starts, words.ends)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        keys, _, text, (data, starts, ends) = _words(batch)
        found, first, times = np.unique(keys, return_index=True, return_counts=True)
        lengths = (ends - starts)[first]
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        letters = LOWER[data[np.arange(offsets[-1]) + np.repeat(starts[first] - offsets[:-1], lengths)]]
        yield pa.record_batch({
            "lang": batch.column("lang").take(pa.array(text[first])),
            "word": pa.LargeStringArray.from_buffers(len(found), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string()),
            "key": pa.array(found.view(np.int64)), "n": pa.array(times, pa.int64())})


def _mark(path: np.ndarray) -> np.ndarray:
    """The bit of the filter for each row of one or two keys."""
    total = np.zeros(len(path), np.uint64)
    for column in path.T:
        total = mix(total + column)
    return (total % np.uint64(FILTER_BITS)).astype(np.int64)


def _filter(frequent: DataFrame) -> np.ndarray:
    """A bit map of the frequent phrases' marks, of one size for any number of them."""
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = np.array(batch.column("path").to_pylist(), np.int64).view(np.uint64)
            yield pa.record_batch({"mark": pa.array(_mark(paths) if len(paths) else [], pa.int64())})

    rows = frequent.select("path").mapInArrow(marks, "mark long").groupBy(F.expr("mark div 64").alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("mark") % 64).cast("int"))).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return bits.view(np.uint8)


def _marked(bits: np.ndarray, path: np.ndarray) -> np.ndarray:
    at = _mark(path)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


AUTOMATON = "shard int, labels array<binary>, successors array<binary>, weights array<binary>"
AUTOMATON_SCHEMA = pa.schema([("shard", pa.int32()), *((c, pa.list_(pa.binary())) for c in ("labels", "successors", "weights"))])


def _shard(paths: np.ndarray, words: int, shards: int) -> np.ndarray:
    """The shard of each path, by its first words."""
    total = np.zeros(len(paths), np.uint64)
    for column in paths.T[:words]:
        total = mix(total + column, 1)
    return (total % np.uint64(shards)).astype(np.int64)


def _automata(bits: np.ndarray, longer: bool, shards: int):
    """Each block's phrases of frequent parts, as one automaton for every shard.

    Pairs of frequent words come first. Then, from every word, the longest run of up to five words whose pairs are all
    frequent; it counts for all the phrases that begin it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            keys, joined, _, _ = _words(batch)
            if longer:
                good = np.flatnonzero(joined)
                joined[good[~_marked(bits, np.stack((keys[good], keys[good + 1]), axis=1))]] = False
                joined = np.concatenate((joined, np.zeros(MAX_WORDS, bool)))
                starts = np.flatnonzero(joined[:-1] & joined[1:])
                paths = np.zeros((len(starts), MAX_WORDS), np.uint64)
                inside = np.ones(len(starts), bool)
                for k in range(MAX_WORDS):
                    paths[inside, k] = keys[starts[inside] + k]
                    inside &= joined[starts + k]
            else:
                frequent = _marked(bits, keys[:, None])
                starts = np.flatnonzero(joined & frequent[:-1] & frequent[1:])
                paths = np.stack((keys[starts], keys[starts + 1]), axis=1)
            shard = _shard(paths, 3, shards)
            order = np.lexsort((*paths.T[::-1], shard))
            paths, shard = paths[order], shard[order]
            edges = np.flatnonzero(np.diff(shard, prepend=-1, append=-1)) if len(shard) else []
            yield pa.RecordBatch.from_pylist([
                {"shard": int(shard[a])} | Transducer.build(paths[a:b], np.ones(b - a, np.int64)).dump()
                for a, b in zip(edges[:-1], edges[1:])], AUTOMATON_SCHEMA)
    return count


def _paths(paths: np.ndarray) -> pa.Array:
    """Rows padded with zeros as lists of keys."""
    held = paths != 0
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(held.sum(axis=1)))), pa.int32()), pa.array(paths.view(np.int64)[held]))


def _frequent(least_words: int):
    """Unite a shard's automata and list the frequent phrases of at least that many words."""
    def unite(parts: pa.Table) -> pa.Table:
        whole = Transducer.union([Transducer.load(row) for row in parts.to_pylist()])
        paths, counts = whole.sequences(whole.totals(), MIN_COUNT)
        long = paths[:, least_words - 1] != 0
        return pa.table({"path": _paths(paths[long]), "a": pa.array(counts[long], pa.int64())})
    return unite


def _compose(shards: int):
    """Look up the count of parts in the automaton of all frequent phrases with the same first words."""
    def look_up(frequent: pa.Table, parts: pa.Table) -> pa.Table:
        def rows(column: pa.ChunkedArray) -> np.ndarray:
            lists = column.combine_chunks()
            lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
            lengths = lists.value_lengths().to_numpy()
            padded = np.zeros((len(lists), MAX_WORDS), np.int64)
            padded[np.arange(MAX_WORDS) < lengths[:, None]] = lists.flatten().to_numpy()
            return padded.view(np.uint64)

        paths, counts = rows(frequent.column("path")), frequent.column("a").to_numpy()
        order = np.lexsort(paths.T[::-1])
        automaton = Transducer.build(paths[order], counts[order])
        return parts.drop_columns(["shard"]).append_column("f", pa.array(automaton.look_up(rows(parts.column("part")), automaton.weights), pa.int64()))
    return look_up


def phrases(documents: DataFrame) -> DataFrame:
    """The phrases of each language that occur most often for the counts of their parts.

    ``documents`` has ``text`` and ``lang`` (null counts as ``und``). Returns ``lang, rank, phrase, a, l, r, n, score``:
    up to 2,000 phrases of two to five words that occur at least 100 times. ``a`` is the phrase's count, ``l`` and
    ``r`` those of the two parts that explain it best, ``n`` that of all words, and the score 1000 * a * n / (l * r),
    rounded down. Phrases don't reach across punctuation or line ends; a phrase that never occurs outside a longer one
    is left out. Case does not count. Null and empty texts have no words; repeated rows count each time.

    Phrases are counted among frequent words only, then among frequent pairs, as a phrase is never more frequent than
    its parts.
    """
    documents = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = stored(documents.mapInArrow(_count_words, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(
        F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    shards = 1 + (words.agg(F.sum("n")).first()[0] or 0) // SHARD_WORDS
    frequent = words.where(f"n >= {MIN_COUNT}").select(F.array("key").alias("path"), F.col("n").alias("a"))
    tables = [frequent]
    for longer in (False, True):
        found = documents.mapInArrow(_automata(_filter(tables[-1]), longer, shards), AUTOMATON).groupBy("shard").applyInArrow(
            _frequent(3 if longer else 2), "path array<long>, a long")
        tables.append(stored(found, "phrases"))
    frequent = tables[0].union(tables[1]).union(tables[2])
    candidates = tables[1].union(tables[2])

    # Everything with the same first two words is in one shard; a single word's own count is in another.
    shard = lambda path: F.pmod(F.xxhash64(F.slice(path, 1, 2)), F.lit(shards)).cast("int")
    cuts = candidates.select("path", "a", F.explode(F.sequence(F.lit(1), F.size("path") - 1)).alias("cut"))
    sides = cuts.select("path", "a", "cut", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.slice("path", F.lit(1), F.col("cut")).alias("part")),
        F.struct(F.lit(1).alias("side"), F.slice("path", F.col("cut") + 1, F.size("path")).alias("part")))).alias("s")).select(
        "path", "a", "cut", "s.side", "s.part", shard(F.col("s.part")).alias("shard"))
    parts = stored(frequent.withColumn("shard", shard(F.col("path"))).groupBy("shard").cogroup(sides.groupBy("shard")).applyInArrow(
        _compose(shards), "path array<long>, a long, cut int, side int, part array<long>, f long"), "parts")
    inner = parts.where("f = a and size(part) = size(path) - 1").select(F.col("part").alias("path")).distinct()

    names = words.where(f"n >= {MIN_COUNT}").select("key", "word", "lang")
    named = candidates.join(inner, "path", "left_anti").select("path", F.posexplode("path").alias("at", "key")).join(names, "key").groupBy("path").agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    scored = (parts.groupBy("path", "a", "cut").agg(F.max(F.expr("if(side = 0, f, null)")).alias("l"), F.max(F.expr("if(side = 1, f, null)")).alias("r"))
              .join(named, "path").join(totals, "lang")
              .withColumn("score", F.expr("(1000 * cast(a as decimal(19,0)) * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(f"rank <= {PHRASES_PER_LANGUAGE}").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of the ``documents`` table."""
    return phrases(read(spark, root, "documents", "text", "lang"))
