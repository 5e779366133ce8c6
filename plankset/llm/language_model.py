"""Log-probabilities of texts under a model of word pairs, held as shards of a compact trie.

A shard is the part of the trie below some words: their numbers, a rising pointer for each to its
successors, the successors' numbers and their quantised shares. All numbers are Elias-Fano coded and
searched as they lie in the table's buffers. No step needs the whole model in one place: words and
pairs travel to their shard once per block of texts, and the answers travel back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plankset.llm.monotone import Monotone, pack, unpack
from plankset.llm.tables import read, stored
from plankset.llm.words import mix, slices, split_words, text_bytes

END = np.uint64(0x5EED)  # the token after a text's last word; it also stands before the first
# Texts are taken in blocks of this many bytes; a word or pair travels once for each block.
BLOCK_BYTES = 12_000_000
# Tokens for each shard. A word with more successors than that is spread over several shards.
SHARD_TOKENS = 4_000_000
# Shares are kept as negative logarithms in steps of 1 / STEPS; 0 stands for an unseen pair.
STEPS = 4096
CLASSES = 64  # of words by the logarithm of their count; each has its own weight for single words


class Block(NamedTuple):
    """Several texts as numbered words: ``stream`` holds places in the other lists, text after text."""

    docs: list
    learn: np.ndarray
    sizes: np.ndarray
    stream: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs as places of both words, each token's pair, and how often each is to be learnt."""
        end = self.stream[-1]
        before = np.concatenate(([end], self.stream[:-1]))
        pair, which = np.unique(before * len(self.ids) + self.stream, return_inverse=True)
        learnt = np.bincount(which, np.repeat(self.learn, self.sizes), len(pair)).astype(np.int64)
        return pair // len(self.ids), pair % len(self.ids), which, learnt

    def by_shard(self, first: np.ndarray, second: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """The order of pairs by shard, first and second word, and the shard of each pair in that order."""
        parts = (self.counts[first] // SHARD_TOKENS + 1).astype(np.uint64)
        spread = mix(self.ids.astype(np.uint64))
        shard = ((spread[first] + spread[second] % parts) % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((self.ids[second], self.ids[first], shard))
        return order, shard[order]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, size=BLOCK_BYTES)):
        words = split_words(*text_bytes(batch.column("text")))
        tokens = np.insert(words.hashes, words.bounds[1:], END)
        vocabulary, stream = np.unique(tokens, return_inverse=True)
        sizes = np.diff(words.bounds) + 1
        learn = batch.column("learn").to_numpy(zero_copy_only=False).astype(bool)
        learnt = np.bincount(stream, np.repeat(learn, sizes), len(vocabulary)).astype(np.int64)
        yield pa.RecordBatch.from_pylist([{
            "block": int.from_bytes(os.urandom(8), "little") >> 1, "docs": batch.column("doc_id").to_pylist(),
            "learn": learn.tolist(), "sizes": sizes.tolist(), "stream": pack(stream), "words": vocabulary.tobytes(),
            "learnt": pack(learnt), "n_learnt": int(sizes[learn].sum()), "n_tokens": len(stream)}], _schema(BLOCKS))


BLOCKS = ("block long, docs array<long>, learn array<boolean>, sizes array<int>, stream binary, words binary, learnt binary, "
          "n_learnt long, n_tokens long")
TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_(), "double": pa.float64()}


def _schema(columns: str) -> pa.Schema:
    fields = [c.split(" ") for c in columns.split(", ")]
    return pa.schema([(name, pa.list_(TYPES[kind[6:-1]]) if kind.startswith("array") else TYPES[kind]) for name, kind in fields])


WORD_PIECES = "shard int, block long, words binary, learnt binary"
NUMBERED_WORDS = "shard int, block long, ids binary, counts binary, n_distinct long"


def _word_pieces(shards: int):
    """Each block's words, cut where a new shard begins."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            words, learnt = np.frombuffer(row["words"], np.uint64), unpack(row["learnt"])
            edges = np.searchsorted(words >> np.uint64(32), np.arange(shards + 1, dtype=np.uint64) * np.uint64(1 << 32) // np.uint64(shards))
            yield pa.RecordBatch.from_pylist([
                {"shard": k, "block": row["block"], "words": words[a:b].tobytes(), "learnt": pack(learnt[a:b])}
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b], _schema(WORD_PIECES))
    return cut


def _number_words(shards: int):
    """Number the words of a shard and answer every block with its words' numbers and counts."""
    def number(pieces: pa.Table) -> pa.Table:
        rows = pieces.to_pylist()
        own = [np.frombuffer(r["words"], np.uint64) for r in rows]
        words, which = np.unique(np.concatenate(own), return_inverse=True)
        counts = np.bincount(which, np.concatenate([unpack(r["learnt"]) for r in rows])).astype(np.int64)
        bounds = np.cumsum([0] + [len(o) for o in own])
        return pa.Table.from_pylist([{
            "shard": r["shard"], "block": r["block"], "ids": pack(which[a:b] * shards + r["shard"]), "counts": pack(counts[which[a:b]]),
            "n_distinct": int((counts > 0).sum()) if not a else 0} for r, a, b in zip(rows, bounds[:-1], bounds[1:])], _schema(NUMBERED_WORDS))
    return number


def _load(row: dict) -> Block:
    return Block(row["docs"], np.array(row["learn"], bool), np.array(row["sizes"], np.int64), unpack(row["stream"]),
                 unpack(row["ids"]), unpack(row["counts"]))


NUMBERED = "block long, docs array<long>, learn array<boolean>, sizes array<int>, stream binary, ids binary, counts binary"


def _join_numbers(block: pa.Table, words: pa.Table) -> pa.Table:
    row = block.to_pylist()[0]
    pieces = sorted(words.to_pylist(), key=lambda r: r["shard"])
    for column in ("ids", "counts"):
        row[column] = pack(np.concatenate([unpack(r[column]) for r in pieces]))
    return pa.Table.from_pylist([row], _schema(NUMBERED))


def to_gaps(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The differences between neighbours in groups of rising numbers; each group's first number stays."""
    gaps = np.diff(values, prepend=0)
    starts = np.cumsum(groups) - groups
    gaps[starts] = values[starts]
    return gaps


def from_gaps(gaps: np.ndarray, groups: np.ndarray) -> np.ndarray:
    total = np.cumsum(gaps)
    starts = np.cumsum(groups) - groups
    return total - np.repeat(total[starts] - gaps[starts], groups)


PAIR_PIECES = "shard int, block long, firsts binary, totals binary, successors binary, gaps binary, learnt binary"


def _pair_pieces(shards: int, learning: bool):
    """Each block's distinct pairs for every shard: first words with their counts, and the successors of each."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = _load(row)
            first, second, _, learnt = block.pairs()
            if learning:
                first, second, learnt = (x[learnt > 0] for x in (first, second, learnt))
            order, shard = block.by_shard(first, second, shards)
            first, second, learnt = first[order], second[order], learnt[order]
            rows, edges = [], np.flatnonzero(np.diff(shard, prepend=-1, append=-1)) if len(shard) else []
            for a, b in zip(edges[:-1], edges[1:]):
                new = np.flatnonzero(np.diff(first[a:b], prepend=-1))
                rows.append({"shard": int(shard[a]), "block": row["block"], "firsts": pack(block.ids[first[a:b][new]]),
                             "totals": pack(block.counts[first[a:b][new]]) if learning else None,
                             "successors": pack(successors := np.diff(new, append=b - a)),
                             "gaps": pack(to_gaps(block.ids[second[a:b]], successors)), "learnt": pack(learnt[a:b]) if learning else None})
            yield pa.RecordBatch.from_pylist(rows, _schema(PAIR_PIECES))
    return cut


LEVEL = ("size", "low_bits", "low", "high")
TRIE = ("shard int, " + ", ".join(f"{level}_{part} {'long' if part in LEVEL[:2] else 'binary'}" for level in ("words", "pointers", "successors")
                                 for part in LEVEL) + ", shares binary, singles array<long>, tokens array<long>")


def frequency_class(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1]


def _build_trie(pieces: pa.Table) -> pa.Table:
    """One shard's trie from the pairs of all blocks."""
    rows = pieces.to_pylist()
    every = lambda column: np.concatenate([unpack(r[column]) for r in rows])
    successors, learnt = every("successors"), every("learnt")
    second = from_gaps(every("gaps"), successors)
    first, total = np.repeat(every("firsts"), successors), np.repeat(every("totals"), successors)
    order = np.lexsort((second, first))
    first, total, second, learnt = first[order], total[order], second[order], learnt[order]
    new = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(second, prepend=-1) != 0))
    times, first, total, second = np.add.reduceat(learnt, new), first[new], total[new], second[new]
    starts = np.flatnonzero(np.diff(first, prepend=-1))
    # A word's successors are counted on from the last one of the word before, so that the level rises throughout.
    last = np.append(second[starts[1:] - 1], 0)[:len(starts)] + 1
    base = np.cumsum(last) - last
    rising = second + np.repeat(base, np.diff(starts, append=len(second)))
    levels = {"words": first[starts], "pointers": np.append(starts, len(first)), "successors": rising}
    kind = frequency_class(total)
    shares = 1 + np.round(STEPS * np.log10(total / times)).astype(np.uint16)
    return pa.Table.from_pylist([{
        "shard": rows[0]["shard"], "shares": shares.tobytes(),
        "singles": np.bincount(kind, times == 1, CLASSES).astype(np.int64).tolist(),
        "tokens": np.bincount(kind, times, CLASSES).astype(np.int64).tolist(),
        **{f"{level}_{part}": x for level, values in levels.items() for part, x in zip(LEVEL, Monotone.encode(values))}}], _schema(TRIE))


ANSWERS = "shard int, block long, shares binary"


def _look_up(trie: pa.Table, pieces: pa.Table) -> pa.Table:
    """The quantised share of every pair asked for; a pair is searched for among its first word's successors only."""
    part = lambda name: trie.column(name).chunk(0)[0]
    levels = {level: Monotone.load(*(part(f"{level}_{x}").as_py() for x in LEVEL[:2]),
                                   *(part(f"{level}_{x}").as_buffer() for x in LEVEL[2:]))
              for level in ("words", "pointers", "successors")} if len(trie) else {}
    shares = np.frombuffer(part("shares").as_buffer(), np.uint16) if levels else None
    answers = []
    for row in pieces.to_pylist():
        n = unpack(row["successors"])
        second = from_gaps(unpack(row["gaps"]), n)
        found = np.zeros(len(second), np.uint16)
        if levels:
            word = levels["words"].find(unpack(row["firsts"]))
            known = np.maximum(word, 0)
            start, end = levels["pointers"].get(known), levels["pointers"].get(known + 1)
            base = np.where(start > 0, levels["successors"].get(np.maximum(start - 1, 0)) + 1, 0)
            at = levels["successors"].find(second + np.repeat(base, n))
            held = (at >= 0) & np.repeat(word >= 0, n) & (at < np.repeat(end, n))
            found[held] = shares[at[held]]
        answers.append({"shard": row["shard"], "block": row["block"], "shares": pack(found)})
    return pa.Table.from_pylist(answers, _schema(ANSWERS))


SCORES = "doc_id long, learnt boolean, n_tokens long, n_known long, base_score double, score double"


def _score(shards: int, tokens: int, distinct: int, single: np.ndarray):
    """Sum up each text from its pairs' shares; ``single`` weighs the single word for each class of the word before."""
    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = _load(blocks.to_pylist()[0])
        first, second, which, _ = block.pairs()
        order, _ = block.by_shard(first, second, shards)
        shares = np.empty(len(order), np.int64)
        shares[order] = np.concatenate([unpack(r["shares"]) for r in sorted(answers.to_pylist(), key=lambda r: r["shard"])])
        alone = (block.counts + 0.5) / (tokens + 0.5 * (distinct + 1))
        weight = single[frequency_class(block.counts[first])]
        both = weight * alone[second] + (1 - weight) * np.where(shares > 0, 10.0 ** ((1 - shares) / STEPS), 0)
        starts = np.cumsum(block.sizes) - block.sizes
        return pa.table({
            "doc_id": block.docs, "learnt": block.learn, "n_tokens": block.sizes,
            "n_known": np.add.reduceat((block.counts > 0).astype(np.int64)[block.stream], starts),
            "base_score": np.add.reduceat(np.log10(alone)[block.stream], starts),
            "score": np.add.reduceat(np.log10(both)[which], starts)}, _schema(SCORES))
    return score


def text_scores(documents: DataFrame) -> DataFrame:
    """Learn a model from the ``documents`` with ``learn`` set and score all of them (``doc_id, text, learn``).

    Returns, for each row, ``doc_id, learnt, n_tokens, n_known, train_tokens, base_score, score``. Tokens are the
    lower-cased words and one end for each text; known ones occur in the learnt texts, which hold ``train_tokens``.
    ``base_score`` is the log10 probability by single words with half an occurrence added to each; ``score`` is that by
    the pair model: a word's share among the successors of the word before, mixed with its single probability. The
    weight of the latter is the chance that a successor is new, taken from the pairs that occur once after words of
    similar frequency.

    Null and empty texts are a single end; a null ``learn`` counts as false. With nothing to learn from, both scores
    say that every token is equally unknown. Repeated rows are scored, and learnt, as often as they occur.
    """
    blocks = stored(documents.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn")).mapInArrow(_blocks, BLOCKS), "blocks")
    sizes = blocks.agg(F.coalesce(F.sum("n_learnt"), F.lit(0)).alias("learnt"), F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("all")).first()
    shards = 1 + sizes["all"] // SHARD_TOKENS
    words = stored(blocks.select("block", "words", "learnt").mapInArrow(_word_pieces(shards), WORD_PIECES).groupBy("shard").applyInArrow(
        _number_words(shards), NUMBERED_WORDS), "words")
    distinct = words.agg(F.coalesce(F.sum("n_distinct"), F.lit(0))).first()[0]
    numbered = stored(blocks.drop("words", "learnt", "n_learnt", "n_tokens").groupBy("block").cogroup(words.groupBy("block")).applyInArrow(_join_numbers, NUMBERED), "numbered")

    tries = stored(numbered.mapInArrow(_pair_pieces(shards, True), PAIR_PIECES).groupBy("shard").applyInArrow(_build_trie, TRIE), "trie")
    classes = tries.select(F.posexplode(F.arrays_zip("singles", "tokens")).alias("class", "n")).groupBy("class").agg(
        F.sum("n.singles").alias("singles"), F.sum("n.tokens").alias("tokens")).where("tokens > 0").collect()
    single = np.ones(CLASSES)
    for row in classes:
        single[row["class"]] = (row.singles + 0.5) / (row.tokens + 1)
    pieces = numbered.mapInArrow(_pair_pieces(shards, False), PAIR_PIECES)
    answers = tries.groupBy("shard").cogroup(pieces.groupBy("shard")).applyInArrow(_look_up, ANSWERS)
    return numbered.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(shards, sizes.learnt, distinct, single), SCORES).withColumn("train_tokens", F.lit(sizes.learnt).cast("long"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents`` under a model learnt from four fifths of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = text_scores(read(spark, root, "documents", "doc_id", "text").withColumn("learn", ~held_out))
    return scores.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
