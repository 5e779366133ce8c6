"""Packing of tokenised documents into full training sequences by a grouping genetic algorithm."""

from __future__ import annotations

import os
import random
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plankset.llm.tables import read, stored
from plankset.llm.words import slices

SEQUENCE_TOKENS = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
# Pieces that evolve together in one task, and populations that exchange their best there.
ISLAND_PIECES, POPULATIONS, POPULATION_SIZE, GENERATIONS = 4000, 2, 3, 8
# A sequence with at most this many free tokens is final; other pieces are dealt to new islands, as
# long as every round leaves at most this share of its pieces.
SLACK, MOST_LEFT = 4, 0.75
CACHED_WORDS, CHUNKS_AT_ONCE, WORDS_AT_ONCE, TEXT_BYTES = 300_000, 20_000, 1000, 4_000_000
# A word with punctuation after it: the tokenizer always cuts in between, and ignores case.
PUNCTUATED = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
WORD = re.compile("[a-zß-öø-ÿ]+")
WORD_END = "</w>"


class WordTokenizer:
    """Token ids of whole texts, remembered for each word whatever its case and the punctuation after it.

    Made for the tokenizer in ``VOCABULARY``: it lower-cases, keeps words and punctuation apart, and marks the last token
    of a word with ``WORD_END``. So its model can take many plain words at once, without the steps that prepare other text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        tokens = self.words.get_vocab()
        self.last = np.zeros(max(tokens.values()) + 1, bool)
        self.last[[i for token, i in tokens.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    def learn(self, new: set[str]) -> None:
        """Remember the ids of words and other runs of characters."""
        words = [w for w in new if WORD.fullmatch(w)]
        for first in range(0, len(words), WORDS_AT_ONCE):
            some = words[first:first + WORDS_AT_ONCE]
            ids = np.array(self.words.encode_batch_fast([" ".join(some)])[0].ids, "<u4")
            data, start = ids.tobytes(), 0
            for word, end in zip(some, ((np.flatnonzero(self.last[ids]) + 1) * ids.itemsize).tolist(), strict=True):
                self.known[word], start = data[start:end], end
        others = list(new.difference(words))
        for first in range(0, len(others), WORDS_AT_ONCE):
            some = others[first:first + WORDS_AT_ONCE]
            for other, coded in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[other] = array("I", coded.ids).tobytes()

    def coded(self, chunks: pa.Array) -> np.ndarray:
        """The ids of each chunk, as bytes."""
        known, coded = self.known, np.empty(len(chunks), object)
        for first in range(0, len(chunks), CHUNKS_AT_ONCE):
            if len(known) > CACHED_WORDS:
                known.clear()
            some = chunks.slice(first, CHUNKS_AT_ONCE).to_pylist()
            parts = [(m[1].lower(), m[2]) if (m := PUNCTUATED.fullmatch(chunk)) else (chunk, "") for chunk in some]
            self.learn(set(chain.from_iterable(parts)).difference(known))
            coded[first:first + len(parts)] = [known[word] + known[rest] if rest else known[word] for word, rest in parts]
        return coded

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text. White space, at which the tokenizer's own words end as well, parts it into chunks."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        chunks = split.flatten().dictionary_encode()
        coded, places, bounds = self.coded(chunks.dictionary), chunks.indices.to_numpy(), split.offsets.to_numpy()
        for first, last in zip(bounds[:-1], bounds[1:]):
            yield np.frombuffer(b"".join(coded[places[first:last]]), "<u4")


@cache
def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for a worker, which keeps what it has seen from one task to the next.

    Later steps of a job run in the same worker, so it keeps a bounded number of words.
    """
    return WordTokenizer(path)


def document_pieces(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: tokenised texts, cut only where longer than a sequence.

    Each document ends with token ``END_ID``, which is all that a null or empty text has.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(vocabulary)
        for batch in (part for whole in batches for part in slices(whole, size=TEXT_BYTES)):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), tokenizer.ids(batch.column("text"))):
                ids = np.append(text, np.array([END_ID], "<u4"))
                for piece, start in enumerate(range(0, len(ids), SEQUENCE_TOKENS)):
                    part = ids[start:start + SEQUENCE_TOKENS]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


Bins = list[list[int]]


def best_fit(bins: Bins, items: list[int], sizes: list[int]) -> Bins:
    """``bins`` with every item added where it leaves least room, or in a new bin."""
    free = sorted((SEQUENCE_TOKENS - sum(sizes[i] for i in b), k) for k, b in enumerate(bins))
    for item in items:
        at = bisect_left(free, (sizes[item], -1))
        if at < len(free):
            room, k = free.pop(at)
            bins[k].append(item)
        else:
            room, k = SEQUENCE_TOKENS, len(bins)
            bins.append([item])
        if room > sizes[item]:
            insort(free, (room - sizes[item], k))
    return bins


def fitness(bins: Bins, sizes: list[int]) -> tuple[int, float]:
    """Fewer bins first, then bins as unevenly filled as possible."""
    return -len(bins), sum(sum(sizes[i] for i in b) ** 2 for b in bins)


def crossover(one: Bins, other: Bins, sizes: list[int], rng: random.Random) -> Bins:
    """``one`` with whole well-filled bins of ``other``: bins holding duplicates go, displaced items are best-fitted."""
    full = [b for b in other if SEQUENCE_TOKENS - sum(sizes[i] for i in b) <= SLACK]
    taken = rng.sample(full, (len(full) + 1) // 2)
    held = {i for b in taken for i in b}
    kept = [list(b) for b in one if held.isdisjoint(b)]
    placed = held.union(*kept)
    displaced = sorted((i for b in one for i in b if i not in placed), key=lambda i: -sizes[i])
    return best_fit([list(b) for b in taken] + kept, displaced, sizes)


def evolve(sizes: list[int], seed: int) -> Bins:
    """Item numbers by bin: the best of several populations that pass on their best each generation.

    It ends as soon as no packing can have fewer bins.
    """
    rng = random.Random(seed)
    fewest = -(-sum(sizes) // SEQUENCE_TOKENS)
    score = lambda bins: fitness(bins, sizes)
    populations: list[list[Bins]] = []
    for p in range(POPULATIONS):
        populations.append([])
        for k in range(POPULATION_SIZE):
            spread = 0.1 * (p * POPULATION_SIZE + k)
            order = sorted(range(len(sizes)), key=lambda i: -sizes[i] * (1 + spread * (rng.random() - 0.5)))
            populations[-1].append(best_fit([], order, sizes))
            if len(populations[-1][-1]) == fewest:
                return populations[-1][-1]
    for _ in range(GENERATIONS):
        for population in populations:
            one, other = rng.sample(population, 2)
            population.append(crossover(one, other, sizes, rng))
            population.sort(key=score, reverse=True)
            population.pop()
            if len(population[0]) == fewest:
                return population[0]
        best = [population[0] for population in populations]
        for k, population in enumerate(populations):
            population[-1] = best[k - 1]
    return max((population[0] for population in populations), key=score)


def _pack_island(pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by([(name, "ascending") for name in ("doc_id", "piece")])
    sizes = pieces["length"].to_pylist()
    bins = evolve(sizes, pieces["island"][0].as_py())
    offsets, used = [], []
    for own in bins:
        ends = np.cumsum([sizes[i] for i in own])
        offsets.append(np.concatenate(([0], ends[:-1])))
        used += [int(ends[-1])] * len(own)
    packed = pieces.take([i for own in bins for i in own])
    columns = {"bin": np.repeat(np.arange(len(bins)), [len(own) for own in bins]), "offset": np.concatenate(offsets), "used": used}
    for name, values in columns.items():
        packed = packed.append_column(name, pa.array(values, pa.int64()))
    return packed


def pack(pieces: DataFrame) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``length`` and any others) with a ``sequence_id`` and ``offset`` each.

    Pieces are dealt to islands of a bounded size, which evolve in parallel. Full sequences of an
    island are final; the pieces of its other ones move on to new islands, fewer each time, until
    a single island holds the rest. Where few sequences can be filled, as with many texts of
    3,000 tokens and no short ones, new islands would not help, and all sequences are final.
    """
    columns, schema = pieces.columns, ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    left, count, done, epoch = pieces, pieces.count(), None, 0
    while True:
        islands = max(1, -(-count // ISLAND_PIECES))
        packed = stored(left.withColumn("island", F.pmod(F.xxhash64("doc_id", "piece", F.lit(epoch)), F.lit(islands)))
                        .groupBy("island").applyInArrow(
                            _pack_island, f"{schema}, island long, bin long, offset long, used long"), "packed")
        full = F.col("used") >= SEQUENCE_TOKENS - SLACK
        rest = packed.where(~full)
        n_rest = 0 if islands == 1 else rest.count()
        last = islands == 1 or n_rest > MOST_LEFT * count
        final = (packed if last else packed.where(full)).select(*columns, F.expr(
            f"shiftleft({epoch}L, 56) + shiftleft(island, 20) + bin").alias("sequence_id"), "offset")
        done = final if done is None else done.union(final)
        if last:
            return done
        left, count, epoch = rest.select(*columns), n_rest, epoch + 1


def packed_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Every piece of ``documents`` (``doc_id``, ``text``) with its place in a sequence."""
    return pack(stored(document_pieces(documents, vocabulary), "pieces"))


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table packed with the vocabulary in ``TOKENIZER_DIR``."""
    return packed_documents(read(spark, root, "documents", "doc_id", "text"),
                            os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
