"""Passages that already stand elsewhere: runs of words hashed, grouped over all documents, and cut out where they recur."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plankset.llm.tables import read, stored
from plankset.llm.words import shingle_hashes, slices, split_words, text_bytes

# Passages of MIN_WORDS words or more are always found. Units have UNIT_WORDS words, and among every MIN_WORDS -
# UNIT_WORDS + 1 places in a row one unit is taken: the one with the least digest. So the choice depends on the words
# alone, and two texts that share a long enough passage share a unit inside it.
MIN_WORDS, UNIT_WORDS = 40, 28
PLACES = MIN_WORDS - UNIT_WORDS + 1
# Up to this many documents are named to the scan of the texts (some 100 MB); beyond it both sides are shuffled.
BROADCAST_DOCUMENTS = 100_000


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        words = split_words(*text_bytes(batch.column("text")))
        if len(words.hashes) < MIN_WORDS:
            continue
        digests = shingle_hashes(words.hashes, UNIT_WORDS)
        least = np.lib.stride_tricks.sliding_window_view(digests, PLACES).argmin(axis=1) + np.arange(len(digests) - PLACES + 1)
        text = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
        chosen = np.unique(least[text[MIN_WORDS - 1:] == text[:len(text) - MIN_WORDS + 1]])
        yield pa.record_batch({
            "doc_id": batch.column("doc_id").take(pa.array(text[chosen])), "digest": digests[chosen].view(np.int64),
            "word": (chosen - words.bounds[text[chosen]]).astype(np.int32)})


def repeated_runs(units: DataFrame) -> DataFrame:
    """Runs of overlapping units that occur earlier: ``(doc_id, start, end, left, right)`` in words of the document.

    Earlier means a smaller id, then a smaller place. ``left`` and ``right`` say where the run's first unit begins and
    its last one ends in the documents that hold them first.
    """
    again = units.groupBy("digest").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "word")).alias("first")).where("n > 1").drop("n")
    document = Window.partitionBy("doc_id").orderBy("word")
    gap = F.coalesce(F.col("word") - F.lag("word").over(document) > UNIT_WORDS, F.lit(False)).cast("int")
    return (units.join(again, "digest").where("doc_id != first.doc_id or word != first.word")
            .withColumn("gap", gap).withColumn("run", F.sum("gap").over(document))
            .groupBy("doc_id", "run").agg(
                F.min("word").alias("start"), (F.max("word") + UNIT_WORDS).alias("end"), F.min_by("first", "word").alias("left"),
                F.max_by(F.struct("first.doc_id", (F.col("first.word") + UNIT_WORDS).alias("word")), "word").alias("right"))
            .drop("run"))


def _with_texts(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """``rows`` (one for each document) with the documents' texts."""
    rows = stored(rows, "asked")
    return documents.join(F.broadcast(rows) if rows.count() <= BROADCAST_DOCUMENTS else rows, "doc_id")


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words before (side 0) or after (side 1) each place asked for."""
    for batch in (part for whole in batches for part in slices(whole)):
        words = split_words(*text_bytes(batch.column("text")))
        found = []
        for doc_id, places, a, b in zip(batch.column("doc_id").to_pylist(), batch.column("places").to_pylist(), words.bounds[:-1], words.bounds[1:]):
            own = words.hashes[a:b].view(np.int64)
            found += [{"doc_id": doc_id, **p, "around": own[p["word"]:p["word"] + PLACES] if p["side"] else own[max(0, p["word"] - PLACES):p["word"]][::-1]}
                      for p in places]
        yield pa.RecordBatch.from_pylist(found, pa.schema([
            ("doc_id", pa.int64()), ("word", pa.int32()), ("side", pa.int32()), ("around", pa.list_(pa.int64()))]))


def _same(own: np.ndarray, other: list[int]) -> int:
    """How many leading words agree."""
    n = min(len(own), len(other))
    differ = np.flatnonzero(own[:n] != np.array(other[:n], np.int64))
    return int(differ[0]) if len(differ) else n


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend each run word by word and cut it out of the text."""
    for batch in (part for whole in batches for part in slices(whole)):
        data, bounds = text_bytes(batch.column("text"))
        words = split_words(data, bounds)
        rows = []
        for i, (doc_id, runs) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("runs").to_pylist())):
            own = words.hashes[words.bounds[i]:words.bounds[i + 1]].view(np.int64)
            spans: list[list] = []
            for run in sorted(runs, key=lambda r: r["start"]):
                start = run["start"] - _same(own[max(0, run["start"] - PLACES):run["start"]][::-1], run["before"])
                end = run["end"] + _same(own[run["end"]:run["end"] + PLACES], run["after"])
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(end, spans[-1][1])
                    spans[-1][2] |= {run["left_id"], run["right_id"]}
                else:
                    spans.append([start, end, {run["left_id"], run["right_id"]}])
            text = data[bounds[i]:bounds[i + 1]]
            chars = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))
            removed, kept, done = [], [], 0
            for start, end, ids in spans:
                first, last = (int(at[words.bounds[i] + k] - bounds[i]) for at, k in ((words.starts, start), (words.ends, end - 1)))
                removed.append({"start": int(chars[first]), "end": int(chars[last]), "n_words": end - start, "first_doc_ids": sorted(ids)})
                kept.append(text[done:first])
                done = last
            rows.append({"doc_id": doc_id, "text": b"".join(k.tobytes() for k in (*kept, text[done:])).decode(), "removed": removed})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("doc_id", pa.int64()), ("text", pa.string()), ("removed", pa.list_(pa.struct([
                ("start", pa.int32()), ("end", pa.int32()), ("n_words", pa.int32()), ("first_doc_ids", pa.list_(pa.int64()))])))]))


def without_repeats(documents: DataFrame) -> DataFrame:
    """The texts that repeat a passage of others or of their own, without it.

    Returns ``doc_id, text, removed`` for the changed rows of ``documents`` (``doc_id``, ``text``) only. ``removed`` lists
    the passages: their span of code points in the original text (end exclusive), their words, and the documents
    that hold both their ends first. Every run of 40 words or more that occurs earlier, in a document with a smaller id
    or further up, is found, wherever sentences and lines end, and some of 28 or more. Its first occurrence stays. Each
    removed word stands in 28 or more that occur earlier in the same order; where several earlier texts hold parts of a
    passage, up to 12 words at its ends may stay. Case and white space do not count. Null and empty texts have none. Rows repeated with their id count as one document.
    """
    documents = documents.select("doc_id", "text")
    units = stored(documents.mapInArrow(_units, "doc_id long, digest long, word int"), "units")
    runs = stored(repeated_runs(units), "runs")
    place = lambda end, side: F.struct(F.col(f"{end}.doc_id").alias("id"), F.col(f"{end}.word").alias("word"), F.lit(side).alias("side"))
    asked = runs.select(F.explode(F.array(place("left", 0), place("right", 1))).alias("p")).distinct().groupBy(
        F.col("p.id").alias("doc_id")).agg(F.collect_list(F.struct("p.word", "p.side")).alias("places"))
    around = stored(_with_texts(asked, documents).mapInArrow(
        _surroundings, "doc_id long, word int, side int, around array<long>").dropDuplicates(["doc_id", "word", "side"]), "around")
    side = lambda end, number, name: around.where(f"side = {number}").select(
        F.struct("doc_id", "word").alias(end), F.col("around").alias(name))
    runs = runs.join(side("left", 0, "before"), "left").join(side("right", 1, "after"), "right").groupBy("doc_id").agg(F.collect_list(F.struct(
        "start", "end", "before", "after", F.col("left.doc_id").alias("left_id"), F.col("right.doc_id").alias("right_id"))).alias("runs"))
    return _with_texts(runs, documents).mapInArrow(
        _cut, "doc_id long, text string, removed array<struct<start: int, end: int, n_words: int, first_doc_ids: array<long>>>")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """The texts of the ``documents`` table that repeat a passage, without it."""
    return without_repeats(read(spark, root, "documents", "doc_id", "text"))
