"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plankset.llm.tables import read

PROFILE_SIZE = 400
# Labelled documents that each language's profile is learnt from, chosen by a hash of their id.
DOCUMENTS_PER_LANGUAGE = 1000
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of one to three characters in ``text`` and their counts.

    Upper case counts as lower case, and whatever stands between two words as one space.
    """
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[chars]
    if not letter.any():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    chars = np.where(letter, chars, 32)
    chars = chars[letter | np.concatenate(([True], letter[:-1]))].astype(np.uint64)
    pairs = chars[:-1] << np.uint64(21) | chars[1:]
    grams = np.concatenate((chars, pairs, pairs[:-1] << np.uint64(21) | chars[2:]))
    grams.sort()
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[first], np.diff(first, append=len(grams))


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams first; ties go to the smaller code."""
    if len(grams) > PROFILE_SIZE:
        least = np.partition(counts, -PROFILE_SIZE)[-PROFILE_SIZE]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:PROFILE_SIZE]


def learn_profiles(labelled: DataFrame) -> pd.DataFrame:
    """``(lang, place, gram)``: the most frequent n-grams of each language in ``(doc_id, lang, text)``.

    Reads at most ``DOCUMENTS_PER_LANGUAGE`` documents of each language, so the result holds that
    many languages times ``PROFILE_SIZE`` rows.
    """
    labelled = labelled.where("lang is not null and text is not null")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.select("doc_id", "lang").withColumn("place", place).where(
        f"place <= {DOCUMENTS_PER_LANGUAGE}").select("doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                grams, counts = ngram_counts(text)
                yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()),
                                       "gram": grams.astype(np.int64), "n": counts.astype(np.int64)})

    totals = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text").mapInArrow(
        count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return totals.withColumn("place", F.row_number().over(order) - 1).where(f"place < {PROFILE_SIZE}").select(
        "lang", "place", "gram").toPandas()


def predict_languages(documents: DataFrame, profiles: pd.DataFrame) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for each row of ``documents`` (``doc_id``, ``text``).

    A text's own ranking is compared with each profile: every n-gram costs the difference of its
    two places, or ``PROFILE_SIZE`` when the profile lacks it. The lowest sum wins (ties: first
    name), and the score is 1 minus its share of the highest possible sum. Null texts and texts
    without a letter are ``und`` with score 0, as is everything when no profile was learnt.
    """
    names = sorted(profiles["lang"].unique())
    known = np.unique(profiles["gram"].to_numpy(np.uint64))
    places = np.full((len(known) + 1, len(names)), 2 * PROFILE_SIZE, np.int64)
    for k, name in enumerate(names):
        own = profiles[profiles["lang"] == name]
        places[np.searchsorted(known, own["gram"].to_numpy(np.uint64)), k] = own["place"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = [], []
            for text in batch.column("text"):
                grams = ranked(*ngram_counts(text.as_py() or ""))
                if not len(grams) or not names:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                at = np.searchsorted(known, grams)
                at[known[np.minimum(at, len(known) - 1)] != grams] = len(known)
                away = np.minimum(np.abs(places[at] - np.arange(len(grams))[:, None]), PROFILE_SIZE).sum(axis=0)
                found.append(names[int(away.argmin())])
                scores.append(1 - float(away.min()) / (PROFILE_SIZE * len(grams)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(found, pa.string()),
                                   "score": pa.array(scores, pa.float64())})

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out() -> F.Column:
    """Whether a document is kept from learning, a quarter of all ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learnt from the labels outside the held-out quarter."""
    documents = read(spark, root, "documents", "doc_id", "text", "lang")
    profiles = learn_profiles(documents.where(~held_out()))
    return predict_languages(documents, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
