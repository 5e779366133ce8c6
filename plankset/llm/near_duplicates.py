"""Near-duplicate documents by SuperMinHash signatures, banding, full-set checks and union-find."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plankset.llm.components import connected_components
from plankset.llm.tables import read, stored
from plankset.llm.words import distinct, mix, shingle_hashes, slices, split_words, text_bytes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# 56 bands of 7 ranks miss a pair of similarity 0.75 once in about 3,000; texts that only share a
# common passage seldom meet.
BANDS, BAND_RANKS = 56, 7
STEP = np.uint64(1 << 54)  # a value is the step in its top ten bits and a random fraction below
CHUNK_ELEMENTS = 50_000
# Up to this many ids (some 100 MB as a hash table) are sent to the texts; beyond it both sides are shuffled.
BROADCAST_IDS = 2_000_000


def superminhash(elements: np.ndarray, sets: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """Signatures (``n_sets`` rows of ``size`` values) of sets given as hashed elements.

    ``sets`` names the set of each element. Every element walks through its own random
    permutation of the positions and offers step + fraction at each. A value of an earlier step
    always wins, so a set stops as soon as all its positions are filled: large sets after the
    first step, a single element after ``size`` steps.
    """
    signature = np.full((n_sets, size), np.iinfo(np.uint64).max, np.uint64)
    flat = signature.reshape(-1)
    order = None
    for step in range(size):
        draw = mix(elements, 1000 + step)
        other = step + ((draw >> np.uint64(40)) % np.uint64(size - step)).astype(np.int64)
        if order is None:
            position = other
        else:
            rows = np.arange(len(elements))
            position = order[rows, other].astype(np.int64)
            order[rows, other] = order[:, step]
        value = (mix(draw, 1) >> np.uint64(10)) + np.uint64(step) * STEP
        np.minimum.at(flat, sets * size + position, value)
        full = signature.max(axis=1) < np.uint64(step + 1) * STEP
        going = ~full[sets]
        left = int(going.sum())
        if not left:
            break
        if order is None:
            order = np.tile(np.arange(size, dtype=np.uint16), (left, 1))
            order[np.arange(left), other[going]] = 0
        elif left * 2 <= len(going):  # until then full sets go along unchanged, as copying the permutations costs more
            order = order[going]
        else:
            continue
        elements, sets = elements[going], sets[going]
    return signature


def text_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles, hashed and sorted."""
    words = split_words(*text_bytes(texts))
    return [distinct(shingle_hashes(words.hashes[a:b], SHINGLE_WORDS))
            for a, b in zip(words.bounds[:-1], words.bounds[1:])]


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One key per band for each set, in groups of sets that together stay small."""
    keys = np.zeros((len(sets), BANDS), np.uint64)
    first = 0
    while first < len(sets):
        last, total = first, 0
        while last < len(sets) and (last == first or total + len(sets[last]) <= CHUNK_ELEMENTS):
            total += len(sets[last])
            last += 1
        group = sets[first:last]
        if total:
            which = np.repeat(np.arange(len(group)), [len(s) for s in group])
            signature = superminhash(np.concatenate(group), which, len(group), BANDS * BAND_RANKS)
            signature = signature.reshape(len(group), BANDS, BAND_RANKS)
            key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(group), 1))
            for k in range(BAND_RANKS):
                key = mix(key + signature[:, :, k], k)
            keys[first:last] = key
        first = last
    return keys


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        sets = text_sets(batch.column("text"))
        keys = band_keys(sets)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            "bands": pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).reshape(-1)), BANDS).cast(
                pa.list_(pa.int64())),
        })


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole)):
        sets = text_sets(batch.column("text"))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "shingles": pa.array(
            [s.view(np.int64) for s in sets], pa.list_(pa.int64()))})


def shingle_sets(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """``(doc_id, shingles)`` of the documents named by ``ids``."""
    ids = stored(ids, "candidates")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return stored(documents.join(ids, "doc_id", "left_semi").mapInArrow(
        _shingles, "doc_id long, shingles array<long>"), "shingles")


def links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
            .where(common * 100 >= (F.size("x") + F.size("y") - common) * SIMILAR_PERCENT)
            .select("a", "b"))


def similar_across(sets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of different components that can be similar, from ``(doc_id, component, shingles)``.

    With shingles in one order, rarest first and without those that no other set has, two similar
    sets can't share more than what ``rest`` counts: their shingles from the first common one on.
    So that one stands early in both sets. A passage that many documents repeat comes last in the
    order and brings few of them together, and heavily edited copies drop out. Within a shingle's
    documents, those outside its largest component meet the others; no pair within a component is
    made.
    """
    tokens = sets.select("doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("token"))
    seen = tokens.groupBy("token").agg(
        F.count("*").alias("seen"), F.min("component").alias("low"), F.max("component").alias("high")).where("seen > 1")
    document = Window.partitionBy("doc_id")
    leading = (tokens.join(seen, "token")
               .withColumn("rest", F.row_number().over(document.orderBy(F.desc("seen"), F.desc("token"))))
               .where(f"rest * 100 >= n * {SIMILAR_PERCENT} and low != high")
               .select("doc_id", "component", "n", "rest", "token"))
    leading = stored(leading, "leading")
    sizes = leading.groupBy("token", "component").count()
    largest = sizes.groupBy("token").agg(
        F.max(F.struct("count", "component")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    strangers = leading.join(largest, "token").where("component != largest.component").select(
        "token", F.struct("doc_id", "component", "n", "rest").alias("other"))
    return leading.join(strangers, "token").where(
        "component != other.component and least(rest, other.rest)"
        f" * {100 + SIMILAR_PERCENT} >= (n + other.n) * {SIMILAR_PERCENT}").select(
        F.greatest("doc_id", "other.doc_id").alias("a"), F.least("doc_id", "other.doc_id").alias("b")).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group ``documents`` (``doc_id``, ``text``; other columns are ignored) whose texts are near copies.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per row of the input. A text's set
    is its distinct runs of five words, or its whole word sequence when shorter. Two documents are
    linked when their sets' Jaccard similarity is at least 0.75; a group is everything reachable
    through links, named by its smallest id, which is the one kept. Null, empty and blank texts
    have an empty set and stay alone.

    Equal sets collapse to one representative before any comparison. Representatives that share a
    bucket of their signature bands meet the bucket's smallest id. Documents of buckets that still
    hold several components afterwards are compared once more by their rarest shingles, which
    finds every link left among them.
    """
    documents = documents.select("doc_id", "text")
    profiles = stored(documents.mapInArrow(
        _profile, "doc_id long, n_shingles long, digest binary, bands array<long>"), "profiles")
    copies = stored(profiles.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("rep")), "copies")
    members = profiles.join(copies, (profiles.doc_id == copies.rep) & (profiles.digest == copies.digest)).select(
        "doc_id", F.explode("bands").alias("key"))
    first = members.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        "first != last").drop("last")
    members = stored(members.join(first, "key"), "buckets")
    pairs = stored(members.where("doc_id != first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct(), "pairs")
    sets = shingle_sets(members.select("doc_id").distinct(), documents)
    found = stored(links(pairs, sets), "links")
    groups = stored(connected_components(found), "groups")

    members = members.join(groups, members.doc_id == groups.node, "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low != high")
    undecided = members.join(mixed, "key", "left_semi").select("doc_id", "component").distinct()
    pairs = similar_across(sets.join(undecided, "doc_id"))
    groups = stored(connected_components(groups.union(links(pairs, sets))), "groups")
    return (profiles.join(copies, "digest", "left").withColumn("rep", F.coalesce("rep", "doc_id"))
            .join(groups, F.col("rep") == groups.node, "left")
            .withColumn("component_id", F.coalesce("component", "rep"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document in the ``documents`` table."""
    return near_duplicates(read(spark, root, "documents", "doc_id", "text"))
