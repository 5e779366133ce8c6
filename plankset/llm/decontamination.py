"""Benchmark items inside documents: edit distance by CGK embedding, bit-sampling LSH and exact checks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plankset.llm.tables import read
from plankset.llm.words import PRIME, Words, mix, slices, split_words, text_bytes

SEED_WORDS = 3
# Random walks and places sampled from each: at the largest distance about one item in a hundred shares no key with its
# passage, and one or two in a hundred unrelated pairs share one.
WALKS, SAMPLES = 64, 3
# Items searched for in one scan of the documents; a larger benchmark is taken in several.
ITEMS_PER_SCAN = 5000
ONE = 1 << 32


def allowed_edits(n: np.ndarray) -> np.ndarray:
    """Word edits up to which a passage still counts as an item of ``n`` words: a quarter.

    It stays low enough for at least one run of ``SEED_WORDS`` words to survive any such edits, so items
    of fewer than six words must be there as they are.
    """
    return np.minimum(n // 4, (n - SEED_WORDS) // SEED_WORDS)


def seeds(words: np.ndarray) -> np.ndarray:
    """A hash for the run of ``SEED_WORDS`` words that begins at each word but the last ones."""
    total = np.zeros(max(0, len(words) - SEED_WORDS + 1), np.uint64)
    for k in range(SEED_WORDS):
        total = (total + words[k:k + len(total)]) * PRIME
    return mix(total)


def walk_steps(sizes: np.ndarray) -> np.ndarray:
    """Steps after which most walks over texts of these sizes are still inside them, as they advance at every other step."""
    return sizes * 8 // 5


def walk_keys(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``WALKS`` keys for each row of hashed words (padded with zeros to one width).

    Each walk copies the word below its pointer to the output and moves on by a random bit drawn
    for that step and word. So texts at a small edit distance fall into step
    again after an edit, and their outputs differ in few places. A key hashes ``SAMPLES`` places.
    """
    walk = np.arange(WALKS, dtype=np.uint64)
    places = (mix(walk[:, None] * np.uint64(SAMPLES) + np.arange(SAMPLES, dtype=np.uint64), 5) >> np.uint64(32)).astype(np.int64)
    places = (places[None] * walk_steps(sizes)[:, None, None]) >> 32
    padded = np.pad(rows, ((0, 0), (0, 1)))
    at = np.zeros((len(rows), WALKS), np.int64)
    keys = np.repeat(sizes.astype(np.uint64)[:, None], WALKS, axis=1)
    for step in range(walk_steps(sizes.max())):
        word = np.take_along_axis(padded, at, axis=1)
        for k in range(SAMPLES):
            keys = np.where(places[:, :, k] == step, mix(keys + word, 11 + k), keys)
        move = (mix(word + np.uint64(step << 32) + walk, 6) & np.uint64(1)).astype(np.int64)
        at = np.minimum(at + move, rows.shape[1])
    return mix(keys + walk * PRIME, 8)


def best_match(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """The least edit distance of ``item`` to any run of ``words``, with the run's bounds."""
    steps = np.arange(len(words) + 1, dtype=np.int64) * ONE
    row = np.arange(len(words) + 1, dtype=np.int64)  # distance in the upper half, start in the lower
    for word in item:
        after = row + ONE
        np.minimum(after[1:], row[:-1] + (words != word) * ONE, out=after[1:])
        row = np.minimum.accumulate(after - steps) + steps
    end = int(row.argmin())
    return int(row[end]) // ONE, int(row[end]) % ONE, end


class Items(NamedTuple):
    ids: list
    words: list[np.ndarray]
    sizes: np.ndarray
    seeds: np.ndarray  # sorted, with the item and the place in it of each
    seed_item: np.ndarray
    seed_place: np.ndarray
    common: np.ndarray  # whether any seed has these leading bits
    keys: np.ndarray  # sorted keys of the walks, with the item of each
    key_item: np.ndarray


def prepare_items(ids: list, texts: list[str | None]) -> Items | None:
    split = split_words(*text_bytes(pa.array(texts, pa.string())))
    found = [(i, split.hashes[a:b]) for i, a, b in zip(ids, split.bounds[:-1], split.bounds[1:]) if b - a >= SEED_WORDS]
    if not found:
        return None
    ids, words = map(list, zip(*found))
    sizes = np.array([len(w) for w in words])
    own = [seeds(w) for w in words]
    item, place = np.repeat(np.arange(len(own)), [len(o) for o in own]), np.concatenate([np.arange(len(o)) for o in own])
    every = np.concatenate(own)
    order = np.argsort(every, kind="stable")
    common = np.zeros(1 << 22, dtype=bool)
    common[every >> np.uint64(42)] = True
    keys = walk_keys(_rows(words, sizes.max()), sizes).reshape(-1)
    by_key = np.argsort(keys, kind="stable")
    return Items(ids, words, sizes, every[order], item[order], place[order], common, keys[by_key], by_key // WALKS)


def _rows(words: list[np.ndarray], width: int) -> np.ndarray:
    rows = np.zeros((len(words), width), np.uint64)
    for row, own in zip(rows, words):
        row[:len(own)] = own
    return rows


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of each range ``low..high``, and the range it belongs to."""
    lengths = high - low
    owner = np.repeat(np.arange(len(low)), lengths)
    return np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + low[owner], owner


def windows(split: Words, items: Items) -> np.ndarray:
    """``(text, first word, size)`` of item-sized windows that share enough seeds with an item of that size.

    An item of n words within k edits keeps at least n - 2 - 3k of its seeds, all of them shifted by
    at most k words. Everything else cannot be near an item and is never embedded.
    """
    own = seeds(split.hashes)
    at = np.flatnonzero(items.common[own >> np.uint64(42)])
    text = np.searchsorted(split.bounds, at, side="right") - 1
    inside = at + SEED_WORDS <= split.bounds[text + 1]
    at, text = at[inside], text[inside]
    low, high = (np.searchsorted(items.seeds, own[at], side) for side in ("left", "right"))
    seed, owner = _expand(low, high)
    item, start, text = items.seed_item[seed], at[owner] - items.seed_place[seed], text[owner]
    order = np.lexsort((start, item, text))
    item, start, text = item[order], start[order], text[order]
    edits = allowed_edits(items.sizes[item])
    need = np.maximum(1, items.sizes[item] - SEED_WORDS + 1 - SEED_WORDS * edits)
    last = np.arange(len(item)) + need - 1
    there = np.flatnonzero(last < len(item))
    last = last[there]
    there = there[(item[last] == item[there]) & (text[last] == text[there]) & (start[last] - start[there] <= 2 * edits[there])]
    middle = there + need[there] // 2
    return np.unique(np.stack((text[middle], start[middle], items.sizes[item[middle]]), axis=1), axis=0)


def matches(split: Words, items: Items) -> list[tuple[int, int, int, int, int]]:
    """``(text, item, distance, first word, end)`` of every item found in the texts, its best place only."""
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    found = windows(split, items)
    for part in np.array_split(found, -(-len(found) // 500)) if len(found) else []:
        spans = [(max(split.bounds[t], s), min(split.bounds[t + 1], s + n)) for t, s, n in part]
        keys = walk_keys(_rows([split.hashes[a:b] for a, b in spans], int(part[:, 2].max())), part[:, 2]).reshape(-1)
        low, high = (np.searchsorted(items.keys, keys, side) for side in ("left", "right"))
        at, owner = _expand(low, high)
        regions: dict[tuple[int, int], list[list[int]]] = {}
        for window, item in np.unique(np.stack((owner // WALKS, items.key_item[at]), axis=1), axis=0):
            text, start, size = map(int, part[window])
            edits = int(allowed_edits(items.sizes[item]))
            first, last = max(int(split.bounds[text]), start - edits), min(int(split.bounds[text + 1]), start + size + edits)
            own = regions.setdefault((text, int(item)), [])
            if own and first <= own[-1][0] + edits:  # windows come by start, and one check covers neighbours
                own[-1][1] = max(own[-1][1], last)
            else:
                own.append([first, last])
        for (text, item), own in regions.items():
            for first, last in own:
                away, a, b = best_match(items.words[item], split.hashes[first:last])
                if away <= allowed_edits(items.sizes[item]):
                    match = (away, first + a, first + b)
                    best[text, item] = min(best.get((text, item), match), match)
    return [(*pair, *match) for pair, match in sorted(best.items())]


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that stand in documents, also when edited.

    ``documents`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``. Returns ``doc_id,
    item_id, distance, n_words, start, end``: the item's best place in the document as a span of
    code points, its distance in word edits (at most a quarter of the item's ``n_words``). Case and
    white space do not count. Null and empty texts match nothing; items of fewer than six words
    match only as they are, and those of one or two are left out, as ordinary text holds them by chance.
    """
    schema = "doc_id long, item_id long, distance int, n_words int, start int, end int"
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    scans = -(-benchmark.count() // ITEMS_PER_SCAN)
    result = documents.sparkSession.createDataFrame([], schema)
    for scan in range(scans):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == scan).collect()
        items = prepare_items([r.item_id for r in rows], [r.text for r in rows])
        if items is None:
            continue

        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in slices(whole)):
                data, bounds = text_bytes(batch.column("text"))
                split = split_words(data, bounds)
                found = []
                for text, item, away, a, b in matches(split, items):
                    chars = (data[bounds[text]:split.ends[b - 1]] & 0xC0) != 0x80
                    start = int(chars[:split.starts[a] - bounds[text]].sum())
                    found.append({"doc_id": batch.column("doc_id")[text].as_py(), "item_id": items.ids[item], "distance": away,
                                  "n_words": int(items.sizes[item]), "start": start, "end": int(chars.sum())})
                if found:
                    yield pa.RecordBatch.from_pylist(found, pa.schema(
                        [("doc_id", pa.int64()), ("item_id", pa.int64()), *((c, pa.int32()) for c in ("distance", "n_words", "start", "end"))]))

        result = result.union(documents.select("doc_id", "text").mapInArrow(search, schema))
    return result


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every item of the ``benchmark`` table found in the ``documents`` table."""
    return contaminated(read(spark, root, "documents", "doc_id", "text"), read(spark, root, "benchmark", "item_id", "text"))
