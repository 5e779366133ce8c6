"""The main text of web pages: a linear-chain conditional random field over their leaf blocks."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plankset.llm.html import Block, blocks
from plankset.llm.tables import read

TRAINING_PAGES, EPOCHS, RATE = 1000, 8, 0.2
# What a page's parts are called in class names and as elements, for the labelled training pages.
PARTS = {
    "menu": (["nav"], "menu nav navbar navigation breadcrumb breadcrumbs topbar links"),
    "header": (["header"], "header masthead banner logo branding top site"),
    "footer": (["footer"], "footer copyright bottom legal colophon foot"),
    "sidebar": (["aside"], "sidebar aside related widget rail recommended popular trending more"),
    "notice": ([], "notice cookie consent gdpr alert message popup modal newsletter subscribe promo share social"),
    "advert": ([], "ad ads advert advertisement sponsor sponsored banner adsense"),
    "form": (["form"], "form search login signup contact"),
    "comments": ([], "comments comment discussion replies reply disqus respond responses"),
}
ARTICLE = (["article", "main"], "article content post entry story body text main page")

Weights = dict[str, tuple[float, float]]
Model = tuple[Weights, list[list[float]]]


def labelled_page(rng: random.Random, plain: bool = False) -> tuple[str, list[bool]]:
    """A made-up page and, for each of its blocks, whether it belongs to the main text.

    On a ``plain`` page neither elements nor class names tell what a part is for, only its text, links and place do.
    """
    labels: list[bool] = []
    words = lambda low, high: " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high)))

    def wrapped(kind: tuple[list[str], str], inside: str) -> str:
        if plain:
            name = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8)))
            return rng.choice((f'<div class="{name}">{inside}</div>', f"<div>{inside}</div>", f'<section id="{name}">{inside}</section>'))
        tags, names = kind
        tag = rng.choice(tags) if tags and rng.random() < 0.5 else "div"
        name = rng.choice(names.split())
        if tag != "div" and rng.random() < 0.6:
            return f"<{tag}>{inside}</{tag}>"
        return f'<{tag} {rng.choice(("class", "id"))}="{name}{rng.choice(("", "", "-box", " wide", "_1"))}">{inside}</{tag}>'

    def part(kind: str) -> str:
        count = rng.randint(1, 7) if kind in ("menu", "sidebar", "comments", "footer") else rng.randint(1, 2)
        labels.extend([False] * count)
        if kind == "menu" or kind in ("sidebar", "footer") and (plain or rng.random() < 0.5):
            inside = "<ul>" + "".join(f'<li><a href="/x">{words(1, 4)}</a></li>' for _ in range(count)) + "</ul>"
        elif kind == "form":
            inside = "".join(f"<p><label>{words(1, 3)}</label><input></p>" for _ in range(count))
        else:
            long = 60 if kind == "comments" else 18
            mark = "&copy; " if kind == "footer" and rng.random() < 0.7 else ""
            form = "{}" if count == 1 and rng.random() < 0.6 else "<p>{}</p>"
            inside = "".join(form.format(f"{mark}{words(2, long)}.") for _ in range(count))
        return wrapped(PARTS[kind], inside)

    def article() -> str:
        inside = []
        if rng.random() < (0.5 if plain else 0.8):
            labels.append(True)
            inside.append(f"<h1>{words(2, 12)}</h1>")
        for _ in range(rng.randint(1, 12)):
            if not plain and rng.random() < 0.06:
                inside.append(part(rng.choice(("advert", "notice", "sidebar"))))
                continue
            labels.append(True)
            form = rng.choice(("<p>{}</p>",) * 8 + ("<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<p><b>{}<br>", "<pre>{}</pre>"))
            inside.append(form.format(words(1, 90) + "."))
        return wrapped(ARTICLE, "".join(inside))

    known = ("menu", "form", "sidebar", "footer") if plain else tuple(PARTS)
    before = [k for k in ("header", "menu", "notice", "advert", "form", "sidebar") if k in known and rng.random() < 0.45]
    after = [k for k in ("comments", "sidebar", "advert", "form", "notice", "footer") if k in known and rng.random() < 0.45]
    return "<html><body>" + "".join([*map(part, before), article(), *map(part, after)]) + "</body></html>", labels


@cache
def _around(path: tuple[tuple[str, ...], ...]) -> tuple[str, ...]:
    tags = [f"tag {names[0]}" for names in path]
    named = [f"name {word}" for names in path for word in names[1:]]
    inner = [f"inner {names[0]}" for names in path[-1:]]
    nearest = next((names for names in reversed(path) if len(names) > 1 or names[0] in
                    ("nav", "header", "footer", "aside", "article", "main", "form")), ())
    return tuple(dict.fromkeys((*tags, *named, *inner, *(f"nearest {word}" for word in nearest))))


def features(found: list[Block]) -> list[tuple[str, ...]]:
    """For each block of a page, names of what is true of it: the elements around it, the look of its text and its neighbours'."""
    looks = [(min(10, len(b.text).bit_length()), min(4, 4 * b.linked // max(1, len(b.text)))) for b in found]
    edge = ("none", "none")
    return [(*_around(block.around), f"length {own[0]}", f"linked {own[1]}",
             f"length before {before[0]}", f"linked before {before[1]}", f"length after {after[0]}", f"linked after {after[1]}",
             "sentence" if block.text[-1] in ".!?:\"'”" else "open end", "mark" if block.text[0] in "©®" else "no mark")
            for block, own, before, after in zip(found, looks, [edge, *looks], [*looks[1:], edge])]


def _scores(weights: Weights, rows: list[tuple[str, ...]]) -> list[tuple[float, float]]:
    none = (0.0, 0.0)
    found = [[weights.get(f, none) for f in row] for row in rows]
    return [(sum(w[0] for w in own), sum(w[1] for w in own)) for own in found]


def _log_sum(a: float, b: float) -> float:
    high = max(a, b)
    return high + math.log(math.exp(a - high) + math.exp(b - high))


def train(pages: list[tuple[list[tuple[str, ...]], list[int]]], seed: int = 1) -> Model:
    """Weights that make the labels of whole pages likely, by stochastic gradient ascent."""
    weights: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0])
    moves = [[0.0, 0.0], [0.0, 0.0]]
    rng = random.Random(seed)
    for epoch in range(EPOCHS):
        rng.shuffle(pages)
        rate = RATE / (1 + epoch)
        for rows, labels in pages:
            score = _scores(weights, rows)
            forward, backward = [score[0]], [(0.0, 0.0)]
            for s in score[1:]:
                last = forward[-1]
                forward.append(tuple(s[y] + _log_sum(last[0] + moves[0][y], last[1] + moves[1][y]) for y in (0, 1)))
            for s in reversed(score[1:]):
                after = backward[-1]
                backward.append(tuple(_log_sum(moves[y][0] + s[0] + after[0], moves[y][1] + s[1] + after[1]) for y in (0, 1)))
            backward.reverse()
            total = _log_sum(*forward[-1])
            for k in range(1, len(rows)):
                for x in (0, 1):
                    for y in (0, 1):
                        likely = math.exp(forward[k - 1][x] + moves[x][y] + score[k][y] + backward[k][y] - total)
                        moves[x][y] += rate / 4 * ((labels[k - 1], labels[k]) == (x, y)) - rate / 4 * likely
            for row, label, f, b in zip(rows, labels, forward, backward):
                gain = rate * (label - math.exp(f[1] + b[1] - total))
                for name in row:
                    weights[name][0] -= gain
                    weights[name][1] += gain
    return {name: tuple(w) for name, w in weights.items()}, moves


def decode(model: Model, rows: list[tuple[str, ...]]) -> list[int]:
    """The most likely labels of a page's blocks together (Viterbi)."""
    weights, moves = model
    if not rows:
        return []
    score = _scores(weights, rows)
    best, back = score[0], []
    for s in score[1:]:
        came = tuple(int(best[1] + moves[1][y] > best[0] + moves[0][y]) for y in (0, 1))
        best = tuple(s[y] + best[came[y]] + moves[came[y]][y] for y in (0, 1))
        back.append(came)
    labels = [int(best[1] > best[0])]
    for came in reversed(back):
        labels.append(came[labels[-1]])
    return labels[::-1]


def learn(seed: int = 1) -> Model:
    """A model trained on ``TRAINING_PAGES`` labelled pages of many layouts."""
    rng = random.Random(seed)
    pages = []
    for n in range(TRAINING_PAGES):
        html, labels = labelled_page(rng, plain=n % 2 == 0)
        pages.append((features(blocks(html)), [int(x) for x in labels]))
    return train(pages)


def main_text(html: str, model: Model) -> str:
    found = blocks(html)
    return "\n".join(b.text for b, label in zip(found, decode(model, features(found))) if label)


def main_texts(pages: DataFrame, model: Model) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the article of each page in ``pages`` (``page_id``, ``url``, ``html``).

    Blocks follow each other in page order, one to a line. Pages without an article, null and empty
    ones have an empty text.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", model) for html in batch.column("html")]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                   "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page in the ``pages`` table."""
    return main_texts(read(spark, root, "pages", "page_id", "url", "html"), learn())
