"""Leaf blocks of HTML pages: runs of text between block-level tags, with the tags around them."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# A tag that is not closed ends before the next one, so that broken pages are read once too.
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title)\b[^<>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^<>]*+>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
PARTS = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same kind ends, up to the nearest of the second set.
ENDED = {**{t: frozenset(("p",)) for t in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
                                           "header hr main nav ol p pre section table ul".split()},
         "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")), "tr": frozenset(("tr",)),
         "td": frozenset(("td", "th")), "th": frozenset(("td", "th")), "option": frozenset(("option",))}
HOLDERS = frozenset("article aside body div footer form header main nav ol section table ul".split())


class Block(NamedTuple):
    text: str
    around: tuple[tuple[str, ...], ...]  # of each open element: its tag, then the words of its class, id and role
    linked: int  # characters inside links


def blocks(html: str) -> list[Block]:
    """The page's non-empty blocks in order, without scripts, styles, title and comments.

    Character references are decoded, and white space of any kind becomes one space. Open elements
    may lack their end tags, and a page may stop anywhere.
    """
    found: list[Block] = []
    open_tags: list[tuple[str, ...]] = []
    parts: list[str] = []
    around: tuple[tuple[str, ...], ...] = ()
    linked, at, begun = 0, 0, False

    def finish() -> None:
        nonlocal linked, begun
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            found.append(Block(text, around, linked))
        parts.clear()
        linked, begun = 0, False

    for token in TOKENS.finditer(html):
        start = token.start()
        if start > at:
            text = html[at:start]
            if not text.isspace():
                if not begun:
                    around, begun = tuple(open_tags), True
                if any(t[0] == "a" for t in open_tags[-3:]):
                    linked += len(text)
            parts.append(text)
        at = token.end()
        name = token[3]
        if name is None:
            continue
        name = name.lower()
        if name not in INLINE:
            finish()
        elif name == "br":
            parts.append(" ")
        if token[2]:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == name:
                    del open_tags[k:]
                    break
                if name in INLINE and open_tags[k][0] not in INLINE:
                    break
        elif name not in VOID:
            for k in range(len(open_tags) - 1, -1, -1) if name in ENDED else ():
                if open_tags[k][0] in ENDED[name]:
                    del open_tags[k:]
                    break
                if open_tags[k][0] in HOLDERS:
                    break
            marks = token[4]
            words = PARTS.findall(" ".join(x for m in NAMES.findall(marks) for x in m).lower()) if marks and "=" in marks else ()
            open_tags.append((name, *words))
    parts.append(html[at:])
    if not begun:
        around = tuple(open_tags)
    finish()
    return found
