"""Cut a web page into its text blocks, each with the path of tags around it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# Quoted attribute values may hold ">"; a comment ends at "-->" or with the page.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# A slash right after an unquoted value belongs to the value.
_OPEN_VALUE = re.compile(r"""=\s*[^\s"']+\Z""")
_NAME = re.compile(r"[a-z]+")

# Their content is no text of the page.
SILENT = frozenset("head script style template noscript iframe svg annotation annotation-xml canvas object select textarea button title".split())
# Those that also leave the line of text around them whole.
UNSEEN = frozenset("script style noscript template annotation annotation-xml".split())
# Formulas are read as text, without their source in other languages (annotations).
FORMULA = frozenset("math semantics mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot mover munder munderover "
                    "mstyle mpadded mphantom menclose merror mfenced mmultiscripts mtable mtr mtd".split())
# They stand inside a line of text.
INLINE = FORMULA | frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open one ends where the next of the group begins.
_SIBLINGS = [frozenset(["li"]), frozenset(["dt", "dd"]), frozenset(["td", "th"]), frozenset(["tr"]), frozenset(["option"])]


class Block(NamedTuple):
    """A run of text; ``path`` names the tags, classes and ids around it, the outermost first."""

    text: str
    path: tuple[str, ...]
    linked: int


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    found = [tag]
    if attributes:
        for match in _ATTRIBUTE.finditer(attributes):
            found += _NAME.findall((match[2] or match[3] or match[4] or "").lower())
    return tuple(found)


def blocks(page: str) -> list[Block]:
    """Text blocks in page order: character references decoded, white space turned into single blanks.

    Tags that were never closed end with the block around them.
    """
    found: list[Block] = []
    parts: list[str] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, tuple(name for tag, names in open_tags for name in names), min(linked, len(text))))
        parts.clear()
        linked = 0

    def close(depth: int) -> None:
        if any(tag not in INLINE for tag, _ in open_tags[depth:]):
            flush()
        del open_tags[depth:]

    at, size = 0, len(page)
    while at < size:
        match = _MARKUP.search(page, at)
        text = page[at:match.start() if match else size]
        if text:
            parts.append(text)
            if any(tag == "a" for tag, _ in open_tags):
                linked += len(text)
        if not match:
            break
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == tag:
                    close(depth)
                    break
            continue
        if (tag == "svg" or tag in FORMULA) and match[3].endswith("/") and not _OPEN_VALUE.search(match[3]):
            if tag == "svg":
                flush()
            continue
        if tag in SILENT:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            flush() if tag not in UNSEEN else None
            at = end.end() if end else (size if tag in ("script", "style") else at)
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                flush()
            continue
        if tag not in INLINE:
            flush()
            for depth in range(len(open_tags) - 1, -1, -1):
                name = open_tags[depth][0]
                if name == "p" or any(name in group and tag in group for group in _SIBLINGS):
                    del open_tags[depth:]
                    break
                if name not in INLINE:
                    break
        open_tags.append((tag, _names(tag, match[3])))
    flush()
    return found
