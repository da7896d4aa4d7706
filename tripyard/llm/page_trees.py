"""Reads web pages into trees of block elements and stretches of text, many pages at once."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Elements that stand within a line of text.
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong
sub sup time tt u var wbr""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track".split())
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    # Elements whose content is no text of the page: plain text up to their end tag, then those that hold elements.
    r"""|<(script|style|title|textarea|iframe|noscript)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(?:svg|math)\b[^>]*/>|<(template|select|svg|math|button|canvas|audio|video|object|datalist)\b[^>]*>.*?</\2\s*>"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>|<[a-z!?/][^>]*\Z""", re.I | re.S)
# An element that opens ends an open one of these, unless one of the second set stands between.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
         "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

# What class names, ids and roles say about a part of a page.
_ASIDE = re.compile(r"""^(ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|foot|footer|masthead|topbar|side|sidebar|
rail|widgets?|comments?|repl(y|ies)|responses?|discussion|disqus|share|sharing|social|related|recommend\w*|popular|trending|more|newsletter|
subscri\w*|signup|login|register|search\w*|cookies?|consent|gdpr|privacy|notices?|alerts?|popup|modal|overlay|dialog|toolbar|tags?|
pagination|pager|copyright|legal|disclaimer|skip|hidden|complementary|contentinfo|poll|survey|donate|paywall)$""".replace("\n", ""))
_MAIN = re.compile(r"^(article\w*|content|post|entry|story\w*|main|body|text|prose|markdown|paragraphs?)$")
_TAGS = {t: t for t in "body article main nav footer header aside form p table td ul ol li section figure blockquote pre".split()} | {
    "h1": "title", **{f"h{i}": "heading" for i in range(2, 7)}, "figcaption": "figure", "th": "td", "dl": "ul", "fieldset": "form", "dialog": "aside",
    "menu": "nav"}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?false)|display\s*:\s*none""", re.I)

FEATURES = ["any", "text", *(f"<{t}>" for t in sorted({*_TAGS.values(), "other"})), "inner header", "inner footer", "named aside",
            "named main", "hidden", *(f"words {i}" for i in range(8)), "no link", "some link", "mostly link", "sentence", "©",
            *(f"in <{t}>" for t in ("p", "li", "title", "heading", "td", "other"))]
_NUMBER = {name: i for i, name in enumerate(FEATURES)}


class Forest(NamedTuple):
    """Nodes of many pages; every node comes after its parent."""

    parent: np.ndarray  # -1 for the root of a page
    depth: np.ndarray
    page: np.ndarray
    features: np.ndarray  # the numbers of all nodes' features, one node after the other
    first_feature: np.ndarray
    texts: list  # the text of a leaf, None for an element
    marks: list  # an element's ``data-main``, "yes" or "no", where given


@lru_cache(1 << 14)
def _element(tag: str, attributes: str, inner: bool) -> tuple[list[int], str | None]:
    """Features of an element and its mark; ``inner`` says that it stands in an article."""
    kind = _TAGS.get(tag, "other")
    found = ["any", f"inner {kind}" if inner and kind in ("header", "footer") else f"<{kind}>"]
    names = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", " ".join(_NAMES.findall(attributes)))
    found += ["named aside"] if any(_ASIDE.match(n.lower()) for n in names) else []
    found += ["named main"] if any(_MAIN.match(n.lower()) for n in names) else []
    found += ["hidden"] if _HIDDEN.search(attributes) else []
    mark = re.search(r'data-main="(\w+)"', attributes)
    return [_NUMBER[f] for f in found], mark and mark[1]


def _leaf(text: str, linked: int, tag: str) -> list[int]:
    kind = _TAGS.get(tag, "other")
    share = linked / len(text)
    return [_NUMBER[f] for f in (
        "text", f"words {min(7, (text.count(' ') + 1).bit_length() - 1)}", "no link" if not linked else "mostly link" if share > 0.5 else "some link",
        f"in <{kind}>" if f"in <{kind}>" in _NUMBER else "in <other>")] + [_NUMBER["sentence"]] * (text[-1] in ".!?…。\"”»") + [
        _NUMBER["©"]] * ("©" in text)


def read_pages(pages: list[str | None]) -> Forest:
    """The trees of whole pages, however badly formed; text within a block has its white space made single spaces."""
    parent, depth, page, features, counts, texts, marks = [], [], [], [], [], [], []

    def add(above: int, level: int, found: list[int], text: str | None, mark: str | None) -> int:
        parent.append(above)
        depth.append(level)
        page.append(number)
        features.extend(found)
        counts.append(len(found))
        texts.append(text)
        marks.append(mark)
        return len(parent) - 1

    for number, source in enumerate(pages):
        stack = [("", add(-1, 0, _element("", "", False)[0], None, None))]
        pieces, linked, in_link, at = [], 0, False, 0
        open_tags = Counter()

        def flush() -> None:
            nonlocal linked
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                add(stack[-1][1], len(stack), _leaf(text, linked, stack[-1][0]), text, None)
            pieces.clear()
            linked = 0

        def close(index: int) -> None:
            flush()
            open_tags.subtract(tag for tag, _ in stack[index:])
            del stack[index:]

        def last_open(tags: set[str], bounds: set[str]) -> int:
            for i in range(len(stack) - 1, 0, -1) if any(open_tags[t] for t in tags) else ():
                if stack[i][0] in tags:
                    return i
                if stack[i][0] in bounds:
                    return 0
            return 0

        source = source or ""
        for token in _TOKEN.finditer(source):
            if token.start() > at:
                pieces.append(source[at:token.start()])
                linked += (token.start() - at) * in_link
            at = token.end()
            end, tag, attributes = token.group(3, 4, 5) if token[4] else token.group(6, 7, 8)
            if not tag:
                continue
            tag = tag.lower()
            if tag in _INLINE:
                in_link = not end if tag == "a" else in_link
            elif tag in _VOID:
                pieces.append(" ")
                if tag == "hr":
                    flush()
            elif end:
                index = last_open({tag}, {"td", "th", "table"} - {tag} if tag not in ("table", "tr", "body", "html") else set())
                close(index) if index else flush()
            else:
                flush()
                index = last_open({"p"}, {"td", "th", "li"})  # a paragraph holds no other block
                if index:
                    close(index)
                if tag in _ENDS and (index := last_open(*_ENDS[tag])):
                    close(index)
                found, mark = _element(tag, attributes, open_tags["article"] + open_tags["main"] > 0)
                stack.append((tag, add(stack[-1][1], len(stack), found, None, mark)))
                open_tags[tag] += 1
        pieces.append(source[at:])
        linked += (len(source) - at) * in_link
        flush()
    return Forest(*(np.array(x, np.int64) for x in (parent, depth, page, features)), np.cumsum([0, *counts])[:-1], texts, marks)
