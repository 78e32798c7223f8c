"""The main text of web pages by two passes of block rules.

A page is cut into blocks of text at its block elements.  The first pass decides the
clear cases: menus, footers, adverts and the like by their elements, and the other blocks by
their length, by the density of stop words, which running text is full of, and by the
share of link text.  The second pass decides short blocks, such as headings and one-line
paragraphs, by the nearest blocks that the first pass decided.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from itertools import takewhile
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset((
    "a an and are as at be but by for from had has have he her his if in is it its not of on or she so that the "
    "their them there they this to was we were which who will with you "
    "aber als am auf aus bei das dem den der des die ein eine einer er es für hat ich im ist mit nach nicht noch "
    "oder sich sie sind über um und vom von war wie wird zu zum zur "
    "au aux avec ce ces dans du elle en est et il ils je la le les leur mais ne nous ou où par pas plus pour que "
    "qui sa se ses son sont sur un une vous "
    "al como con del el ella ellos era esta este esto fue hay lo los más muy no para pero por su sus también "
    "una uno y ya").split())

# Elements whose content is not text of the page.
_RAW = frozenset("script style template noscript iframe object svg math title textarea select".split())
_ASIDE = frozenset("nav footer aside form dialog menu button".split())
_MAIN = frozenset("article main".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu".split())
# Words in the class or id of an element that holds no main text.
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice overlay pagination "
    "pager popup promo promoted related respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split())
# "has-sidebar" names a page with a sidebar, not the sidebar.
_NAMES_FOLLOW = frozenset("has with no without".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr output q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that end where the next block begins, and those that end where the next of their kind does.
_SHORT_LIVED = frozenset("p h1 h2 h3 h4 h5 h6 hr area base col embed input link meta param source track".split())
_LISTED = frozenset("li dt dd tr td th option".split())
_SECTIONS = frozenset("article aside div footer form header main nav section".split())

# A tag ends at the first > outside quotes.  The three ways to write one go from plain
# quotes to a stray quote; none looks far beyond the next tag, so time stays linear.
_TAG = re.compile(r"""<(?:!--.*?(?:--!?>|\Z)|[!?][^>]*+>|(?P<close>/)?(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>
    (?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+>
    |(?:[^<>"']*+(?:"[^"]{0,1000}+"|'[^']{0,1000}+')){1,8}+[^<>"']*+>
    |[^>]*+>))""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden)(?![\w-])(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORD = re.compile(r"[^\W\d_]+")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

SHORT = 70
MOST_LINKS = 0.35
FEWEST_STOP_WORDS = 0.1


class Block(NamedTuple):
    """A block's text, the share of it in links, and where it stands."""

    text: str
    links: float
    landmark: int  # 1 inside the element of the main text, -1 inside one that holds none, 0 elsewhere
    sections: int  # section elements that open or close between the block before and this one
    heading: bool


def _names_aside(value: str) -> bool:
    parts = [p.lower() for p in _NAME_PART.findall(value)]
    return not _ASIDE_NAMES.isdisjoint(takewhile(lambda p: p not in _NAMES_FOLLOW, parts))


def _landmark(name: str, rest: str, around: int) -> int:
    """The landmark that holds inside an element, given the one around it."""
    if name == "main":
        return 1
    if around < 0 or name in _ASIDE or (name == "header" and not around):
        return -1
    for key, value in _ATTRIBUTE.findall(rest) if len(rest) > 1 and name not in ("html", "body") else ():
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or (key == "role" and value.lower() in _ASIDE_ROLES):
            return -1
        # An article's further classes tell what it has, such as comments.
        names = value.split()[:1] if name in _MAIN else value.split()
        if key in ("class", "id") and any(map(_names_aside, names)):
            return -1
        if key == "role" and value.lower() == "main":
            return 1
    return 1 if name in _MAIN else around


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; elements may be unclosed or badly nested."""
    out: list[Block] = []
    text: list[str] = []
    around: list[tuple[str, int]] = []  # open elements, each with the landmark outside it
    opened: Counter[str] = Counter()
    unclosed: set[str] = set()
    landmark = here = linked = sections = 0
    in_link = heading = False
    place, end = 0, page.rfind(">") + 1

    def leave() -> int:
        name, outside = around.pop()
        opened[name] -= 1
        return outside

    while place < len(page):
        tag = _TAG.search(page, place, end)
        piece = html.unescape(page[place:tag.start() if tag else None])
        text.append(piece)
        linked += len("".join(piece.split())) if in_link else 0
        name = (tag["name"] or "").lower() if tag else "end of page"
        place = tag.end() if tag else len(page)
        if name == "a":
            in_link = not tag["close"]
        if not name or name in _INLINE:
            continue
        if name == "br":
            text.append(" ")
            continue
        if name in _RAW:
            text.append(" ")
            if not tag["close"] and not tag["rest"].endswith("/>") and name not in unclosed:
                stop = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, place)
                if stop:
                    place = stop.end()
                elif name in ("script", "style"):
                    place = len(page)
                else:
                    unclosed.add(name)
            if place < len(page):
                continue
        whole = " ".join("".join(text).split())
        if whole:
            out.append(Block(whole, linked / len(whole), here, sections, heading))
            sections = 0
        text, linked, in_link = [], 0, False
        if not tag:
            break
        sections += name in _SECTIONS
        heading = not tag["close"] and name in ("h1", "h2", "h3", "h4", "h5", "h6")
        if name in _SHORT_LIVED:
            here = landmark if tag["close"] else _landmark(name, tag["rest"], landmark)
            continue
        if tag["close"]:
            while opened[name]:
                last = around[-1][0]
                landmark = leave()
                if last == name:
                    break
        else:
            if name in _LISTED and around and around[-1][0] == name:
                landmark = leave()
            around.append((name, landmark))
            opened[name] += 1
            landmark = _landmark(name, tag["rest"], landmark)
        here = landmark
    return out


def first_pass(block: Block) -> bool | None:
    """Whether a block is main text; None where its text does not tell."""
    if block.landmark < 0:
        return False
    if block.links > MOST_LINKS:
        return None if block.landmark else False
    if len(block.text) < SHORT:
        return None
    words = _WORD.findall(block.text.lower())
    frequent = sum(word in STOP_WORDS for word in words)
    return True if block.landmark or frequent >= FEWEST_STOP_WORDS * max(len(words), 1) else None


def second_pass(found: list[Block], labels: list[bool | None]) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one.

    Near means few sections opened or closed in between, then few blocks.  Of two equally
    near ones a heading follows the one after it; another block is kept if either is.
    Undecided blocks in the element of the main text belong to it.  On a page
    without any clear main text, whatever was not decided against counts as such.
    """
    labels = [True if label is None and block.landmark else label for block, label in zip(found, labels)]
    if True not in labels:
        return [label is None for label in labels]

    def nearest(blocks_in_order: Iterable[tuple[int, bool | None]]) -> list[tuple]:
        crossed, steps, decided, near = inf, 0, None, []
        for sections, label in blocks_in_order:
            crossed, steps = crossed + sections, steps + 1
            near.append((crossed, steps, decided))
            if label is not None:
                crossed, steps, decided = 0, 0, label
        return near

    gaps = [block.sections for block in found]
    before = nearest(zip(gaps, labels))
    after = nearest(zip([0, *gaps[:0:-1]], labels[::-1]))[::-1]
    out = []
    for block, label, back, ahead in zip(found, labels, before, after):
        if label is None and back[:2] == ahead[:2]:
            label = ahead[2] if block.heading else back[2] or ahead[2]
        elif label is None:
            label = min(back, ahead, key=lambda near: near[:2])[2]
        out.append(bool(label))
    return out


def main_text(page: str) -> str:
    """The main text of a page: its blocks in order, joined by one space, white space collapsed."""
    found = blocks(page)
    return " ".join(b.text for b, keep in zip(found, second_pass(found, [first_pass(b) for b in found])) if keep)


def extract(page: Column) -> Column:
    """:func:`main_text` of a column of HTML; null counts as an empty page."""

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return text(page)


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) per page: its main text and how many characters that has.

    A null or empty page, and one without main text, give an empty text.  Repeated rows come
    back each; a page takes time in proportion to its length.  Other columns are ignored.
    """
    return pages.select(F.col(id_col), F.col(url_col), extract(F.col(html_col)).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
