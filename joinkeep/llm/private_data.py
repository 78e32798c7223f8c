"""Personal data in plain and disguised form, with offsets into the original text.

Plain e-mail addresses, IP addresses, card and phone numbers are found by their
patterns.  To find disguised ones, small transducers rewrite look-alike letters,
spelled digits and "at"/"dot" wording, remember where each rewritten piece came
from, and the same patterns run over the result.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinkeep.llm.top_level_domains import TOP_LEVEL_DOMAINS

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, number of the kind, end; sorts in output order

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
_LOOK_ALIKES = str.maketrans("авекмнорстухіјѕԁԛԝАВЕКМНОРСТУХІЈЅαοερικνυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                             "abekmhopctyxijsdqwABEKMHOPCTYXIJSaoepiknuABEZHIKMNOPTYX")
# Full-width forms of the printable ASCII characters.
_LOOK_ALIKES.update({code + 0xFEE0: code for code in range(0x21, 0x7F)})
_LOOKS_ALIKE = re.compile("[Ͱ-ӿ！-～]")

# Number words for 0 to 9 in English, German, French and Spanish.
_DIGITS = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve")
    for digit, word in enumerate(words.split())}
_DIGIT = "(?:" + "|".join(sorted(_DIGITS, key=len, reverse=True)) + ")"
_DOT = r"(?:\s*[\[({<]\s*(?:dot|punkt|punto|point)\s*[\])}>]\s*|\s+(?:dot|punkt|punto|point)\s+)"
_AT = r"(?:\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s+at\s+)"
_WORDED_DOT = re.compile(r"\b(?:dot|punkt|punto|point)\b", re.I)
_SPELLED = re.compile(rf"\b{_DIGIT}(?:[\s,-]+{_DIGIT}){{3,}}\b", re.I)
# An address is looked for from its host, which few texts have, and then back to the name before it.
_HOST = re.compile(rf"(?:(?<=\s)at\s++|[\[({{<]\s*+(?:at|@)\s*+[\])}}>]\s*+|@)[\w-]++(?:(?:\.|{_DOT})[\w-]++)+", re.I)
_NAME = re.compile(rf"[\w%+-]++(?:(?:\.|{_DOT})[\w%+-]++)*+", re.I)
_NUMBER = re.compile(rf"\b(?:[0-9]++|{_DIGIT}\b(?:[\s-]++{_DIGIT}\b)*+)", re.I)
_ONLY_DOT = re.compile(_DOT, re.I)
_PIECE = re.compile(rf"(?P<dot>{_DOT})|(?P<at>{_AT})|\b(?P<digit>{_DIGIT})\b(?:[\s,-]+(?={_DIGIT}\b))?", re.I)

# "at this point in time" is no host in India: after these words a dot or point is a thing,
# unless an ending follows that is no word of its own.
_BEFORE_THINGS = frozenset("a an the this that these those one some any every each no which what another "
                           "my your his her its our their".split())
_NO_WORDS = frozenset("com org net edu gov info biz io co uk eu ch fr mx nl".split())
# "more at example.com" names a page: these words are hardly ever the name of a mailbox.
_BEFORE_PAGES = frozenset("look looks looked looking more available online here us me him her them it this that "
                          "is are was were be been see seen read find found live out hosted posted published "
                          "located listed page website".split())


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def plain_spans(text: str) -> list[Span]:
    """Identifiers in their usual written form, leftmost and without overlaps per kind."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 10 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return sorted(spans)


def _spelled_ips(text: str) -> Iterator[tuple[int, int]]:
    """Four or more numbers in a row with worded dots in between; every number is read once."""
    start, end, count = 0, -1, 0
    for number in _NUMBER.finditer(text):
        follows = _ONLY_DOT.match(text, end) if count else None
        if follows and follows.end() == number.start():
            count += 1
        else:
            if count > 3:
                yield start, end
            start, count = number.start(), 1
        end = number.end()
    if count > 3:
        yield start, end


def rewritten(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The text without disguises, and its rewritten pieces.

    A piece is (place in the result, start in the source, end in the source).
    Letters are exchanged one for one, so only reworded parts shift offsets.
    """
    plain = text.translate(_LOOK_ALIKES) if not text.isascii() and _LOOKS_ALIKE.search(text) else text
    regions = []
    free = 0
    for host in _HOST.finditer(plain):
        names = deque(_NAME.finditer(plain, free, host.start()), maxlen=1)
        if names and not plain[names[0].end():host.start()].strip():
            regions.append((names[0].start(), host.end()))
        free = host.end()
    if _WORDED_DOT.search(plain):
        regions += _spelled_ips(plain)
    regions += [m.span() for m in _SPELLED.finditer(plain)]
    out, pieces, done, length = [], [], 0, 0
    for start, end in sorted(regions):
        for m in _PIECE.finditer(plain, max(start, done), end):
            new = "." if m["dot"] else "@" if m["at"] else _DIGITS[m["digit"].lower()]
            out += [plain[done:m.start()], new]
            length += m.start() - done
            pieces.append((length, m.start(), m.end()))
            length += len(new)
            done = m.end()
    return "".join([*out, plain[done:]]), pieces


def _source(place: int, pieces: list[tuple[int, int, int]], end: bool) -> int:
    """Where a place in the rewritten text (an end, exclusive) lies in the source."""
    last = place - end
    k = bisect_right(pieces, last, key=lambda p: p[0]) - 1
    if k < 0:
        return place
    at, start, stop = pieces[k]
    if last == at:
        return stop if end else start
    return stop + place - at - 1


def _is_address(source: str, clear: str) -> bool:
    """Whether "name at host dot com" without any brackets is an address, not running text."""
    name, _, host = clear.partition("@")
    before, _, ending = host.rpartition(".")
    if ending.lower() not in TOP_LEVEL_DOMAINS:
        return False
    if _WORDED_DOT.search(source):
        return before.lower() not in _BEFORE_THINGS or ending.lower() in _NO_WORDS
    new_sentence = ending.istitle() and before.islower()
    return name.lower() not in _BEFORE_PAGES and not new_sentence


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only show once disguises are undone, as spans of the source text."""
    clear, pieces = rewritten(text)
    if clear == text:
        return []
    found = []
    # Spans of one kind don't overlap, so only the last one that starts before can cover another.
    by_kind = [[span for span in plain if span[1] == kind] for kind in range(len(KINDS))]

    def covered(a: int, kind: int, b: int) -> bool:
        k = bisect_right(by_kind[kind], (a, kind, len(text))) - 1
        return k >= 0 and by_kind[kind][k][2] >= b

    for start, kind, end in plain_spans(clear):
        a, b = _source(start, pieces, False), _source(end, pieces, True)
        while text[b - 1].isspace():
            b -= 1
        worded = kind == 0 and " " in text[a:b] and not re.search(r"[\[({<]", text[a:b])
        if worded and not _is_address(text[a:b], clear[start:end]):
            continue
        if text[a:b] != clear[start:end] and not covered(a, kind, b):
            found.append((a, kind, b))
    return found


def _named(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find(text: Column) -> Column:
    """A struct with the personal data of a text; null counts as empty.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count identifiers in plain
    form and ``base_sha256`` is a digest of their spans; ``n_disguised`` counts the
    others.  ``spans`` lists all as ``kind:start:end`` in characters, end exclusive.
    """

    @F.arrow_udf("struct<n_email: long, n_ip: long, n_card: long, n_phone: long, n_disguised: long, "
                 "base_sha256: string, spans: string>")
    def private_data(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py() or ""
            plain = plain_spans(text)
            hidden = disguised_spans(text, plain)
            rows.append((*(sum(k == kind for _, k, _ in plain) for kind in range(len(KINDS))), len(hidden),
                         hashlib.sha256(_named(plain).encode()).hexdigest(), _named(plain + hidden)))
        kinds = [pa.int64()] * 5 + [pa.string()] * 2
        columns = zip(*rows) if rows else [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                          ["n_email", "n_ip", "n_card", "n_phone", "n_disguised",
                                           "base_sha256", "spans"])

    return private_data(text)


def private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``find`` for every row: (id, n_email, ..., spans).  Other columns are ignored."""
    return docs.select(F.col(id_col), find(F.col(text_col)).alias("found")).select(id_col, "found.*")
