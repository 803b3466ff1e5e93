"""Find personal data in texts, also where it is disguised, without losing offsets.

Four kinds are searched: e-mail addresses, IPv4 addresses, payment card numbers
and international phone numbers. They are first searched in the text as it is.
A chain of rewriting rules then undoes disguises: look-alike letters and digits,
invisible characters, digits spelled as words, and "at" and "dot" in place of
the signs. What is found only in the rewritten text is mapped back to the source
characters it came from, so every span can be masked in the original.

Offsets count code points, ends are exclusive. A NULL or empty text has no
spans; texts of any length are searched whole, in linear time.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from copy import copy

import pyarrow as pa
from pyspark.sql import DataFrame

from examlake.llm.batches import map_column

KINDS = ("email", "ip", "card", "phone")

SPANS = "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only: later starts in it end the same way.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @, the domain after it and the longest address part before it."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at + 1), at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """Undisguised personal data as (start, number of the kind, end), in order."""
    found = []
    if "@" in text:
        found += [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGITS.sub("", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


# Digits as words in English, German, French and Spanish.
_DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4",
    "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4",
    "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4",
    "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}

# Cyrillic and Greek letters that look like Latin ones.
_LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧονι",
    "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXovi",
)

_WORD = "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True))
_AT = r"(?:at|arroba|arobase|chez)"
_DOT = r"(?:dot|punkt|punto|point)"
# Gaps are at most a few characters wide, which keeps every search linear.
_S = r"\s{1,3}"
_S0 = r"\s{0,3}"
_OPEN, _CLOSE = rf"[\[({{<]{_S0}", rf"{_S0}[\])}}>]"
_NUMBER_DOT = rf"{_S0}(?:[\[({{]{_S0})?{_DOT}(?:{_S0}[\])}}])?{_S0}"
_NUMBER_GAP = rf"(?:[\s-]{{1,3}}|{_NUMBER_DOT})"
# Patterns over lower-case text. Each begins with plain letters, which the search skips to quickly, and
# looks back from there for the start of the word.
_FIRST_WORD = "|".join(
    rf"{letter}(?<!\w.)(?:{'|'.join(w[1:] for w in _WORD.split('|') if w[0] == letter)})"
    for letter in sorted({w[0] for w in _DIGIT_WORDS})
)
_SPELLED = re.compile(rf"(?:{_FIRST_WORD})(?:{_NUMBER_GAP}(?:{_WORD})\b){{3,}}")
_DIGIT = re.compile("[0-9]")
_SPELLED_PART = re.compile(rf"(?P<digit>{_WORD})|(?P<dot>{_DOT})|(?P<gap>.)", re.DOTALL)
# Fewer words count as digits only beside digits, a plus sign or a dot within a name.
_FEW_SPELLED = re.compile(rf"(?:{_FIRST_WORD})\b(?:{_NUMBER_GAP}(?:{_WORD})\b){{0,2}}")
_DIGIT_BEFORE = re.compile(rf"(?:[0-9](?:[\s().-]{{1,3}}|{_NUMBER_DOT})|\+[\s(]{{0,3}}|\w\.)\Z")
_DIGIT_AFTER = re.compile(rf"(?:[\s().-]{{1,3}}|{_NUMBER_DOT})[0-9]|\.\w")
_GAP_WIDTH = 20
_PLUS = re.compile(rf"plus(?<!\wplus){_S}(?=[0-9])")
_MAYBE_SIGN = re.compile(rf"[\s\[({{<](?:{_AT}|{_DOT}|[@.])(?=[\s\])}}>])")
_SIGNS = re.compile(
    rf"(?P<at>{_S0}{_OPEN}(?:{_AT}|@){_CLOSE}{_S0}"
    rf"|{_S}{_AT}{_S}(?=[A-Za-z0-9-]{{1,63}}(?:{_S}{_DOT}{_S}|{_S0}{_OPEN}{_DOT}{_CLOSE}{_S0})[A-Za-z]))"
    rf"|(?P<dot>{_S0}{_OPEN}(?:{_DOT}|\.){_CLOSE}{_S0}|(?<=[A-Za-z0-9]){_S}{_DOT}{_S}(?=[A-Za-z0-9]))"
)
_INVISIBLE = "­​‌‍⁠﻿"
_FOREIGN = re.compile(r"[­Ͱ-￿\U00010000-\U0010ffff]")


def _plain_letter(letter: str) -> str:
    if letter in _INVISIBLE:
        return ""
    folded = unicodedata.normalize("NFKC", letter).translate(_LOOKALIKES)
    if not folded.isascii():
        digit = unicodedata.digit(letter, None)
        return letter if digit is None else str(digit)
    return folded


class Rewriting:
    """A text under rewriting, with the source range of each rewritten stretch.

    ``_at`` holds where each stretch starts in the current text, ``_source`` its
    source range. A stretch as long as its source maps character by character,
    any other stands for its source as a whole.
    """

    def __init__(self, text: str) -> None:
        self.text = text
        self._at, self._source = [0], [(0, len(text))]

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace ranges of the current text, given in order."""
        if not edits:
            return
        parts, at, source, size, last = [], [], [], 0, 0
        for start, end, new in [*edits, (len(self.text), len(self.text), "")]:
            for a, b, origin in self._stretches(last, start):
                at.append(size + a - last)
                source.append(origin)
            parts += [self.text[last:start], new]
            size += start - last
            if new:
                at.append(size)
                source.append(self.source(start, end))
            size, last = size + len(new), end
        self.text, self._at, self._source = "".join(parts), at or [0], source or [(0, 0)]

    def _stretches(self, start: int, end: int) -> Iterator[tuple[int, int, tuple[int, int]]]:
        i = bisect_right(self._at, start) - 1
        while start < end:
            stop = min(end, self._at[i + 1] if i + 1 < len(self._at) else len(self.text))
            yield start, stop, self.source(start, stop)
            start, i = stop, i + 1

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source range that a non-empty range of the current text came from."""
        return self._of(start)[0], self._of(end - 1)[1]

    def _of(self, at: int) -> tuple[int, int]:
        i = bisect_right(self._at, at) - 1
        start, end = self._source[i]
        stop = self._at[i + 1] if i + 1 < len(self._at) else len(self.text)
        if stop - self._at[i] != end - start:
            return start, end
        return start + at - self._at[i], start + at - self._at[i] + 1


def _lower(text: str) -> str:
    """Lower case, letter by letter, so that positions stay."""
    lowered = text.lower()
    if len(lowered) == len(text):
        return lowered
    return "".join(low if len(low := letter.lower()) == 1 else letter for letter in text)


def _as_digits(text: str, run: re.Match) -> Iterator[tuple[int, int, str]]:
    for part in _SPELLED_PART.finditer(text, run.start(), run.end()):
        yield part.start(), part.end(), _DIGIT_WORDS[part[0]] if part["digit"] else "." if part["dot"] else ""


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    return [edit for run in _SPELLED.finditer(text) for edit in _as_digits(text, run)]


def _digits_among_words(text: str) -> list[tuple[int, int, str]]:
    """Edits for short runs of digit words that continue a number written in digits."""
    if not _DIGIT.search(text):
        return []
    return [
        edit
        for run in _FEW_SPELLED.finditer(text)
        if _DIGIT_AFTER.match(text, run.end()) or _DIGIT_BEFORE.search(text[max(0, run.start() - _GAP_WIDTH) : run.start()])
        for edit in _as_digits(text, run)
    ]


def _before_spaces(text: str, at: int, free: int) -> int:
    """Where up to three spaces before ``at`` begin, not before ``free``."""
    start = at
    while start > free and at - start < 3 and text[start - 1].isspace():
        start -= 1
    return start


def _spelled_signs(text: str) -> list[tuple[int, int, str]]:
    edits, free = [], 0
    for maybe in _MAYBE_SIGN.finditer(text):
        start = _before_spaces(text, maybe.start() + maybe[0][0].isspace(), free)
        starts = [start]
        if maybe[0][0].isspace() and start > free and text[start - 1] in "[({<":
            starts.insert(0, _before_spaces(text, start - 1, free))
        for start in starts:
            if start >= free and (sign := _SIGNS.match(text, start)):
                free = sign.end()
                edits.append((start, free, "@" if sign["at"] else "."))
                break
    return edits


def _find_rewritten(text: str, rewritten: Rewriting) -> list[tuple[int, int, int]]:
    """Personal data of ``text`` that shows once its spelled signs are undone too."""
    rewritten.replace([(m.start(), m.end(), "+") for m in _PLUS.finditer(_lower(rewritten.text))])
    rewritten.replace(_spelled_signs(_lower(rewritten.text)))
    if rewritten.text == text:
        return []
    return [
        (start, kind, end)
        for a, kind, b in find_plain(rewritten.text)
        for start, end in [rewritten.source(a, b)]
        if text[start:end] != rewritten.text[a:b]
    ]


def _apart(spans: list[tuple[int, int, int]], taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans that meet none of those taken."""
    taken = sorted((start, end) for start, _, end in taken)
    starts, reach, far = [s for s, _ in taken], [], 0
    for _, end in taken:
        far = max(far, end)
        reach.append(far)
    return [
        (start, kind, end)
        for start, kind, end in spans
        if not (before := bisect_right(starts, end - 1)) or reach[before - 1] <= start
    ]


def find_disguised(text: str) -> list[tuple[int, int, int]]:
    """Personal data that shows only once disguises are undone, as in ``find_plain``."""
    rewritten = Rewriting(text)
    if not text.isascii():
        rewritten.replace(
            [
                (m.start(), m.end(), plain)
                for m in _FOREIGN.finditer(text)
                if (plain := _plain_letter(m[0])) != m[0]
            ]
        )
    rewritten.replace(_spelled_digits(_lower(rewritten.text)))
    mixed, edits = copy(rewritten), _digits_among_words(_lower(rewritten.text))
    found = _find_rewritten(text, rewritten)
    if edits:
        # A word beside a whole number may be no part of it, so what was found without such words stays.
        mixed.replace(edits)
        found = sorted(found + _apart(_find_rewritten(text, mixed), found))
    return found


def find_spans(text: str) -> list[dict]:
    """All spans of one text by start and kind; none of the disguised meets a plain one."""
    plain = find_plain(text)
    found = [(*span, False) for span in plain]
    found += [(*span, True) for span in _apart(find_disguised(text), plain)]
    return [
        {"kind": KINDS[kind], "start": start, "end": end, "disguised": disguised}
        for start, kind, end, disguised in sorted(found)
    ]


def find_personal_data(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Search every whole text: struct ``row`` as given, ``found.spans`` in order."""

    def search(column: pa.Array) -> list[list]:
        return [[find_spans(text.as_py() or "") for text in column]]

    return map_column(docs, text_col, search, SPANS, keep)
