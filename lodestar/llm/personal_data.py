"""Personal data in texts, also where it is written so as to evade a search.

Plain patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. Disguised ones are found in a normalised copy of the text, in which
look-alike characters, spelled-out digits and words such as ``(at)`` and
``(dot)`` are replaced. The copy remembers where each character came from, so
every find is reported by its place in the original text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The kinds in the order in which finds at the same place are listed.
KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn_valid(digits: str) -> bool:
    """Whether the digits pass the check sum of payment cards."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def find_plain(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` of plainly written data, by start and then kind."""
    found: list[Span] = []
    done = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end()))
            done = match.end()
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 12 <= len(digits) <= 19 and luhn_valid(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return _ordered(found)


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


DIGIT_WORDS = {word: str(k) for k, word in enumerate(("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"))}
_DIGIT = "|".join(DIGIT_WORDS)

#: Cyrillic and Greek letters that look like Latin ones, also small letters that are shaped like capitals.
LOOK_ALIKES = str.maketrans(
    # Cyrillic capitals, then small letters
    "\u0410\u0412\u0415\u041a\u041c\u041d\u041e\u0420\u0421\u0422\u0423\u0425\u0406\u0408\u0405\u04ae\u0474\u04c0\u050c\u051a\u051c"
    "\u0430\u0432\u0435\u043a\u043c\u043d\u043e\u0440\u0441\u0442\u0443\u0445\u0456\u0458\u0455\u04af\u0475\u04cf\u0501\u051b\u051d\u04bb\u0433\u043f"
    # Greek capitals, then small letters
    "\u0391\u0392\u0395\u0396\u0397\u0399\u039a\u039c\u039d\u039f\u03a1\u03a4\u03a5\u03a7\u03f9\u037f"
    "\u03b1\u03b9\u03ba\u03bd\u03bf\u03c1\u03c4\u03c5\u03c7\u03b3\u03b7\u03c9\u03f2\u03f3",
    "ABEKMHOPCTYXIJSYVIGQW" "abekmhopctyxijsyvldqwhrn"
    "ABEZHIKMNOPTYXCJ" "aikvoptuxynwcj")

_DISGUISE = re.compile(
    r"(?P<at>[\[({<]\s*(?:at|@)\s*[\])}>])"
    r"|(?P<dot>[\[({<]\s*(?:dot|\.)\s*[\])}>])"
    r"|(?P<spoken_at>\bat\b(?=\s+[\w-]+(?:\s+dot\s+[\w-]+)+))"
    r"|(?P<spoken_dot>\bdot\b)"
    rf"|(?P<digits>\b(?:{_DIGIT})(?:[\s-]+(?:dot[\s-]+)?(?:{_DIGIT}))+\b)"
    rf"|(?P<plus>\bplus\b(?=\s+(?:[0-9]|(?:{_DIGIT})\b)))"
    r"|(?P<alike>[Ͱ-ԯ！-～​-‍․⁠﻿]+)",
    re.IGNORECASE)
_SPOKEN = re.compile(rf"dot|{_DIGIT}", re.IGNORECASE)
_SIGNS = {"at": "@", "spoken_at": "@", "dot": ".", "spoken_dot": ".", "plus": "+"}


@dataclass
class Normalised:
    """A text with disguises undone; character ``i`` comes from ``starts[i]:ends[i]`` of the original."""

    text: str
    starts: list[int]
    ends: list[int]
    undone: list[bool]


def normalise(text: str) -> Normalised | None:
    """Undo the disguises in a text; None if it has none."""
    pieces: list[str] = []
    starts: list[int] = []
    ends: list[int] = []
    undone: list[bool] = []
    done = 0

    def keep(until: int) -> None:
        pieces.append(text[done:until])
        starts.extend(range(done, until))
        ends.extend(range(done + 1, until + 1))
        undone.extend([False] * (until - done))

    for match in _DISGUISE.finditer(text):
        start, end = match.span()
        if match.lastgroup in _SIGNS:  # the space around a sign goes with it
            while start > done and text[start - 1].isspace() and match.lastgroup != "plus":
                start -= 1
            while end < len(text) and text[end].isspace():
                end += 1
        keep(start)
        for char, first, last in _undone(match, start, end):
            pieces.append(char)
            starts.append(first)
            ends.append(last)
            undone.append(True)
        done = end
    if not done:
        return None
    keep(len(text))
    return Normalised("".join(pieces), starts, ends, undone)


def _undone(match: re.Match, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    if match.lastgroup in _SIGNS:
        yield _SIGNS[match.lastgroup], start, end
    elif match.lastgroup == "digits":
        for word in _SPOKEN.finditer(match[0]):
            yield DIGIT_WORDS.get(word[0].lower(), "."), start + word.start(), start + word.end()
    else:
        for place, char in enumerate(match[0], start):
            for plain in unicodedata.normalize("NFKC", char.translate(LOOK_ALIKES)).translate(LOOK_ALIKES):
                if unicodedata.category(plain) != "Cf":
                    yield plain, place, place + 1


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Spans that only show once disguises are undone.

    One that reaches beyond a plain span is listed too: the plain span is then only
    a fragment of the whole. One that lies within a plain span of its kind is not.
    """
    copy = normalise(text)
    if copy is None:
        return []
    found = []
    for kind, start, end in find_plain(copy.text):
        first, last = copy.starts[start], copy.ends[end - 1]
        disguised = any(copy.undone[start:end]) or last - first > end - start  # invisible characters leave nothing in the copy
        if disguised and not any(kind == other and a <= first and last <= b for other, a, b in plain):
            found.append((kind, first, last))
    return found


def spans_text(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(df: DataFrame, text: str) -> DataFrame:
    """Find personal data in every whole text.

    Returns ``row`` (a struct of the input's columns), ``plain`` and ``spans``:
    the plainly written finds and all finds, each as ``kind:start:end`` joined by
    commas. Places count code points and ends are exclusive. A null or empty
    text has none.
    """
    schema = df.select(F.struct("*").alias("row")).schema.add("plain", "string").add("spans", "string")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain_texts, all_texts = [], []
            for value in batch.column(1):
                value = value.as_py() or ""
                plain = find_plain(value)
                disguised = find_disguised(value, plain)
                plain_texts.append(spans_text(plain))
                all_texts.append(spans_text(_ordered(plain + disguised)) if disguised else plain_texts[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(plain_texts, pa.string()), pa.array(all_texts, pa.string())],
                names=["row", "plain", "spans"])

    return df.select(F.struct("*").alias("row"), F.col(text).alias("text")).mapInArrow(scan, schema)
