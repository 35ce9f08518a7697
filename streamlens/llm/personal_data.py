"""Personal data by anchor expansion.

One Aho-Corasick automaton finds anchors in a text: at-signs, digits, URL
schemes and words that announce an identifier. From each anchor a small parser
expands to both sides and validates what it finds. Text without anchors costs
one pass of the automaton.

========= ==============================================================
email     local part and dotted domain around an at-sign
ip        four decimal numbers of at most 255 with dots between
card      16 to 19 digits, single blanks or hyphens between, valid Luhn sum
phone     a plus sign and 8 to 15 digits with blanks, dots, hyphens, brackets
url       from a scheme to the next white space, quote or angle bracket
account   a number of 6 or more characters after a word such as IBAN
========= ==============================================================
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "url", "account")
SCHEMES = ("http", "https", "ftp")
CUES = ("iban", "account", "konto", "compte", "cuenta", "passport", "ssn")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC = frozenset("0123456789+(). -")
_NUMERIC_REST = re.compile(r"[0-9+(). \-]*")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_REST = re.compile(r"[^\s\"'<>]+")
_ACCOUNT = re.compile(r"(?: (?:no|number|nr)\b)?[.:#= ]{1,3}((?=[A-Za-z -]{0,6}[0-9])[A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,33})(?![A-Za-z0-9])")
_NOT_DIGIT = re.compile(r"[^0-9]")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word in ("@", *"0123456789"):
        automaton.add_word(word, word if word == "@" else "digit")
    for scheme in SCHEMES:
        automaton.add_word(f"{scheme}://", "url")
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(form, "cue")
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number is its check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _numbers(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """Addresses, cards and phones in a stretch of digits and separators."""
    for found in _IP.finditer(text, start, end):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found[0].split(".")):
            yield "ip", *found.span()
    for found in _CARD.finditer(text, start, end):
        digits = _NOT_DIGIT.sub("", found[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *found.span()
    for found in _PHONE.finditer(text, start, end):
        if 8 <= len(_NOT_DIGIT.sub("", found[0])) <= 15:
            yield "phone", *found.span()


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data, by kind and start, in characters.

    Spans of one kind do not overlap; those of different kinds may.
    """
    spans, numbers_end, email_end, url_end, account_end = [], 0, 0, 0, 0
    for at, anchor in _anchors().iter(text):
        if anchor == "digit":
            if at < numbers_end:
                continue
            start = at
            while start > numbers_end and text[start - 1] in _NUMERIC:
                start -= 1
            numbers_end = _NUMERIC_REST.match(text, at).end()
            spans += _numbers(text, start, numbers_end)
        elif anchor == "@":
            start = at
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            domain = _DOMAIN.match(text, at + 1)
            if domain and start < at:
                email_end = domain.end()
                spans.append(("email", start, email_end))
        elif anchor == "url":
            start = text.rfind(":", 0, at)
            while start > url_end and text[start - 1].isalpha():
                start -= 1
            rest = _URL_REST.match(text, at + 1)
            if rest and start >= url_end:
                url_end = rest.end()
                spans.append(("url", start, url_end))
        else:
            account = _ACCOUNT.match(text, at + 1)
            if account and account.start(1) >= account_end:
                account_end = account.end(1)
                spans.append(("account", *account.span(1)))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: all personal data of every row of ``docs`` (``doc_id, text``).

    ``spans`` is an array of ``kind, start, end``, empty for null and empty texts.
    """
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": kind, "start": start, "end": end} for kind, start, end in personal_spans(text.as_py() or "")]
                     for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, spans_type)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>")
