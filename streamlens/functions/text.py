"""Characters, letters and case mapping as Column expressions.

A *character* is one Unicode code point: Spark's ``split(text, '')`` yields
code points, so characters above U+FFFF stay whole. A *letter* is a code point
of general category L at or below U+FFFF (supplementary letters, which a UTF-16
program would see as two non-letter halves, never count). Upper-casing is the
simple one-to-one mapping: a letter whose upper-case form would be longer than
one character keeps its own form, except for a few Greek letters whose simple
mapping differs from their full one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class for one letter of the Basic Multilingual Plane.
BMP_LETTER_CLASS = r"[\p{L}&&[^\x{10000}-\x{10FFFF}]]"

# Greek letters with a combining iota below (ypogegrammeni) whose full
# upper-case form is two characters but whose simple upper-case mapping is one
# character: U+1F80-1F87, U+1F90-1F97, U+1FA0-1FA7 map to the code point eight
# higher, and U+1FB3, U+1FC3, U+1FF3 to the code point nine higher.
GREEK_IOTA_SUBSCRIPT_LOWER = "ᾀᾁᾂᾃᾄᾅᾆᾇᾐᾑᾒᾓᾔᾕᾖᾗᾠᾡᾢᾣᾤᾥᾦᾧᾳῃῳ"
GREEK_IOTA_SUBSCRIPT_UPPER = "ᾈᾉᾊᾋᾌᾍᾎᾏᾘᾙᾚᾛᾜᾝᾞᾟᾨᾩᾪᾫᾬᾭᾮᾯᾼῌῼ"

# Letters that Spark's newer case tables upper-case but the simple mapping of
# the Unicode version used here (15.1, as in Python 3.13 and Java 17) leaves
# alone: U+019B (lambda with stroke) and U+0264 (small rams horn).
UNMAPPED_IN_SIMPLE_UPPER = "ƛɤ"


def code_points(text: Column) -> Column:
    """Array of the code points of ``text`` as one-character strings; [] for '' and null for null."""
    return F.filter(F.split(text, ""), lambda c: c != F.lit(""))


def letters_of(text: Column) -> Column:
    """Array of the BMP letters of ``text`` in order (null for null)."""
    return F.regexp_extract_all(text, F.lit(f"({BMP_LETTER_CLASS})"), 1)


def upper_letter(ch: Column) -> Column:
    """Simple one-to-one upper-case mapping of a single character."""
    up = F.upper(ch)
    return (F.when(ch.isin(*GREEK_IOTA_SUBSCRIPT_LOWER),
                   F.translate(ch, GREEK_IOTA_SUBSCRIPT_LOWER, GREEK_IOTA_SUBSCRIPT_UPPER))
            .when(ch.isin(*UNMAPPED_IN_SIMPLE_UPPER), ch)
            .when(F.length(up) == 1, up)
            .otherwise(ch))


def lower_text(text: Column) -> Column:
    """Full, locale-independent lower-casing ('İ' -> 'i' + U+0307, final 'Σ' -> 'ς')."""
    return F.lower(text)


def has_prefix(text: Column, prefix: str) -> Column:
    """Code-point prefix test: case-sensitive, no trimming or normalisation."""
    return text.startswith(prefix)


def format_letter_count(letter: Column, count: Column) -> Column:
    """``(L,n)``: a letter and its count as one output line."""
    return F.format_string("(%s,%d)", letter, count)
