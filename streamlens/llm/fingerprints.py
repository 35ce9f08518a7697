"""Document fingerprints that add up: a homomorphic multiset hash.

A text is a multiset of paragraphs, cut further at sentence ends. Each is
hashed to a wide vector, and the fingerprint is the sum of these vectors, every
component modulo a power of two. The order of the paragraphs does not matter,
and the fingerprint of an edited text is the old one plus the vectors of the
added paragraphs minus those of the removed ones.

The vector has two parts. Two 60-bit components make different multisets
differ. The others add +1 or -1 per paragraph, as one bit of its hash says, so
that the squared difference of two fingerprints estimates how many paragraphs
the texts do not share.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign components; each occupies LANE_BITS of a sum that holds three of them.
SIGNS, LANE_BITS = 63, 20
_WORDS = SIGNS // 3
_LANES = sum(1 << (LANE_BITS * lane) for lane in range(3))
_MODULUS = 1 << 60


def paragraphs(text: Column) -> Column:
    """The non-blank paragraphs of a text, cut further after sentence ends."""
    parts = F.split(F.coalesce(text, F.lit("")), r"\n+|(?<=[.!?])[ \t]+")
    return F.filter(parts, lambda part: F.trim(part) != "")


def fingerprint(text: Column) -> Column:
    """Fingerprint of one text: an array of 2 + SIGNS // 3 sums and a count.

    Equal texts have equal fingerprints. Null, empty and blank texts have the
    fingerprint of the empty multiset, all zeros.
    """
    hashes = F.transform(paragraphs(text), lambda part: F.struct(
        F.xxhash64(part).alias("a"), F.xxhash64(part, F.lit(1)).alias("b")))
    zero = F.array_repeat(F.lit(0).cast("long"), _WORDS + 3)

    def add(total: Column, h: Column) -> Column:
        low = [F.pmod(total[i] + F.shiftrightunsigned(h[name], 5), F.lit(_MODULUS)) for i, name in enumerate("ab")]
        signs = [F.pmod(total[3 + i] + F.shiftrightunsigned(h["a"], i).bitwiseAND(F.lit(_LANES)), F.lit(_MODULUS))
                 for i in range(_WORDS)]
        return F.array(*low, total[2] + 1, *signs)

    return F.aggregate(hashes, zero, add)


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint of both texts together, or with ``sign=-1`` of the left one
    after the right one's paragraphs have been deleted from it."""
    return F.zip_with(left, right, lambda a, b: F.pmod(a + b * sign, F.lit(_MODULUS)))


def as_text(fp: Column) -> Column:
    """A fingerprint as a string of hexadecimal numbers."""
    return F.array_join(F.transform(fp, lambda part: F.lower(F.hex(part))), ".")


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common paragraphs (Jaccard similarity), 0 to 1.

    Equal fingerprints give 1. The estimate is good to about a tenth.
    """
    both = left[2] + right[2]
    mask = (1 << LANE_BITS) - 1

    def squares(word: Column) -> Column:
        # A component counts set bits; with n paragraphs its signed sum is 2 * count - n.
        return sum((F.pow(2 * (F.shiftrightunsigned(word["l"], LANE_BITS * lane).bitwiseAND(F.lit(mask))
                               - F.shiftrightunsigned(word["r"], LANE_BITS * lane).bitwiseAND(F.lit(mask)))
                          - (left[2] - right[2]), F.lit(2)) for lane in range(3)), F.lit(0.0))

    words = F.slice(F.arrays_zip(left.alias("l"), right.alias("r")), 4, _WORDS)
    apart = F.aggregate(words, F.lit(0.0), lambda total, word: total + squares(word)) / SIGNS
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), (both - apart) / (both + apart))))
