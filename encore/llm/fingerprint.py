"""Document fingerprints that add up: homomorphic multiset hashes of paragraphs.

Every paragraph hashes to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, each part modulo a power of two. The order of
paragraphs does not matter, and a fingerprint can follow an edit: add the
vector of a new paragraph or subtract that of a deleted one.

A vector has three kinds of parts: four parts modulo 2^32 from a 128-bit hash
of the whole paragraph, which tell documents apart; the paragraph's number of
sentences, modulo 2^32; and SKETCHES sums modulo 2^62 of Cauchy-distributed
numbers drawn from hashes of its sentences. The differences of these sums are
again Cauchy-distributed, as widely as the two documents' counts of each
sentence differ in total, so their median estimates how many sentences, with
repeats, the documents do not share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = (1 << 32) - 1
WIDE = (1 << 62) - 1
EXACT_PARTS = 4
SENTENCE_HASHES = 8
TURNS = 8  # Cauchy numbers from one hash: tangents of its angle, turned by equal steps
SKETCHES = SENTENCE_HASHES * TURNS
PARTS = EXACT_PARTS + 1 + SKETCHES
STEPS = 16  # Cauchy numbers are kept in whole sixteenths
# Angles have 29 bits, so a tangent stays under 2^29 and the sum over a text,
# which has less than 2^30 sentences, under 2^63.
ANGLE_BITS = 29


def _once(value: Column, use) -> Column:
    """use(value), with the value worked out once however often it appears there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _hashes(units: Column, seed: int) -> Column:
    return F.transform(units, lambda u: F.xxhash64(F.lit(seed), u))


def _sum(values: Column, shift: int) -> Column:
    """The sum of 32 bits of each hash, modulo 2^32."""
    part = lambda v: F.shiftrightunsigned(v, shift).bitwiseAND(F.lit(WORD))
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: (acc + part(v)).bitwiseAND(F.lit(WORD)))


def _angles(hashes: Column, seed: int) -> Column:
    """An angle between -pi/2 and pi/2 per hash, never a bound itself."""
    unit = math.pi / (1 << ANGLE_BITS)
    return F.transform(hashes, lambda h: (F.shiftright(F.xxhash64(F.lit(seed), h), 64 - ANGLE_BITS) + F.lit(0.5)) * F.lit(unit))


def _sketch(angles: Column, turn: int) -> Column:
    """The sum of the tangents of turned angles, modulo 2^62."""
    number = lambda a: (F.tan(a + F.lit(turn * math.pi / TURNS)) * F.lit(float(STEPS))).cast("long")
    return F.aggregate(angles, F.lit(0).cast("long"), lambda acc, a: acc + number(a), lambda acc: acc.bitwiseAND(F.lit(WIDE)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of PARTS numbers.

    Paragraphs are lines; blank ones and white space around them do not
    count. NULL and empty texts have the fingerprint of all zeros.
    """
    present = lambda s: s != ""
    cut = lambda paragraphs: F.filter(F.split(F.array_join(paragraphs, "\n"), r"[.!?]\s*|\n"), present)

    def sums(paragraphs: Column, sentences: Column) -> Column:
        exact = F.array(*[_once(_hashes(paragraphs, s), lambda h: F.array(_sum(h, 0), _sum(h, 32))) for s in range(2)])
        sketches = [
            _once(_angles(sentences, s), lambda angles: F.array(*[_sketch(angles, t) for t in range(TURNS)]))
            for s in range(SENTENCE_HASHES)
        ]
        return F.concat(F.flatten(exact), F.array(F.size(sentences).cast("long")), *sketches)

    return _once(
        F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), F.trim), present),
        lambda paragraphs: _once(_hashes(cut(paragraphs), 0), lambda sentences: sums(paragraphs, sentences)),
    )


def _combine(a: Column, b: Column, sign: int) -> Column:
    """Add or subtract fingerprints part by part, each modulo its own power."""
    part = lambda x, y, mask: (x + (y if sign > 0 else F.lit(mask + 1) - y)).bitwiseAND(F.lit(mask))
    exact = EXACT_PARTS + 1
    return F.concat(
        F.zip_with(F.slice(a, 1, exact), F.slice(b, 1, exact), lambda x, y: part(x, y, WORD)),
        F.zip_with(F.slice(a, exact + 1, PARTS), F.slice(b, exact + 1, PARTS), lambda x, y: part(x, y, WIDE)),
    )


def insert(fingerprints: Column, text: Column) -> Column:
    """The fingerprint after adding the paragraphs of ``text``."""
    return _combine(fingerprints, fingerprint(text), 1)


def delete(fingerprints: Column, text: Column) -> Column:
    """The fingerprint after removing the paragraphs of ``text``, which must be there."""
    return _combine(fingerprints, fingerprint(text), -1)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of sentences that two fingerprints have in common, 0 to 1.

    A sentence counts as often as it occurs. Equal fingerprints give 1. The
    estimate's standard error is about 0.2 times the share not in common.
    """
    at = EXACT_PARTS + 1
    n, m = F.get(a, F.lit(at - 1)), F.get(b, F.lit(at - 1))
    size = lambda d: F.least(d, F.lit(WIDE + 1) - d)
    sizes = F.sort_array(F.transform(F.slice(_combine(a, b, -1), at + 1, SKETCHES), size))
    median = _once(sizes, lambda s: (F.get(s, F.lit(SKETCHES // 2 - 1)) + F.get(s, F.lit(SKETCHES // 2))) / F.lit(2.0 * STEPS))
    apart = F.greatest(median, F.abs(n - m).cast("double"))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / F.greatest(n + m, F.lit(1))))


def as_text(fingerprints: Column) -> Column:
    """A fingerprint as a string of hexadecimal numbers, separated by dots."""
    return F.array_join(F.transform(fingerprints, F.hex), ".")
