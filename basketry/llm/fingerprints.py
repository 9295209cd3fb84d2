"""Document fingerprints: one-permutation MinHash in packed low-order bits, from column expressions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bins of the permutation, and bits kept of each bin's smallest hash.  Bins are a power of two.
BINS, BITS = 128, 8
WORDS = 5
#: Tries of an empty bin at a random bin before it compares all filled ones.
TRIES = 6


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column, words: int = WORDS) -> Column:
    """64-bit hashes of every run of ``words`` words; a shorter text is one run, one without words has none."""
    split = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    runs = lambda w: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - (words - 1), F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, words)))
    return once(split, lambda w: F.when(F.size(w) > 0, runs(w)).otherwise(F.array().cast("array<bigint>")))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text as hex digits, two for each of ``BINS`` bins.

    The leading bits of a shingle's hash choose its bin, and each bin keeps its smallest hash.
    An empty bin borrows from a filled one: it tries bins at random, the same ones for every
    text, then takes the filled bin that a hash of both ranks first.  Only the lowest ``BITS``
    bits are stored.  Texts without words have an empty fingerprint; equal texts have equal ones.
    """
    shift = 64 - (BINS.bit_length() - 1)
    bin_of = lambda h: F.shiftrightunsigned(h, shift).cast("int")
    firsts = lambda hashes: F.filter(hashes, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(hashes, i - 1))))

    def cells(kept: Column, bins: Column) -> Column:
        def held(b: Column) -> Column:
            return F.get(kept, F.nullif(F.array_position(bins, b), F.lit(0)).cast("int") - 1)

        def cell(b: Column) -> Column:
            tries = [held(F.pmod(F.hash(b, F.lit(t)), F.lit(BINS))) for t in range(TRIES)]
            ranked = F.array_min(F.transform(kept, lambda h: F.struct(F.hash(b, bin_of(h)).alias("rank"), h.alias("h"))))["h"]
            low = F.coalesce(held(b), *tries, ranked).bitwiseAND(F.lit((1 << BITS) - 1))
            return F.substring(F.hex(low + (1 << BITS)), 2, BITS // 4)

        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), cell), "")

    packed = once(F.sort_array(shingle_hashes(text)), lambda hashes: once(firsts(hashes), lambda kept: F.when(
        F.size(kept) > 0, once(F.transform(kept, bin_of), lambda bins: cells(kept, bins))).otherwise("")))
    return packed


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common shingles of two fingerprinted texts, 0 to 1.

    Unequal hashes agree in their low-order bits once in 2^BITS, so that share is taken off the
    matching cells.  Two texts without words are alike; one without words is unlike any other.
    """
    digits, chance = BITS // 4, 1 / (1 << BITS)
    cell = lambda f, i: F.substring(f, i * digits + 1, F.lit(digits))
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: cell(left, i) == cell(right, i))) / BINS
    return F.when(left == right, 1.0).when((left == "") | (right == ""), 0.0).otherwise(F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))
