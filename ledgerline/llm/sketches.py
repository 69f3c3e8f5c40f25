"""Threshold-scaled sketches of documents, as column expressions.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Its
size follows the document, so a page and a book stay comparable: the share of the
page's sketch found in the book's estimates how much of the page the book contains.
The sketch of two documents together is the union of theirs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it in a loop."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingle_hashes(text: Column, width: int = 5) -> Column:
    """Hashes of all runs of ``width`` words; a shorter text has one for all its words, a null or blank text none."""
    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - width, F.lit(0)))
        whole = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))
        return F.when(F.size(hashes) > 0, whole).otherwise(F.array().cast("array<bigint>"))

    words = F.filter(F.split(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return _with(F.transform(words, lambda w: F.xxhash64(w)), runs)


def sketch(hashes: Column, fraction: float = 0.25) -> Column:
    """The distinct hashes in the lowest ``fraction`` of the range, ascending, and always the smallest one.

    So no text with words has an empty sketch, and equal texts have equal sketches.
    """
    limit = int(-(2**63) + 2**64 * fraction)

    def lowest(all_hashes: Column) -> Column:
        least = F.filter(F.array(F.array_min(all_hashes)), lambda h: h.isNotNull())
        return F.array_sort(F.array_union(F.filter(all_hashes, lambda h: h < F.lit(limit)), least))

    return _with(hashes, lowest)


def as_text(sketched: Column) -> Column:
    """A sketch as hexadecimal numbers joined by commas."""
    return F.array_join(F.transform(sketched, lambda h: F.lower(F.hex(h))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty sketches are alike."""
    common, either = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(common / F.greatest(either, F.lit(1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first document's shingles that the second has, 0 to 1; an empty one is contained."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.lit(1)))
