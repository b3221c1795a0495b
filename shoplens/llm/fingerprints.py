"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash that lies below a fixed fraction of the hash
range. Its size follows the document's, so the share of a short document found
inside a long one can be estimated from the two sketches alone, and the sketch
of several documents together is the union of theirs.

A text of n shingles has none below the threshold with a chance of
(1 - fraction)^n. Its likeness to a longer text that contains it is then 0, so
the fraction is large enough to make this rare from a dozen words on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.columns import whole_text

SHINGLE_WORDS = 5
KEPT_FRACTION = 1 / 2
WHITE_SPACE = " \t\n\r\f\v"


def _threshold(fraction: float) -> int:
    """The signed 64-bit value below which ``fraction`` of all hashes lie."""
    return min(-(2**63) + int(fraction * 2**64), 2**63 - 1)


def _below(hashes: Column, fraction: float) -> Column:
    """The hashes under the threshold, or the smallest hash where there is none."""
    low = F.filter(hashes, lambda h: h < F.lit(_threshold(fraction)))
    return F.when((F.size(low) > 0) | (F.size(hashes) == 0), low).otherwise(F.array(F.array_min(hashes)))


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def sketch(text: Column, words: int = SHINGLE_WORDS, fraction: float = KEPT_FRACTION) -> Column:
    """Sorted distinct hashes of the text's word shingles below the threshold.

    Words are split at white space and compared without case. A text of fewer
    words than a shingle has its whole word sequence as its only shingle, and a
    text with no hash below the threshold keeps its smallest one, so only a
    text without words has an empty sketch.
    """
    plain = F.btrim(F.lower(text), F.lit(WHITE_SPACE))

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - F.lit(words), F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + F.lit(j)) for j in range(words)]))

    kept = _bound(F.split(plain, r"\s+"), lambda w: _bound(hashes(w), lambda h: _below(h, fraction)))
    empty = F.array().cast("array<bigint>")
    return F.when(plain == "", empty).otherwise(F.array_sort(F.array_distinct(kept)))


def merge(a: Column, b: Column, fraction: float = KEPT_FRACTION) -> Column:
    """The sketch of two documents taken together."""
    return F.array_sort(_bound(F.array_union(a, b), lambda h: _below(h, fraction)))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` has too; 1 for a part without words."""
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(part, whole)) / F.size(part)
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated containment of the smaller document in the larger, from 0 to 1.

    Two texts without words are alike (1); a text without words is unlike any other (0).
    """
    fewer = F.least(F.size(a), F.size(b))
    return F.when(F.greatest(F.size(a), F.size(b)) == 0, F.lit(1.0)).when(fewer == 0, F.lit(0.0)).otherwise(
        F.size(F.array_intersect(a, b)) / fewer
    )


def as_text(hashes: Column) -> Column:
    """A sketch as text: sixteen hexadecimal digits per hash, in order."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``sketch``.

    Missing texts count as empty. Rows that repeat an id each get their own
    row; an empty table gives an empty result. Other columns are not read.
    """
    return docs.select(F.col(f"`{id_col}`"), sketch(whole_text(text_col)).alias("sketch"))
