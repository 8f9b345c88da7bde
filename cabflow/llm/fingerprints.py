"""Threshold-scaled sketches: every shingle hash below a fixed fraction of the hash range.

Unlike a sketch of fixed size, this one grows with its text, and all texts sample the same
shingles. The sketch of a paragraph is therefore a subset of the sketch of a book that holds it,
and the sketch of a collection is the union of its members' sketches. Everything here is a
built-in expression.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.documents import (
    pack_row,
    document_key,
    one_based_indexes,
    elements_from,
    join_documents,
    let,
    unpack_row,
    text_or_empty,
    words,
)
from cabflow.llm.hot_keys import join_skewed
from cabflow.sources.filesystem import materialize

_MAX_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class Sketcher:
    """Keeps one in ``scale`` of the shingles of ``shingle_words`` lower-cased words.

    A text with fewer words is a single shingle. A null or blank text has none.
    """

    scale: int = 8
    shingle_words: int = 5

    def sketch(self, text: Column) -> Column:
        """The distinct hashes that are kept, in rising order."""

        def shingle_hashes(tokens: Column) -> Column:
            count = F.size(tokens)
            shingles = F.least(
                count, F.greatest(count - self.shingle_words + 1, F.lit(1))
            )
            return F.transform(
                one_based_indexes(shingles), lambda start: shingle_hash(tokens, start)
            )

        def shingle_hash(tokens: Column, start: Column) -> Column:
            shingle = elements_from(tokens, start, self.shingle_words)
            return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

        lowered = words(F.lower(F.coalesce(text, F.lit(""))))
        hashes = let(
            F.transform(lowered, lambda word: F.xxhash64(word)), shingle_hashes
        )
        return F.sort_array(F.array_distinct(self.rescale(hashes)))

    def rescale(self, finer_sketch: Column) -> Column:
        """A sketch of a smaller scale brought to this one, without reading the text again."""
        return F.filter(finer_sketch, lambda value: value <= _MAX_HASH // self.scale)


def merge(sketch: Column, other: Column) -> Column:
    """The sketch of all shingles of two texts."""
    return F.sort_array(F.array_union(sketch, other))


def containment(part: Column, whole: Column) -> Column:
    """Estimates the share of the shingles of ``part`` that ``whole`` has; null if it kept none."""
    return F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))


def resemblance(sketch: Column, other: Column) -> Column:
    """Estimates the Jaccard similarity of two texts. Equal sketches give 1, even empty ones."""

    def over_union(shared: Column) -> Column:
        return F.try_divide(shared, F.size(sketch) + F.size(other) - shared)

    return F.coalesce(
        let(F.size(F.array_intersect(sketch, other)), over_union), F.lit(1.0)
    )


def sketch_to_hex(sketch: Column) -> Column:
    """The hashes in hexadecimal, joined by commas."""
    return F.array_join(F.transform(sketch, F.hex), ",")


def build_collection_sketch(
    docs: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """The merged sketch of all documents, as one row per ``hash``, so that it can be any size."""
    return docs.select(
        F.explode(sketcher.sketch(text_or_empty())).alias("hash")
    ).distinct()


def with_containment(
    docs: DataFrame, collection: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Add ``containment``: how much of each document a ``collection_sketch`` covers.

    It is null for a document whose own sketch is empty.
    """
    keyed = pack_row(docs, doc=document_key(), text=text_or_empty())
    hashes = keyed.select(
        "doc", F.explode(sketcher.sketch(F.col("text"))).alias("hash")
    )
    known = materialize(collection.select("hash", F.lit(1.0).alias("found")))
    shares = (
        join_skewed(materialize(hashes), known, "hash", "left")
        .groupBy("doc")
        .agg(F.avg(F.coalesce("found", F.lit(0.0))).alias("containment"))
    )
    return unpack_row(join_documents(keyed, materialize(shares), "left"), "containment")


def compare_texts(
    rows: DataFrame, text: str, *others: str, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Sketch several text columns, and compare the first with each of the others in its row.

    Adds ``<column>_sketch`` and ``<column>_fingerprint`` for each, and ``<other>_resemblance`` and
    ``<other>_containment``, the share of the first text that the other holds. These replace columns
    of the same names.

    A short text may keep no hash, and an empty sketch says nothing about it. Its fingerprint, which
    is otherwise the sketch, then has all its shingles, and it is compared on the full shingle sets.

    Texts of any length are sketched whole, and a null or blank one has the empty sketch. Each row
    is compared by itself, so repeated rows agree and no rows give no rows.
    """
    sketches = {
        f"{name}_sketch": sketcher.sketch(F.col(name)) for name in (text, *others)
    }

    def sketch(name: str) -> Column:
        return F.col(f"{name}_sketch")

    def full_set(name: str) -> Column:
        return replace(sketcher, scale=1).sketch(F.col("row").getField(name))

    def fingerprint(name: str) -> Column:
        return F.when(F.size(sketch(name)) > 0, sketch(name)).otherwise(full_set(name))

    def compare(measure: Callable[[Column, Column], Column], other: str) -> Column:
        both_kept = (F.size(sketch(text)) > 0) & (F.size(sketch(other)) > 0)
        estimate = F.when(both_kept, measure(sketch(text), sketch(other)))
        return estimate.otherwise(measure(full_set(text), full_set(other)))

    prints = {f"{name}_fingerprint": fingerprint(name) for name in (text, *others)}
    measures = {
        f"{other}_{name}": compare(measure, other)
        for other in others
        for name, measure in (
            ("resemblance", resemblance),
            ("containment", containment),
        )
    }
    return unpack_row(pack_row(rows, **sketches), *sketches, **prints, **measures)
