"""Line-level deduplication using winnowing (Schleimer, Wilkerson and Aiken, 2003).

N-grams of consecutive lines are hashed, and the minimum hash in each window becomes a fingerprint.
Two copies of a long enough run of lines are guaranteed to select the same fingerprint at the same
offset. A line can be a whole paragraph, so every long line is also fingerprinted, which catches
runs with few lines but many bytes. Only positions whose fingerprint occurs more than once are
candidates: each match is extended left and right, and all but the first occurrence are removed.
"""

from dataclasses import dataclass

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
)
from cabflow.llm.hot_keys import join_skewed
from cabflow.sources.filesystem import materialize, materialize_and_clean_up

_WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Winnowing:
    """Hashes n-grams of ``gram`` lines and selects the minimum of every ``window`` hashes.

    A repeated run is a duplicate if it has at least ``run_bytes`` bytes or at least ``run`` lines.
    Anything smaller (less than a short sentence) could easily match by chance.
    """

    gram: int = 1
    window: int = 3
    run_bytes: int = 50

    @property
    def run(self) -> int:
        """Minimum run length, in lines, at which a duplicate is guaranteed to be detected."""
        return self.gram + self.window - 1

    def fingerprints(self, lines: Column) -> Column:
        """Return each selected ``fingerprint`` of a document with its 1-based position ``at``.

        ``around`` and ``sizes`` hold the hashes and byte lengths of all lines that a run containing
        that position can cover, padded with nulls beyond the document boundaries.
        """
        line_stats = F.struct(
            F.transform(lines, lambda line: F.xxhash64(line)).alias("hashes"),
            F.transform(lines, lambda line: F.octet_length(line)).alias("sizes"),
        )
        return let(
            line_stats, lambda stats: self._postings(stats["hashes"], stats["sizes"])
        )

    def _postings(self, hashes: Column, sizes: Column) -> Column:
        radius = self.run - 1

        def hash_ngram(start: Column) -> Column:
            return F.xxhash64(*elements_from(hashes, start, self.gram))

        def find_min_position(ngrams: Column, start: Column) -> Column:
            window = F.array(*elements_from(ngrams, start, self.window))
            return (start - 1 + F.array_position(window, F.array_min(window))).cast(
                "int"
            )

        def is_long_line(pos: Column) -> Column:
            """Check for a long line. Any run that qualifies by bytes alone contains one."""
            return F.element_at(sizes, pos).cast("long") * radius >= self.run_bytes

        def build_posting(ngrams: Column, pos: Column) -> Column:
            long_line_hash = F.when(is_long_line(pos), F.element_at(hashes, pos))
            return F.struct(
                long_line_hash.otherwise(F.element_at(ngrams, pos)).alias(
                    "fingerprint"
                ),
                pos.alias("at"),
                F.array(*elements_from(hashes, pos - radius, self.run + radius)).alias(
                    "around"
                ),
                F.array(*elements_from(sizes, pos - radius, self.run + radius)).alias(
                    "sizes"
                ),
            )

        def build_postings(ngrams: Column) -> Column:
            selected = F.transform(
                one_based_indexes(F.size(hashes) - radius),
                lambda start: find_min_position(ngrams, start),
            )
            long_lines = F.filter(one_based_indexes(F.size(hashes)), is_long_line)
            return F.transform(
                F.array_union(selected, long_lines),
                lambda pos: build_posting(ngrams, pos),
            )

        return let(
            F.transform(one_based_indexes(F.size(hashes) - self.gram + 1), hash_ngram),
            build_postings,
        )


def remove_repeated_lines(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Remove from ``text`` every sufficiently long run of lines that has an earlier occurrence.

    A run must have at least ``winnowing.run_bytes`` bytes or ``winnowing.run`` lines. An earlier
    occurrence starts in an earlier input document or higher up in the same one. Lines are trimmed
    before being compared and measured. Blank lines are preserved, and neither count towards a run
    nor break it. Adds ``n_lines`` and ``removed_lines`` (1-based line numbers).

    A null text stays null and has no lines. Rows with the same id and text are treated as one
    document and are not deduplicated against each other. Texts that share an id are ordered by
    hash, and null ids sort last. Output columns overwrite existing columns of the same name. Empty
    input produces empty output.
    """
    lines = F.split("row.text", "\n")
    return unpack_row(
        _mark_repeated_lines(docs, winnowing),
        text=_remaining_text(),
        n_lines=F.when(F.col("row.text") != "", F.size(lines))
        .otherwise(0)
        .cast("long"),
        removed_lines=F.when(F.isnull("places"), one_based_indexes(F.lit(0))).otherwise(
            let(lines, _removed_line_numbers)
        ),
    )


def dedup_lines(docs: DataFrame, winnowing: Winnowing = Winnowing()) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows that become blank."""
    has_lines_left = F.size("places") < F.size(_non_blank_lines(F.col("row.text")))
    retained = _mark_repeated_lines(docs, winnowing).filter(
        F.isnull("places") | has_lines_left
    )
    return unpack_row(
        retained.withColumn("row", F.col("row").withField("text", _remaining_text()))
    )


def _mark_repeated_lines(docs: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return each ``row`` with its duplicate line positions in ``places`` (null if none)."""
    duplicates = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_repeated_positions(docs, winnowing)
    )
    return join_documents(pack_row(docs, doc=document_key()), duplicates, "left")


def _removed_line_numbers(lines: Column) -> Column:
    """Map ``places``, which index the non-blank lines, to line numbers in the full text."""
    non_blank_numbers = F.filter(
        one_based_indexes(F.size(lines)),
        lambda pos: _trim_line(F.element_at(lines, pos)) != "",
    )
    return let(
        non_blank_numbers,
        lambda numbers: F.transform("places", lambda pos: F.element_at(numbers, pos)),
    )


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            one_based_indexes(F.size(lines)), _removed_line_numbers(lines)
        )
        return F.array_join(
            F.transform(remaining, lambda pos: F.element_at(lines, pos)), "\n"
        )

    text = F.col("row.text")
    return F.when(F.isnull("places"), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITE_SPACE))


def _non_blank_lines(text: Column) -> Column:
    return F.array_remove(F.transform(F.split(text, "\n"), _trim_line), "")


def _find_repeated_positions(docs: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return, per document with duplicates, their sorted ``places`` among its non-blank lines."""
    # Select the key first. Next to the fingerprints, it would rehash the whole text for each one.
    keyed = docs.select(document_key().alias("doc"), "text")
    fingerprints = F.inline(
        let(_non_blank_lines(text_or_empty()), winnowing.fingerprints)
    )
    positions = materialize(keyed.select("doc", fingerprints))
    shared = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matches = join_skewed(positions, materialize(shared), "fingerprint")

    # Compare each qualifying extension of a match with the first occurrence of the same lines.
    # Overlapping runs then cover the longest match, which avoids a pairwise join of positions.
    length, left = F.col("length"), F.col("left")
    run, sizes = (
        F.slice(name, winnowing.run - left, length) for name in ("around", "sizes")
    )
    # Null for a run that would extend past the document boundary.
    n_bytes = F.aggregate(sizes, F.lit(0), lambda total, size: total + size)
    candidate_runs = materialize(
        matches.withColumn("length", F.explode(one_based_indexes(F.lit(winnowing.run))))
        .withColumn("left", F.explode(F.sequence(F.lit(0), length - 1)))
        .filter(
            n_bytes >= F.when(length < winnowing.run, winnowing.run_bytes).otherwise(0)
        )
        .select(
            run.alias("run"),
            F.struct("doc", (F.col("at") - left).alias("start")).alias("origin"),
        )
    )
    first_occurrences = (
        candidate_runs.groupBy("run")
        .agg(F.min("origin").alias("first"), F.max("origin").alias("last"))
        .filter("first < last")
        .drop("last")
    )
    run_positions = F.sequence(
        "origin.start", F.col("origin.start") + F.size("run") - 1
    )
    return (
        join_skewed(candidate_runs, materialize(first_occurrences), "run")
        .filter("origin > first")
        .select("origin.doc", F.explode(run_positions).alias("place"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
    )
