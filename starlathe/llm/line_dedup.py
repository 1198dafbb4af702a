"""Corpus-wide exact and near-duplicate line removal, using only DataFrame functions.

Two lines are within ``k`` edits if and only if deleting at most one character from each at ``k`` common gaps makes
them equal. Each line therefore emits its deletion variants as hashed join keys. Lines that share a key are joined,
their edit distance is verified, and the earliest is kept. Keys encode the gap positions, so all lines that share a key
are near duplicates of each other, and each only needs comparing with the earliest, regardless of group size. See Bocek,
Hunt and Stiller, "Fast similarity search in large dictionaries" (2007).

A line has one variant per character, and almost none of them match. Variants are therefore generated coarse to fine:
first with half of the line deleted, then with progressively smaller blocks, down to one character. If no other line
matches with a block deleted, none matches with just one of its characters deleted, so the block can safely be pruned.

The same algorithm applies to words, which finds near duplicates by word-level edit distance.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.folders import materialize
from starlathe.llm.frames import (
    Materializer,
    column,
    restore_columns,
    row_key,
    stash_columns,
    workspace,
)
from starlathe.operators.rows import union_by_name, with_materialized_column

# Sub-blocks per matching block: few in the early rounds, while there are many candidate lines, then more.
_FIRST_FAN_OUTS = (4, 16)
_LATER_FAN_OUT = 64
_BISECTION_STEPS = [2**power for power in range(30, 5, -1)]


@dataclass(frozen=True)
class _CharUnit:
    """Character-level operations. Lines of at least ``min_size`` are near duplicates if within ``max_edits`` edits."""

    max_edits: int
    min_size: int
    half_step = 4

    def normalize(self, line: Column) -> Column:
        return line

    def size(self, text: Column) -> Column:
        return F.length(text)

    def left(self, text: Column, count: Column) -> Column:
        return F.left(text, count)

    def right(self, text: Column, count: Column) -> Column:
        return F.right(text, count)

    def middle(self, text: Column, offset: Column, count: Column) -> Column:
        return F.substr(text, offset + 1, count)

    def join(self, *texts: Column) -> Column:
        return F.concat(*texts)

    def are_near(self, text_a: Column, text_b: Column) -> Column:
        return F.levenshtein(text_a, text_b, self.max_edits) >= 0


@dataclass(frozen=True)
class _WordUnit:
    """Word-level equivalent of :class:`_CharUnit`. Words are stored as one string, separated by single spaces."""

    max_edits: int
    min_size: int
    half_step = 2

    def normalize(self, line: Column) -> Column:
        return F.trim(F.regexp_replace(line, r"\s(?:\s+|(?<! ))", " "))

    def size(self, text: Column) -> Column:
        spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        return spaces + (text != "").cast("int")

    def left(self, text: Column, count: Column) -> Column:
        return F.call_function(
            "substring_index", text, F.lit(" "), F.greatest(count, F.lit(0))
        )

    def right(self, text: Column, count: Column) -> Column:
        return F.call_function(
            "substring_index", text, F.lit(" "), -F.greatest(count, F.lit(0))
        )

    def middle(self, text: Column, offset: Column, count: Column) -> Column:
        return self.right(self.left(text, offset + count), count)

    def join(self, *texts: Column) -> Column:
        return F.trim(F.concat_ws(" ", *texts))

    def are_near(self, text_a: Column, text_b: Column) -> Column:
        """Check word edit distance. Spark compares characters, so each distinct word maps to one from U+10000 up."""
        words_a, words_b = (
            F.array_remove(F.split(text, " "), "") for text in (text_a, text_b)
        )

        def edit_distance(vocabulary: Column) -> Column:
            def to_char(word: Column) -> Column:
                return F.decode(
                    F.unhex(
                        F.lpad(
                            F.hex(F.array_position(vocabulary, word) + 0xFFFF), 8, "0"
                        )
                    ),
                    "UTF-32",
                )

            encoded = (
                F.array_join(F.transform(words, to_char), "")
                for words in (words_a, words_b)
            )
            return F.levenshtein(*encoded, self.max_edits)

        return (
            F.transform(F.array(F.array_union(words_a, words_b)), edit_distance)[0] >= 0
        )


_EditUnit = _CharUnit | _WordUnit


def dedup_lines(
    docs: DataFrame,
    *,
    max_edits: int = 1,
    min_fuzzy_chars: int = 10,
    max_word_edits: int = 0,
    min_fuzzy_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and add per-document counts of removed lines.

    Two lines are near duplicates if they are within ``max_edits`` character substitutions, insertions or deletions and
    both have at least ``min_fuzzy_chars`` characters, or within ``max_word_edits`` word edits and both have at least
    ``min_fuzzy_words`` words. A short line like "Step 1" therefore only matches exactly. Words are split on runs of
    ASCII whitespace, and an edit limit of 0 disables that comparison.

    Lines are split on LF and ordered by document id, then by position. An earlier line counts as a match even if it is
    itself removed. The count columns are ``n_exact_lines`` and ``n_near_lines``. Each edit beyond the first multiplies
    the cost by the line length, so higher limits are only suitable for short lines.

    All rows are preserved, though their text may become empty. Blank lines and null texts are unchanged. Rows with the
    same id and text are treated as one document and get the same result.
    """
    if (lowest_limit := min(max_edits, max_word_edits)) < 0:
        raise ValueError(f"The edit bound cannot be negative: {lowest_limit}")
    all_units = (
        _CharUnit(max_edits, min_fuzzy_chars),
        _WordUnit(max_word_edits, min_fuzzy_words),
    )
    units = [unit for unit in all_units if unit.max_edits]
    stashed = stash_columns(
        docs, doc=row_key(id_col, text_col), text=column(text_col).cast("string")
    )
    texts = stashed.select("doc", "text")

    with workspace(docs.sparkSession, "lines") as checkpoint:
        lines = checkpoint(_hash_lines(texts, units))
        first_occurrences = checkpoint(_get_first_occurrences(lines))
        duplicates = [
            _find_exact_duplicates(lines, first_occurrences).withColumn(
                "exact", F.lit(True)
            )
        ]
        if units:
            candidates = checkpoint(
                _fetch_lines(
                    texts,
                    _find_candidates(
                        first_occurrences, max(max_edits, max_word_edits), checkpoint
                    ),
                )
            )
            duplicates += [
                _find_near_duplicates(candidates, unit, checkpoint).withColumn(
                    "exact", F.lit(False)
                )
                for unit in units
            ]
        removals = materialize(
            union_by_name(duplicates)
            .groupBy(F.col("place.doc").alias("doc"))
            .agg(
                F.collect_set("place.number").alias("numbers"),
                F.size(F.collect_set(F.when(F.col("exact"), F.col("place.number"))))
                .cast("bigint")
                .alias("n_exact"),
            )
        )

    def drop_duplicate_lines(doc_lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), F.col("numbers")
        )
        return F.array_join(
            F.transform(keep_indices, lambda index: doc_lines[index]), "\n"
        )

    output_cols = {
        text_col: F.when(F.col("numbers").isNull(), F.col("text")).otherwise(
            _apply_to_lines(drop_duplicate_lines)
        ),
        "n_exact_lines": F.coalesce("n_exact", F.lit(0)),
        "n_near_lines": F.coalesce(F.size("numbers") - F.col("n_exact"), F.lit(0)),
    }
    return restore_columns(
        stashed.join(removals, "doc", "left"), docs.columns, output_cols
    )


def _apply_to_lines(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the lines of ``text``, bound to a lambda variable to avoid splitting again on each use."""
    return F.transform(F.array(F.split("text", "\n")), func)[0]


def _hash_lines(texts: DataFrame, units: Sequence[_EditUnit]) -> DataFrame:
    """Return each non-blank line's position (``place``), 128-bit hash, and hash keys for its two halves."""
    line = F.col("line")
    normalized = F.col("normal")
    size = F.col("size")
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    ).where(line.rlike(r"\S"))
    lines = lines.withColumn("halves", F.array().cast("array<bigint>"))
    for unit in units:
        with_size = lines.withColumn("normal", unit.normalize(line)).withColumn(
            "size", unit.size(normalized)
        )
        lines = with_size.withColumn(
            "halves", F.concat("halves", _half_keys(normalized, size, unit))
        )
    return lines.select(
        F.struct("doc", "number").alias("place"),
        F.xxhash64(line).alias("low"),
        F.xxhash64(F.octet_length(line), line).alias("high"),
        "halves",
    )


def _half_keys(line: Column, size: Column, unit: _EditUnit) -> Column:
    period = 2 * unit.half_step

    def hash_halves(longer_size: Column) -> Column:
        # Round down so a line usually has the same keys whether it is the longer or the shorter of a pair.
        half_size = (longer_size / period).cast("int") * unit.half_step
        # Hash the period to distinguish units; otherwise a line whose halves end at a space would match itself.
        affix_fns = enumerate((unit.left, unit.right))
        return F.array(
            *(
                F.xxhash64(F.lit(period), F.lit(side), get_affix(line, half_size))
                for side, get_affix in affix_fns
            )
        )

    keys = F.when(
        (size + 1) % period == 0, F.concat(hash_halves(size), hash_halves(size + 1))
    ).otherwise(hash_halves(size))
    return F.when(size >= unit.min_size, keys).otherwise(F.array())


def _get_first_occurrences(lines: DataFrame) -> DataFrame:
    return lines.groupBy("low", "high").agg(
        F.min("place").alias("first"),
        F.count("*").alias("occurrences"),
        F.first("halves").alias("halves"),
    )


def _find_exact_duplicates(lines: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    duplicated = first_occurrences.where(F.col("occurrences") > 1).select(
        "low", "high", "first"
    )
    return (
        lines.join(duplicated, ["low", "high"])
        .where(F.col("place") != F.col("first"))
        .select("place")
    )


def _find_candidates(
    first_occurrences: DataFrame, max_edits: int, checkpoint: Materializer
) -> DataFrame:
    """Find distinct lines that may have a near duplicate. One edit leaves a half intact, so hashes can prefilter."""
    if max_edits > 1:
        return first_occurrences.where(F.size("halves") > 0).select("first.*")
    half_keys = first_occurrences.select("first", F.explode("halves").alias("key"))
    shared_keys = checkpoint(
        half_keys.groupBy("key").count().where(F.col("count") > 1).select("key")
    )
    return half_keys.join(shared_keys, "key", "left_semi").select("first.*")


def _fetch_lines(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Look up the lines at ``positions`` and assign each a compact ``line_id`` that is stable once materialized."""
    line_numbers = positions.groupBy("doc").agg(
        F.collect_set("number").alias("numbers")
    )

    def select_lines(doc_lines: Column) -> Column:
        return F.transform(
            "numbers",
            lambda index: F.struct(
                index.alias("number"), doc_lines[index].alias("line")
            ),
        )

    lines = texts.join(line_numbers, "doc").select(
        "doc", F.inline(_apply_to_lines(select_lines))
    )
    position = F.struct("doc", "number").alias("place")
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"), position, "line"
    )


def _find_near_duplicates(
    lines: DataFrame, unit: _EditUnit, checkpoint: Materializer
) -> DataFrame:
    """Return the positions of lines that share a variant with an earlier line and pass the edit distance check."""
    line = F.col("line")
    lines = checkpoint(
        lines.withColumn("line", unit.normalize(line)).where(
            unit.size(line) >= unit.min_size
        )
    )
    variants = _find_shared_variants(lines, unit, checkpoint).join(
        lines.select("line_id", "place"), "line_id"
    )
    earliest = checkpoint(
        variants.groupBy("key").agg(
            F.min(F.struct("place", "line_id")).alias("earliest")
        )
    )
    candidate_pairs = (
        variants.join(earliest, "key")
        .where(F.col("earliest.place") < F.col("place"))
        .select("line_id", F.col("earliest.line_id").alias("earlier_id"))
        .distinct()
    )
    earlier_lines = lines.select(
        F.col("line_id").alias("earlier_id"), F.col("line").alias("earlier_line")
    )
    line_pairs = candidate_pairs.join(lines, "line_id").join(
        earlier_lines, "earlier_id"
    )
    trimmed_pairs = _trim_common_affixes(line_pairs, "line", "earlier_line", unit)
    return (
        trimmed_pairs.where(unit.are_near(line, F.col("earlier_line")))
        .select("place")
        .distinct()
    )


def _trim_common_affixes(
    pairs: DataFrame, col_a: str, col_b: str, unit: _EditUnit
) -> DataFrame:
    """Trim most of the common prefix and suffix of two text columns, which preserves their edit distance.

    Spark's edit distance takes quadratic time even with a threshold. Affix lengths are found by binary search.
    """
    texts = {name: F.col(name) for name in (col_a, col_b)}
    for get_affix, get_rest in ((unit.left, unit.right), (unit.right, unit.left)):
        pairs = with_materialized_column(
            pairs, "common", _common_affix_length(texts[col_a], texts[col_b], get_affix)
        )
        pairs = pairs.withColumns(
            {
                name: get_rest(text, unit.size(text) - F.col("common"))
                for name, text in texts.items()
            }
        )
    return pairs


def _common_affix_length(
    text_a: Column, text_b: Column, get_affix: Callable[[Column, Column], Column]
) -> Column:
    def extend_match(acc: Column, step: Column) -> Column:
        return F.when(
            get_affix(text_a, acc + step) == get_affix(text_b, acc + step), acc + step
        ).otherwise(acc)

    return F.aggregate(F.lit(_BISECTION_STEPS), F.lit(0), extend_match)


def _find_shared_variants(
    lines: DataFrame, unit: _EditUnit, checkpoint: Materializer
) -> DataFrame:
    """Return the ``line_id`` and ``key`` of every deletion variant shared by at least two lines.

    Each row represents all variants whose last gap is in ``block``; its key hashes everything outside the block.
    ``span`` is the block's length in the longer line of a pair, and ``short`` is 1 if this line's gap is empty.
    """
    gap_variants = lines.select("line_id", "line")
    for _ in range(unit.max_edits - 1):
        gap_variants = _expand_gap_variants(gap_variants, unit)
    blocks = gap_variants.select(
        "line_id", F.col("line").alias("block"), F.explode(F.lit([0, 1])).alias("short")
    )
    blocks = blocks.withColumn(
        "span", unit.size(F.col("block")) + F.col("short")
    ).withColumn("key", F.xxhash64("span"))

    shared_variants = []
    for fan_out in chain(_FIRST_FAN_OUTS, repeat(_LATER_FAN_OUT)):
        sub_blocks = _split_blocks(blocks, fan_out, unit)
        has_match = (F.min("line_id") < F.max("line_id")) & (F.min("short") == 0)
        shared_keys = checkpoint(
            sub_blocks.groupBy("key")
            .agg(has_match.alias("matches"))
            .where("matches")
            .select("key")
        )
        matched_blocks = checkpoint(sub_blocks.join(shared_keys, "key", "left_semi"))
        shared_variants.append(
            matched_blocks.where(F.col("span") == 1).select("line_id", "key")
        )
        blocks = matched_blocks.where(F.col("span") > 1)
        if blocks.isEmpty():
            return union_by_name(shared_variants)


def _expand_gap_variants(lines: DataFrame, unit: _EditUnit) -> DataFrame:
    """Generate all variants with a gap replacing zero or one unit. LF marks the gap, since no line contains one."""
    line, pos = F.col("line"), F.col("at")
    gaps = lines.withColumn("at", F.explode(F.sequence(F.lit(0), unit.size(line))))
    gaps = gaps.withColumn("deleted", F.explode(F.lit([0, 1])))
    variant = unit.join(
        unit.left(line, pos),
        F.lit("\n"),
        unit.right(line, unit.size(line) - pos - F.col("deleted")),
    )
    return gaps.select("line_id", variant.alias("line")).distinct()


def _split_blocks(blocks: DataFrame, fan_out: int, unit: _EditUnit) -> DataFrame:
    block = F.col("block")
    span = F.col("span")
    part = F.col("part").cast("bigint")
    num_parts = F.least(F.col("span"), F.lit(fan_out))
    start, end = (
        F.floor(boundary * span / num_parts).cast("int")
        for boundary in (part, part + 1)
    )
    return blocks.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_parts - 1))
    ).select(
        "line_id",
        "short",
        F.xxhash64(
            "key", start, unit.left(block, start), unit.right(block, span - end)
        ).alias("key"),
        unit.middle(block, start, end - start - F.col("short")).alias("block"),
        (end - start).alias("span"),
    )
