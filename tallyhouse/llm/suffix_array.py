"""A generalized suffix array over symbol sequences, built by prefix doubling on DataFrames.

The *label* of a suffix at level j is the rank of its first 2^j symbols, computed by sorting pairs
of labels from the previous level (Manber and Myers, 1993). Each suffix stores its labels for all
levels in the ``names`` column. Comparing these arrays sorts the suffixes, and equal labels let a
suffix comparison skip whole blocks. Pairs are deduplicated before ranking, so frequent symbols and
duplicate sequences do not cause task skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    lead,
    lit,
    monotonically_increasing_id,
    shiftleft,
    when,
    zip_with,
)

from tallyhouse.llm.corpus import hint_shuffle_hash, aggregate_for_skew_join
from tallyhouse.operators.combine import union_all
from tallyhouse.operators.ordering import add_row_number
from tallyhouse.sources.scratch import materialize

# Each comparison step checks up to 2^4 blocks; the next step uses blocks 1/16 of the size.
_LEVELS_PER_JOIN = 4

# Marks the end of a sequence and sorts before all labels.
_END_SENTINEL = -1


class SuffixIndex:
    """An index of all suffixes of the sequences in ``symbols``.

    ``symbols`` has one row per position, with a non-negative ``symbol``, the sequence ``length``,
    and ``place``, a struct of ``doc_id``, ``position`` and the sequence's ``end`` position. In
    ``table``, the labels in ``names`` replace ``symbol`` and ``length``, and all other columns are
    preserved.
    """

    def __init__(self, symbols: DataFrame):
        self.table, n_levels = _label_prefixes(symbols)
        self._levels = range(0, n_levels, _LEVELS_PER_JOIN)
        self._blocks = materialize(
            union_all(
                _get_next_block_labels(self.table, level) for level in self._levels
            )
        )

    def array(self, condition: Column, *extra_cols: str) -> DataFrame:
        """Return the suffix array of the distinct suffixes that satisfy ``condition``.

        Each row has the suffix's ``index`` in sort order, its ``names``, its earliest ``place``,
        the ``extra_cols``, which must be identical for equal suffixes, and ``lcp``, the length of
        its longest common prefix with the preceding suffix.
        """
        grouped = self.table.filter(condition).groupBy("names", *extra_cols)
        entries = add_row_number(
            grouped.agg(F.min("place").alias("place")), "index", ["names"]
        )
        previous = entries.select(col("index") + 1, "place").toDF("index", "previous")
        pairs = entries.join(previous, "index", "left")
        return self.with_common_prefix(pairs, "place", "previous", "lcp").drop(
            "previous"
        )

    def with_common_prefix(
        self, pairs: DataFrame, left_col: str, right_col: str, lcp_col: str
    ) -> DataFrame:
        """Add the common prefix length of the suffixes at two locations, or 0 if either is null."""
        pairs = pairs.withColumn(lcp_col, lit(0))
        for level in reversed(self._levels):
            blocks = self._blocks.filter(col("level") == level).select(
                "place", "blocks"
            )
            for side, location in (("_one", col(left_col)), ("_other", col(right_col))):
                next_location = location.withField(
                    "position", location["position"] + col(lcp_col)
                )
                pairs = pairs.withColumn("_at", next_location)
                pairs = pairs.join(
                    hint_shuffle_hash(blocks.toDF("_at", side)), "_at", "left"
                )
            is_equal = zip_with(
                "_one", "_other", lambda left, right: left.eqNullSafe(right)
            )
            n_matched = (
                array_position(array_append(is_equal, False), False).cast("int") - 1
            )
            increment = shiftleft(coalesce(n_matched, lit(0)), level)
            pairs = pairs.withColumn(lcp_col, col(lcp_col) + increment).drop(
                "_at", "_one", "_other"
            )
        return pairs

    def longest_matches(
        self, matches: DataFrame, length_col: str, max_extension: int
    ) -> DataFrame:
        """Extend ``matches`` by up to ``max_extension`` symbols if a longer earlier match exists.

        The columns are ``place``, an earlier location ``original``, and ``length_col``, the number
        of symbols they share. Rows with the same original and length are compared on their next
        block, along with the original itself, and the block size halves on each iteration. Among
        rows with equal blocks, the earliest becomes the original of the others.
        """
        if not max_extension:
            return matches
        location = col("place")
        match_length = col(length_col)
        doc_ids = hint_shuffle_hash(matches.select("place.doc_id").distinct())
        suffixes = self.table.join(
            doc_ids, location["doc_id"] == col("doc_id"), "left_semi"
        )
        suffixes = materialize(suffixes.select("place", "names"))
        join_keys = ["original", length_col, "_block"]
        for level in reversed(range(max_extension.bit_length())):
            block_size = 1 << level
            blocks = suffixes.filter(_remaining_length() >= block_size).select(
                location, col("names")[level]
            )
            next_location = location.withField(
                "position", location["position"] + match_length
            )
            originals = matches.withColumn("place", col("original")).distinct()
            candidates = union_all([matches, originals]).withColumn(
                "_at", next_location
            )
            candidates = candidates.join(
                hint_shuffle_hash(blocks.toDF("_at", "_block")), "_at", "left"
            )
            candidates = materialize(
                candidates.drop("_at").fillna(_END_SENTINEL, "_block")
            )
            earliest = aggregate_for_skew_join(
                candidates, join_keys, F.min(location).alias("_earliest")
            )
            can_extend = (col("_block") != _END_SENTINEL) & (
                location != col("_earliest")
            )
            updates = {
                "original": when(can_extend, col("_earliest")).otherwise(
                    col("original")
                ),
                length_col: when(can_extend, match_length + block_size).otherwise(
                    match_length
                ),
            }
            duplicates = candidates.filter(location != col("original")).join(
                earliest, join_keys
            )
            matches = materialize(
                duplicates.withColumns(updates).select(matches.columns)
            )
        return matches


def _label_prefixes(symbols: DataFrame) -> tuple[DataFrame, int]:
    """Return the labeled suffixes and the number of levels.

    A sequence is excluded from further iterations once its labels cover its full length.
    """
    sequence_window = Window.partitionBy("place.doc_id", "place.end").orderBy(
        "place.position"
    )
    last_label = element_at("names", -1)

    def add_label_pairs(labeled: DataFrame, width: int) -> DataFrame:
        pair_cols = {
            "head": last_label,
            "tail": lead(last_label, width, _END_SENTINEL).over(sequence_window),
        }
        return materialize(labeled.withColumns(pair_cols))

    width, finished = 1, []
    table = add_label_pairs(
        symbols.withColumn("names", F.array("symbol")).drop("symbol"), width
    )
    max_length = table.agg(F.max("length")).first()[0] or 0
    while width < max_length:
        finished.append(table.filter(col("length") <= width))
        unfinished = table.filter(col("length") > width)
        # Ranks only need to preserve the sort order, so gaps between partitions are fine.
        sorted_pairs = (
            unfinished.select("head", "tail").distinct().orderBy("head", "tail")
        )
        ranks = materialize(
            sorted_pairs.withColumn("rank", monotonically_increasing_id())
        )
        ranked = unfinished.join(ranks, ["head", "tail"])
        labeled = ranked.withColumn("names", array_append("names", col("rank"))).drop(
            "rank"
        )
        width *= 2
        table = add_label_pairs(labeled, width)

    # Drop labels after the first that covers the suffix, so equal suffixes match across sequences.
    trimmed_labels = F.filter(
        "names", lambda _, level: F.pow(lit(2), level - 1) < _remaining_length()
    )
    labeled = union_all([*finished, table]).withColumn("names", trimmed_labels)
    return labeled.drop("head", "tail", "length"), width.bit_length()


def _get_next_block_labels(suffixes: DataFrame, level: int) -> DataFrame:
    """Return the labels of the next complete blocks of 2^level symbols at each location."""
    block_size = 1 << level
    position = col("place.position")
    lookahead_window = (
        Window.partitionBy("place.doc_id", "place.end", position % block_size)
        .orderBy(position)
        .rowsBetween(Window.currentRow, (1 << _LEVELS_PER_JOIN) - 1)
    )
    blocks = collect_list(col("names")[level]).over(lookahead_window)
    return suffixes.filter(_remaining_length() >= block_size).select(
        lit(level).alias("level"), "place", blocks.alias("blocks")
    )


def _remaining_length() -> Column:
    return col("place.end") - col("place.position")
