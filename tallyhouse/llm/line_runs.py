"""Deduplicate repeated runs of lines using a suffix array.

Each line that occurs more than once gets an id, and consecutive repeated lines in a document form a
sequence. In the suffix array of these sequences, suffixes that start with the same qualifying run
form an interval of the longest-common-prefix (LCP) array. The first occurrence is kept. For every
other suffix, the longest prefix it shares with an earlier suffix is a duplicate and is removed.

By default, a single non-blank line of any length counts as a run. Blank lines are only formatting,
so they are removed only as part of a run that contains a word. Uses only built-in Spark SQL.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    isnotnull,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from tallyhouse.llm.corpus import (
    hint_shuffle_hash,
    deduplicate_by_id,
    aggregate_for_skew_join,
)
from tallyhouse.llm.expressions import WORD_PATTERN, bind_once
from tallyhouse.llm.suffix_array import SuffixIndex
from tallyhouse.operators.ordering import add_running_total
from tallyhouse.sources.scratch import materialize, stores_result

MIN_LINES = 1
MIN_CHARS = 1


@stores_result
def repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Find maximal runs of lines that duplicate an earlier run, within or across documents.

    Lines are split on line feeds and compared exactly. A run needs at least one non-blank line,
    ``min_lines`` lines and ``min_chars`` characters, counting one per line ending. Occurrences are
    ordered by ``doc_id``, then line index, so among identical texts the smallest id is kept.

    Returns ``doc_id``, ``start`` and ``end`` as line indexes (``end`` exclusive), and the
    ``source_id`` and ``source_start`` of the original. Runs may overlap but are never nested.
    Null texts have no lines, and long texts are not truncated. Null and duplicate ids are handled
    as in :func:`deduplicate_by_id`, other columns are ignored, and empty input gives empty output.
    """
    if min(min_lines, min_chars) < 1:
        raise ValueError("A run needs at least one line and one character")
    suffixes = SuffixIndex(
        _build_line_sequences(
            _find_repeated_lines(deduplicate_by_id(docs)), min_lines, min_chars
        )
    )
    is_long_enough = isnotnull("shortest_run")
    first_occurrences = _find_first_occurrences(
        suffixes, materialize(suffixes.array(is_long_enough, "shortest_run"))
    )
    # A suffix identical to an earlier one is a duplicate over its full length.
    suffix_length = col("place.end") - col("place.position")
    should_extend = (col("place") != col("first")) & (col("lines") < suffix_length)
    extended_match_cols = {
        "original": when(should_extend, col("first")).otherwise(col("original")),
        "lines": when(should_extend, suffix_length).otherwise(col("lines")),
    }
    duplicate_runs = (
        suffixes.table.filter(is_long_enough)
        .join(hint_shuffle_hash(first_occurrences), "names")
        .withColumns(extended_match_cols)
        .filter(col("place") != col("original"))
        .select(
            "place.doc_id",
            col("place.position").alias("start"),
            (col("place.position") + col("lines")).alias("end"),
            col("original.doc_id").alias("source_id"),
            col("original.position").alias("source_start"),
        )
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_maximal = col("end") > coalesce(F.max("end").over(preceding_window), lit(0))
    return (
        duplicate_runs.withColumn("maximal", is_maximal)
        .filter("maximal")
        .drop("maximal")
    )


def remove_line_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Remove the lines found by :func:`repeated_runs` from ``text``, returning one row per id.

    A text becomes empty if all its lines are removed. Other texts and columns are unchanged.
    """
    sorted_ranges = sort_array(collect_list(struct("start", "end"))).alias("runs")
    text, doc_runs = col("row.text"), col("runs")
    cleaned_text = bind_once(
        split(text, "\n"),
        lambda lines: array_join(_filter_lines_outside_runs(lines, doc_runs), "\n"),
    )
    cleaned_row = col("row").withField(
        "text", when(doc_runs.isNull(), text).otherwise(cleaned_text)
    )
    return (
        deduplicate_by_id(docs)
        .select("doc_id", struct("*").alias("row"))
        .join(
            hint_shuffle_hash(runs.groupBy("doc_id").agg(sorted_ranges)),
            "doc_id",
            "left",
        )
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, with a ``symbol`` id per distinct line text."""
    lines = materialize(
        docs.select(
            "doc_id", posexplode(split("text", "\n")).alias("position", "line")
        ).select(
            "doc_id",
            "position",
            unhex(md5("line")).alias("digest"),
            (length("line") + 1).alias("chars"),
            col("line").rlike(WORD_PATTERN).alias("has_word"),
        )
    )
    repeated_digests = lines.groupBy("digest").count().filter(col("count") > 1)
    symbol_ids = materialize(
        repeated_digests.select("digest", monotonically_increasing_id().alias("symbol"))
    )
    return lines.join(hint_shuffle_hash(symbol_ids), "digest").drop("digest")


def _build_line_sequences(
    lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Group consecutive repeated lines into input sequences for :class:`SuffixIndex`.

    ``shortest_run`` is the line count of the shortest qualifying run that starts at each position,
    or null if too few lines remain.
    """
    position = col("position")
    chars = col("chars")
    doc_window = Window.partitionBy("doc_id").orderBy(position)
    # Sort descending: Spark updates a growing frame incrementally but recomputes a shrinking one.
    reverse_doc_window = Window.partitionBy("doc_id").orderBy(position.desc())
    annotated_lines = lines.withColumns(
        {
            "stretch": position - row_number().over(doc_window),
            "offset": F.sum(chars).over(doc_window) - chars,
            "next_word": F.min(when(col("has_word"), position)).over(
                reverse_doc_window
            ),
        }
    )
    sequence_window = Window.partitionBy("doc_id", "stretch")
    min_chars_window = sequence_window.orderBy("offset").rangeBetween(
        Window.currentRow, min_chars - 1
    )
    end = F.max(position).over(sequence_window) + 1
    lines_to_next_word = col("next_word") - position + 1
    required_lines = greatest(
        count("*").over(min_chars_window), lit(min_lines), lines_to_next_word
    )
    has_enough_text = lines_to_next_word.isNotNull() & (
        F.sum(chars).over(min_chars_window) >= min_chars
    )
    is_valid_start = has_enough_text & (position + required_lines <= end)
    return annotated_lines.select(
        struct("doc_id", position, end.alias("end")).alias("place"),
        "symbol",
        count("*").over(sequence_window).alias("length"),
        when(is_valid_start, required_lines).alias("shortest_run"),
    )


def _find_first_occurrences(
    suffixes: SuffixIndex, suffix_array: DataFrame
) -> DataFrame:
    """Return each distinct suffix's ``first`` occurrence and its longest earlier match.

    The match is ``lines`` lines long and starts at ``original``. If there is no earlier match,
    ``original`` equals ``first``.
    """
    starts_interval = (col("lcp") < col("shortest_run")).cast("int").alias("opens")
    passthrough_cols = "index", "names", "place", "lcp"
    running_totals = add_running_total(
        suffix_array.select(*passthrough_cols, starts_interval), "opens", ["index"]
    )
    interval_id = (col("before") + col("opens")).alias("interval")
    entries = materialize(running_totals.select(*passthrough_cols, interval_id))
    earliest_per_interval = aggregate_for_skew_join(
        entries, ["interval"], F.min("place").alias("original")
    )
    pairs = entries.join(earliest_per_interval, "interval")
    common_prefixes = materialize(
        suffixes.with_common_prefix(pairs, "place", "original", "lines")
    )

    # Adjacent suffixes that share a longer prefix with each other than with the earliest suffix
    # belong to a nested LCP interval.
    extra_lines = col("lcp") - col("lines")
    index = col("index")
    nested_entries = common_prefixes.filter(extra_lines > 0)
    nested_indexes = hint_shuffle_hash(
        nested_entries.select(explode(array(index - 1, index)).alias("index"))
    )
    unresolved = common_prefixes.join(nested_indexes, "index", "left_semi")
    matches = materialize(unresolved.select("place", "original", "lines"))
    longest_matches = suffixes.longest_matches(
        matches, "lines", nested_entries.agg(F.max(extra_lines)).first()[0] or 0
    )
    match = struct("original", "lines")
    return (
        common_prefixes.join(
            hint_shuffle_hash(longest_matches.select("place", match.alias("longest"))),
            "place",
            "left",
        )
        .select(
            "names",
            col("place").alias("first"),
            coalesce("longest", match).alias("match"),
        )
        .select("names", "first", "match.*")
    )


def _filter_lines_outside_runs(lines: Column, runs: Column) -> Column:
    """Return the lines not covered by any run. Both run starts and run ends must be ascending."""
    gap_starts = array_prepend(runs["end"], 0)
    gap_ends = array_append(runs["start"], size(lines))

    def slice_lines(start: Column, stop: Column) -> Column:
        indexes = when(start < stop, sequence(start, stop - 1)).otherwise(array())
        return transform(indexes, lambda i: lines[i])

    return flatten(zip_with(gap_starts, gap_ends, slice_lines))
