"""Mix sources to target weights using systematic sampling.

Each source gets a target word count, and all its documents get the same expected number of copies.
The cumulative sum of these expected counts, shifted by one random offset, assigns each document an
interval. The document is emitted once per integer in that interval, so its copy count is always its
expected count rounded down or up. Documents are sorted by size, so a source deviates from its
target by at most the size of its longest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from tallyhouse.llm.corpus import hint_shuffle_hash, deduplicate_by_id, uniform_draw
from tallyhouse.llm.expressions import text_or_empty, word_count
from tallyhouse.operators.ordering import add_row_number
from tallyhouse.operators.splits import SEED
from tallyhouse.sources.scratch import materialize, stores_result

WEIGHT_CYCLE = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

# Decimal sums are exact, so expected counts do not depend on task completion order.
_COPY_COUNT_TYPE = "decimal(30,15)"


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    ranked_sources = add_row_number(
        deduplicate_by_id(docs).select("source").distinct(), "rank", ["source"]
    )
    cycle_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked_sources.select(
        "source", lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


@stores_result
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = MIX_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Compute how many copies of each document to sample. Deterministic for a given input and seed.

    A budget of ``share`` times the corpus word count is split across sources by ``weights``. Each
    target is capped at ``max_epochs`` times the source size; the excess is redistributed by weight.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and
    ``taken`` (size times copies). A null source is treated as a regular source. Sources without a
    positive weight are not sampled, and multiple weights for a source are summed. Null or empty
    texts have size 0 and are never sampled. Ties in size are broken randomly. Null and duplicate
    ids are handled as in :func:`deduplicate_by_id`, other columns are ignored, and empty input
    gives empty output.
    """
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct("source").alias("key")
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = materialize(deduplicate_by_id(docs).select("doc_id", join_key, size))
    source_weights = (
        weights.filter(col("weight") > 0)
        .groupBy(join_key)
        .agg(F.sum("weight").alias("weight"))
    )
    sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sources.join(source_weights, "key", "left").fillna(0, "weight")
    )

    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0
    )
    prefix_sums = _with_expected_prefix_sum(
        doc_sizes.join(
            _compute_source_targets(sources, share, max_epochs), "key"
        ).withColumns(
            {
                "expected": sampling_rate.cast(_COPY_COUNT_TYPE),
                "draw": uniform_draw(seed, "doc_id"),
            }
        )
    )
    start = col("before") + uniform_draw(seed, "key").cast(_COPY_COUNT_TYPE)
    copies = (floor(start + col("expected")) - floor(start)).cast("bigint")
    return prefix_sums.select(
        "doc_id", "key.source", "size", "source_size", "target", copies.alias("copies")
    ).withColumn("taken", col("size") * col("copies"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to its ``copies`` in the plan.

    ``copy_no`` numbers the copies of a document from 1, and replaces any column of that name.
    """
    return (
        deduplicate_by_id(docs)
        .select("doc_id", struct("*").alias("row"))
        .join(
            hint_shuffle_hash(
                plan.filter(col("copies") > 0).select("doc_id", "copies")
            ),
            "doc_id",
        )
        .withColumn("copy_no", explode(sequence(lit(1), "copies")))
        .select(col("row").withField("copy_no", col("copy_no")).alias("row"))
        .select("row.*")
    )


def _compute_source_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until no new source is capped."""
    size = col("source_size")
    weight = col("weight").cast("double")
    cap = size * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum(size) * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "key", size, least(cap, weight * words_per_weight).alias("target")
            )
        words_per_weight = next_words_per_weight


def _with_expected_prefix_sum(docs: DataFrame) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``expected`` within each source.

    A large source spans many range partitions. Each adds the totals of the source's preceding
    partitions to its local running sum, so no task processes more of a source than one partition,
    or one total per partition.
    """
    sort_cols = ["size", "draw", "doc_id"]
    partitioned = docs.repartitionByRange("key", *sort_cols).withColumn(
        "slice", spark_partition_id()
    )
    partitioned = materialize(partitioned)

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        preceding_sum = F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(preceding_sum, lit(0)).cast(_COPY_COUNT_TYPE)

    partition_totals = partitioned.groupBy("key", "slice").agg(
        F.sum("expected").alias("total")
    )
    offset = sum_preceding("total", Window.partitionBy("key").orderBy("slice"))
    partition_offsets = partition_totals.select("key", "slice", offset.alias("offset"))
    local_sum = sum_preceding(
        "expected", Window.partitionBy("key", "slice").orderBy(sort_cols)
    )
    return partitioned.join(partition_offsets, ["key", "slice"]).withColumn(
        "before", col("offset") + local_sum
    )
