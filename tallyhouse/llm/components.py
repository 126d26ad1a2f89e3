"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases the
edge count, and high-degree nodes are only aggregated or joined, so Spark can split skewed keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from tallyhouse.llm.corpus import aggregate_for_skew_join
from tallyhouse.sources.scratch import materialize, stores_result


@stores_result
def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``component``, the smallest reachable node.

    The smallest node of each component is omitted from the output.
    """
    endpoint_cols = links.columns
    oriented_edges = links.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("other")
    )
    links = materialize(_deduplicate_edges(oriented_edges))
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links.withColumnRenamed("other", "component")


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node in its neighbourhood."""
    return (
        _with_min_neighbour(_symmetrize_edges(links))
        .filter(col("other") > col("node"))
        .select(col("other").alias("node"), least("node", "least").alias("other"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    relinked = (
        _with_min_neighbour(links).select(source_node, "least").toDF("node", "other")
    )
    return _deduplicate_edges(relinked)


def _is_star_forest(links: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    is_unconverged = (F.min("other") < col("node")) & (count("*") > 1)
    nodes = (
        _symmetrize_edges(links).groupBy("node").agg(is_unconverged.alias("tangled"))
    )
    return nodes.filter("tangled").isEmpty()


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    return links.join(
        aggregate_for_skew_join(links, ["node"], F.min("other").alias("least")), "node"
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return links.select(inline(array(struct("node", "other"), reversed_edge)))


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return links.filter(col("node") != col("other")).distinct()
