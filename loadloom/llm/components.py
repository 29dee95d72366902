"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from loadloom.llm.documents import salted_join
from loadloom.llm.storage import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in an edge list (`a`, `b`) to the `root` node that identifies its component.

    Each iteration assigns new random priorities and merges each node into its lowest-priority
    neighbour. This shrinks every component by a constant factor, so even a chain converges in
    O(log n) iterations. Neighbourhoods are aggregated map-side and never collected, and all joins
    are salted, so neither a high-degree node nor a large component ends up in a single task.
    """
    edges = _materialize_edges(edge_list)
    contractions: list[DataFrame] = []
    while not edges.isEmpty():
        contractions.append(materialize(_choose_roots(edges, len(contractions))))
        partly_contracted = materialize(
            _replace_with_roots(edges, "a", contractions[-1]).distinct()
        )
        edges = _materialize_edges(
            _replace_with_roots(partly_contracted, "b", contractions[-1])
        )

    roots = contractions.pop() if contractions else edges.toDF("node", "root")
    for contraction in reversed(contractions):
        roots = materialize(_replace_with_roots(contraction, "root", roots))
    return roots


def _materialize_edges(edge_list: DataFrame) -> DataFrame:
    edges = edge_list.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(edges.filter(col("a") != col("b")).distinct())


def _choose_roots(edges: DataFrame, iteration: int) -> DataFrame:
    priority_a, priority_b = (xxhash64(lit(iteration), endpoint) for endpoint in "ab")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(priority_a < priority_b, col("a")).otherwise(col("b")).alias("root"),
        least(priority_a, priority_b).alias("priority"),
    )
    return candidates.groupBy("node").agg(min_by("root", "priority").alias("root"))


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmatched nodes unchanged."""
    lookup = roots.select("node", "root").toDF(column, "new_name")
    joined = salted_join(df, lookup, column, *df.columns, how="left")
    return joined.withColumn(column, coalesce("new_name", column)).select(df.columns)
