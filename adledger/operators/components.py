"""Distributed connected components for graphs of any size.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). It converges in few iterations even for long chains, never increases
the edge count, and never collects a node's neighbours in one task. Edges of high-degree nodes are
salted by their other endpoint, so even a giant component is distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.operators.keyed import salted_lookup_join, collect_salt_mask
from adledger.sources.files import Location
from adledger.sources.scratch import stash_measured


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    salt_masks = edges.groupBy("parent").agg(collect_salt_mask("child"))
    min_parents = edges.groupBy(F.col("child").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return salted_lookup_join(
        edges, salt_masks.join(min_parents, "parent"), ["parent"], "child"
    ).select(
        "child",
        F.coalesce("least", "parent").alias("parent"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that parent."""
    is_extra_parent = F.col("parent") != F.col("least")
    min_parents = edges.groupBy("child").agg(
        F.min("parent").alias("least"), collect_salt_mask("parent")
    )
    return (
        salted_lookup_join(edges, min_parents, ["child"], "parent")
        .groupBy(
            F.when(is_extra_parent, F.col("parent"))
            .otherwise(F.col("child"))
            .alias("child"),
            F.col("least").alias("parent"),
        )
        .agg(F.bool_or(F.col("moved") | is_extra_parent).alias("moved"))
    )


def find_connected_components(edges: DataFrame, checkpoint_dir: Location) -> DataFrame:
    """Map each `child` to the minimum node of its component, given edges with `parent` < `child`.

    Each iteration is written under `checkpoint_dir` to truncate the lineage and survive executor
    loss. Only the last checkpoint is retained.
    """
    current_path = checkpoint_dir.fresh("edges")
    edges, metrics = stash_measured(edges, current_path, moved=F.count("*"))
    while metrics["moved"]:
        previous_path = current_path
        current_path = checkpoint_dir.fresh("edges")
        edges, metrics = stash_measured(
            _small_star(_large_star(edges)), current_path, moved=F.count_if("moved")
        )
        previous_path.remove()
    return edges.select("child", "parent")
