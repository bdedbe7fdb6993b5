"""Shared helpers for similarity joins: exact-duplicate grouping, tile pairing and link counting.

A group of n near duplicates has O(n^2) links, so links are never materialized. Each task counts
them per row and emits only a spanning forest, so its output is never larger than its input.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.llm.frames import ColumnBatch, ceil_div, hash_bucket
from adledger.operators.components import find_connected_components
from adledger.operators.keyed import (
    ROWS_PER_BUCKET,
    lookup_join,
    salted_lookup_join,
    collect_salt_mask,
)
from adledger.sources.files import Location

LINK_COUNTS_SCHEMA = "node long, copies long, links long, root long"


class LinkAccumulator:
    """Tracks link counts and connected components (union-find) for the nodes of one task."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self._root = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the nodes at these indices. Each link may be added only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._root[left] != self._root[right]).any():
            left = self._root[left[roots_differ]]
            right = self._root[right[roots_differ]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents

    def rows(self) -> ColumnBatch:
        """Return one `LINK_COUNTS_SCHEMA` row per linked node.

        `links` counts every copy of its neighbors, and `root` is the minimum node in its component.
        """
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self._root, self._nodes)
        has_links = self._links > 0
        return {
            "node": self._nodes[has_links],
            "copies": self._copies[has_links],
            "links": self._links[has_links],
            "root": min_nodes[self._root[has_links]],
        }


def group_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Return each `id` with its `fingerprint` and that group's minimum id (`node`) and size (`copies`).

    An id with multiple rows (`n_rows`) is counted once, using its smallest fingerprint.
    """
    id_fingerprints = rows.groupBy("id").agg(
        F.min("fingerprint").alias("fingerprint"), F.count("*").alias("n_rows")
    )
    duplicate_groups = (
        id_fingerprints.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("node"),
            F.count("*").alias("copies"),
            collect_salt_mask("id"),
        )
        .filter(F.col("copies") > 1)
    )
    return salted_lookup_join(
        id_fingerprints, duplicate_groups, ["fingerprint"], "id"
    ).withColumns(
        {"node": F.coalesce("node", "id"), "copies": F.coalesce("copies", F.lit(1))}
    )


def select_representatives(rows: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Return one row per group from `group_exact_duplicates`, excluding null fingerprints."""
    representative_ids = duplicate_groups.filter(F.col("id") == F.col("node")).select(
        "id", "fingerprint", "copies"
    )
    representatives = rows.join(
        representative_ids, ["id", "fingerprint"]
    ).dropDuplicates(["id", "fingerprint"])
    return representatives.withColumnRenamed("id", "node")


def meetings(rows: DataFrame, first_tile: Column, last_tile: Column) -> DataFrame:
    """Replicate each row to pair its `tile` with every tile from `first_tile` to `last_tile`.

    A tile pair is keyed by `low_tile` and `high_tile`, which are equal for a self-comparison.
    """
    return rows.withColumn(
        "other", F.explode(F.sequence(first_tile, last_tile))
    ).withColumns(
        {"low_tile": F.least("tile", "other"), "high_tile": F.greatest("tile", "other")}
    )


def get_forest_edges(link_counts: DataFrame) -> DataFrame:
    """Return the distinct `node`-to-`root` edges in the format `find_connected_components` expects."""
    edges = link_counts.select(
        F.col("node").alias("child"), F.col("root").alias("parent")
    )
    return edges.filter(F.col("child") != F.col("parent")).distinct()


def summarize_links(
    duplicate_groups: DataFrame, link_counts: DataFrame, folder: Location
) -> DataFrame:
    """Return `n_links` (including exact duplicates), `component_id`, `kept` and `n_rows` per `id`."""
    components = find_connected_components(
        get_forest_edges(link_counts), folder
    ).withColumnRenamed("child", "node")
    # Salt large duplicate groups to avoid join skew, replicating the representative's result per bucket.
    num_buckets = ceil_div(F.col("copies"), ROWS_PER_BUCKET)
    linked_nodes = (
        link_counts.groupBy("node")
        .agg(F.sum("links").alias("links"), F.max("copies").alias("copies"))
        .join(components, "node", "left")
        .withColumn("share", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .drop("copies")
    )
    duplicate_groups = duplicate_groups.withColumn(
        "share", hash_bucket(F.col("id"), num_buckets)
    )
    component_id = F.coalesce("parent", "node")
    return lookup_join(duplicate_groups, linked_nodes, ["node", "share"]).select(
        "id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        component_id.alias("component_id"),
        (F.col("id") == component_id).alias("kept"),
        "n_rows",
    )
