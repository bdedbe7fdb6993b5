"""Exact near-duplicate detection for embeddings using tiled comparison in PCA order.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity but
concentrates most of it in the leading coordinates. Each tile pair accumulates dot products a few
coordinates at a time. The remainder is bounded by the product of the two suffix norms, so vectors
are pruned once none of their pairs can reach the threshold, and most tiles exit after one step.

Vectors are partitioned along the first axis into slabs wide enough that links only occur within a
slab or between adjacent slabs. All tile pairs in that range are compared, so total work is
quadratic in the number of distinct vectors per label, while each task stays small.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.llm import links
from adledger.llm.arrays import matrices_by_length, to_matrix, to_numpy
from adledger.llm.frames import (
    ColumnBatch,
    map_with_columns,
    ceil_div,
    is_finite_vector,
    map_groups,
    map_partitions,
    hash_bucket,
)
from adledger.operators.keyed import salted_lookup_join, collect_salt_mask
from adledger.sources.scratch import materialize, temporary_folder, create_scratch_dir

# The axes form a square matrix that is collected and broadcast, so the dimension is capped.
MAX_DIMENSIONS = 4096

# Vectors per side of each matrix multiplication, and coordinates used in the first pruning step.
_BLOCK_ROWS = 256
_INITIAL_STEP = 16

# Tolerance for rotation rounding error in the bounds. Candidates are verified unrotated.
_EPSILON = 1e-9


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors losslessly by powers of two so that squaring does not overflow or underflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _rotated(vectors: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    """Normalize vectors to unit length and rotate them onto `axes` if the dimensions match."""
    vectors = _rescale_vectors(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        unit_vectors @ axes
        if axes is not None and len(axes) == unit_vectors.shape[1]
        else unit_vectors
    )


def compute_principal_axes(vectors_df: DataFrame) -> np.ndarray:
    """Return uncentered principal axes (columns) of unit vectors of the most common dimension."""
    dim = (
        vectors_df.select(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    )
    if dim > MAX_DIMENSIONS:
        raise ValueError(f"vectors have more than {MAX_DIMENSIONS} components")

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _rotated(to_matrix(batch["vector"]))
            moments += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(np.tril(moments))
        yield {"cell": flat_indices, "moment": moments.take(flat_indices)}

    common_dim_df = vectors_df.filter(F.size("vector") == dim).select("vector")
    moments_df = map_partitions(
        common_dim_df, compute_second_moments, "cell long, moment double"
    )
    flat_indices, sums = moments_df.groupBy("cell").sum("moment").toArrow().columns
    lower_triangle = np.zeros(dim * dim)
    lower_triangle[to_numpy(flat_indices)] = to_numpy(sums)
    return np.linalg.eigh(lower_triangle.reshape(dim, dim))[1][:, ::-1].copy()


def _assign_tiles(vectors_df: DataFrame, tile_rows: int) -> DataFrame:
    """Add each vector's `tile` within its `slab`, and the range of tiles to compare it against."""
    keys = ["label", "size", "slab"]
    slab_window = Window.partitionBy("label", "size").orderBy("slab")
    neighbor_window = slab_window.rangeBetween(-1, 1)
    slabs_df = (
        vectors_df.groupBy(*keys)
        .agg(
            ceil_div(F.count("*"), tile_rows).alias("tiles"), collect_salt_mask("node")
        )
        .withColumn("end", F.sum("tiles").over(slab_window))
        .withColumn(
            "first_tile", F.min(F.col("end") - F.col("tiles")).over(neighbor_window)
        )
        .withColumn("last_tile", F.max("end").over(neighbor_window) - 1)
    )
    tile = F.col("end") - 1 - hash_bucket(F.col("node"), F.col("tiles"))
    joined_df = salted_lookup_join(vectors_df, slabs_df, keys, "node", "inner")
    return joined_df.withColumn("tile", tile).drop("tiles", "end")


class OrderedVectors:
    """Vectors rotated onto the given axes for cosine comparison with early pruning."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray):
        self._exact = _rescale_vectors(vectors)
        self._squares = np.einsum("ij,ij->i", self._exact, self._exact)
        self._rotated = _rotated(vectors, axes)
        self._suffix_norms = np.sqrt(np.cumsum(self._rotated[:, ::-1] ** 2, axis=1))[
            :, ::-1
        ]
        self._steps = [0]
        while (
            prefix_length := max(2 * self._steps[-1], _INITIAL_STEP)
        ) < vectors.shape[1]:
            self._steps.append(prefix_length)

    def survivors(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each side's rows in a `left < right` pair whose bound reaches the threshold."""
        partial_dots = np.where(left[:, None] < right, 0, -np.inf)
        for start, end in pairwise(self._steps):
            partial_dots += (
                self._rotated[left, start:end] @ self._rotated[right, start:end].T
            )
            upper_bound = np.outer(
                self._suffix_norms[left, end], self._suffix_norms[right, end]
            )
            upper_bound += partial_dots
            is_candidate = upper_bound >= threshold - _EPSILON
            row_mask = is_candidate.any(axis=1)
            col_mask = is_candidate.any(axis=0)
            left = left[row_mask]
            right = right[col_mask]
            partial_dots = partial_dots[np.ix_(row_mask, col_mask)]
            if not len(left):
                break
        return left, right

    def similar(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs with `left < right` and cosine similarity at least `threshold`."""
        left, right = self.survivors(left, right, threshold)
        norms = np.sqrt(np.outer(self._squares[left], self._squares[right]))
        cosines = self._exact[left] @ self._exact[right].T / norms
        left_idx, right_idx = np.nonzero(
            (cosines >= threshold) & (left[:, None] < right)
        )
        return left[left_idx], right[right_idx]


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _BLOCK_ROWS] for start in range(0, len(rows), _BLOCK_ROWS)
    ]


def _compare_tile_pair(
    tile_pair: pa.Table, axes: np.ndarray, threshold: float
) -> ColumnBatch:
    tile_pair = tile_pair.sort_by("tile")
    tiles = to_numpy(tile_pair["tile"])
    vectors = OrderedVectors(to_matrix(tile_pair["vector"]), axes)
    accumulator = links.LinkAccumulator(
        to_numpy(tile_pair["node"]), to_numpy(tile_pair["copies"])
    )
    for left in _split_into_blocks(
        np.flatnonzero(tiles == tile_pair["low_tile"][0].as_py())
    ):
        for right in _split_into_blocks(
            np.flatnonzero(tiles == tile_pair["high_tile"][0].as_py())
        ):
            if left[0] < right[-1]:
                accumulator.add(*vectors.similar(left, right, threshold))
    return accumulator.rows()


def find_embedding_components(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    tile_rows: int = 8192,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Return one row per integer `vec_id` with `n_links`, `component_id`, `kept` and `n_rows`.

    Two vectors are linked if they have the same dimension and label, and their double-precision
    cosine similarity is at least `threshold`; `label=None` ignores labels. Every such link is
    found. `component_id` is the minimum id in the connected component, and `kept` is true for the
    vector with that id. A vector has no links if its label is null, or if it is null, empty, zero
    or contains a null or non-finite value. Rows with a null id are dropped. The `n_rows` rows that
    share an id are deduplicated to one vector; if they differ, the smallest fingerprint is used.
    Each task holds two tiles of about `tile_rows` vectors.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie between -1 and 1")
    spark = embeddings_df.sparkSession
    df = embeddings_df.select(
        F.col(vec_id).cast("long").alias("id"),
        (F.col(label) if label else F.lit(0)).alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
    ).filter(F.col("id").isNotNull())
    is_valid = is_finite_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    fingerprint = F.struct(
        *(F.xxhash64(F.lit(n), "label", "vector").alias(n) for n in ("high", "low"))
    )
    df = df.withColumn(
        "fingerprint", F.when(is_valid & F.col("label").isNotNull(), fingerprint)
    )
    # Maximum distance between linked unit vectors, which also bounds it along any single axis.
    slab_width = math.sqrt(2 * (1 - threshold + _EPSILON))

    with temporary_folder(spark, "embeddings") as scratch_dir:
        groups_df = materialize(
            links.group_exact_duplicates(df), scratch_dir / "classes"
        )
        distinct_df = materialize(
            links.select_representatives(df, groups_df), scratch_dir / "distinct"
        )
        axes = spark.sparkContext.broadcast(compute_principal_axes(distinct_df))

        def assign_slabs(batch: pa.RecordBatch) -> ColumnBatch:
            sizes = np.zeros(len(batch), np.int64)
            first_coords = np.zeros(len(batch))
            for idx, matrix in matrices_by_length(batch["vector"]):
                sizes[idx], first_coords[idx] = (
                    matrix.shape[1],
                    _rotated(matrix, axes.value)[:, 0],
                )
            return {
                "size": sizes,
                "slab": np.floor(first_coords / slab_width).astype(np.int64),
            }

        with_slabs_df = map_with_columns(
            distinct_df.drop("fingerprint"),
            assign_slabs,
            "size long, slab long",
            vector=F.col("vector"),
        )
        link_counts_df = map_groups(
            links.meetings(
                _assign_tiles(with_slabs_df, tile_rows),
                F.col("first_tile"),
                F.col("last_tile"),
            ),
            ["label", "size", "low_tile", "high_tile"],
            lambda tile_pair: _compare_tile_pair(tile_pair, axes.value, threshold),
            links.LINK_COUNTS_SCHEMA,
        )
        summary_df = links.summarize_links(
            groups_df, materialize(link_counts_df, scratch_dir / "tallies"), scratch_dir
        )
        return materialize(
            summary_df.withColumnRenamed("id", "vec_id"),
            create_scratch_dir(spark, "components"),
        )
