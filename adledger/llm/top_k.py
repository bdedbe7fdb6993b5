"""Exact top-k inner product search with pivot-based candidate pruning.

Each vector's distances to a shared set of pivots are precomputed. By the triangle inequality, the
largest difference between a query's and a candidate's pivot distances is a lower bound on their
distance, which together with their norms gives an upper bound on their inner product. Candidates
are scored in descending order of that bound until no remaining bound reaches the k-th best score.

Every query block is searched against every candidate block, and the results are merged per query.
Pruning efficiency depends on the data and is highest when its intrinsic dimensionality is low.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from adledger.llm.arrays import matrices_by_length, to_matrix, to_numpy
from adledger.llm.frames import (
    ColumnBatch,
    map_with_columns,
    is_finite_vector,
    map_groups,
    hash_bucket,
)
from adledger.sources.scratch import (
    materialize,
    stash_measured,
    temporary_folder,
    create_scratch_dir,
)

# Number of candidates scored in a query's first batch. The batch size doubles on each iteration.
_INITIAL_STEP = 32

# Relative tolerance for floating-point error in the bounds.
_EPSILON = 1e-9

# Squared norms must be below these limits so that inner products cannot overflow their type.
_MAX_SQUARED_NORM = {"long": 2.0**62, "double": 1e300}


def choose_pivots(sample: list[list[float]], num_pivots: int) -> np.ndarray:
    """Pick up to `num_pivots` vectors of the most common dimension by farthest-first traversal."""
    if not sample:
        return np.zeros((1, 1))
    dim = np.bincount([len(vector) for vector in sample]).argmax()
    points = np.array([vector for vector in sample if len(vector) == dim], float)
    pivots = []
    min_distances = np.linalg.norm(points - points.mean(axis=0), axis=1)
    for _ in range(min(num_pivots, len(points))):
        pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix of shape (vectors, pivots).

    Any point is a valid pivot, so pivots are truncated or zero-padded to the vectors' dimension.
    """
    dim = vectors.shape[1]
    resized_pivots = np.pad(
        pivots[:, :dim], [(0, 0), (0, max(dim - pivots.shape[1], 0))]
    )
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in resized_pivots]
    )


class PivotIndex:
    """A search index over a block of candidates and their precomputed pivot distances."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._squares = (vectors.astype(float) ** 2).sum(axis=1)
        self._by_pivot = np.ascontiguousarray(distances.T)
        self._farthest = distances.max(axis=1)
        self.scored = 0

    def _bounds(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        lower_bounds = np.zeros(len(self._ids))
        diff = np.empty(len(self._ids))
        for row, distance in zip(self._by_pivot, distances, strict=True):
            np.maximum(
                lower_bounds,
                np.abs(np.subtract(row, distance, out=diff), out=diff),
                out=lower_bounds,
            )
        lower_bounds = np.maximum(
            lower_bounds - _EPSILON * (self._farthest + distances.max()), 0
        )
        squared_norm_sums = self._squares + (query.astype(float) ** 2).sum()
        return (squared_norm_sums * (1 + _EPSILON) - lower_bounds**2) / 2

    def search(
        self,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        excluded_id: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k candidates, breaking ties by lowest id."""
        upper_bounds = self._bounds(query, distances)
        pending = np.argsort(upper_bounds)[::-1]
        if excluded_id is not None:
            pending = pending[self._ids[pending] != excluded_id]
        ids = self._ids[:0]
        scores = query[:0]
        batch_size = max(k, _INITIAL_STEP)
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            self.scored += len(batch)
            batch_scores = self._vectors.take(batch, axis=0) @ query
            if len(scores) == k:
                batch = batch[batch_scores >= scores[-1]]
                batch_scores = batch_scores[batch_scores >= scores[-1]]
            ids = np.append(ids, self._ids[batch])
            scores = np.append(scores, batch_scores)
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            # Bounds are in descending order, so the last one shows whether anything can be pruned.
            if len(pending) and upper_bounds[pending[-1]] < scores[-1]:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return ids, scores


def _search_block(block: pa.Table, k: int, exclude_own: bool) -> ColumnBatch:
    def to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            to_numpy(table["id"]),
            to_matrix(table["vector"]),
            to_matrix(table["distances"]),
        )

    results = {"query_id": [], "vec_id": [], "score": []}
    is_query = to_numpy(block["asks"])
    if is_query.any() and not is_query.all():
        index = PivotIndex(*to_arrays(block.filter(~is_query)))
        for query_id, query, distances in zip(
            *to_arrays(block.filter(is_query)), strict=True
        ):
            ids, scores = index.search(
                query, distances, k, query_id if exclude_own else None
            )
            results["query_id"] += [query_id] * len(ids)
            results["vec_id"] += ids.tolist()
            results["score"] += scores.tolist()
    return results


def _filter_valid_vectors(
    df: DataFrame, vec_id: str, vector: str, element_type: str
) -> DataFrame:
    df = df.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(vector).cast(f"array<{element_type}>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_valid = is_finite_vector(F.col("vector")) & (
        squared_norm < _MAX_SQUARED_NORM[element_type]
    )
    return df.filter(F.col("id").isNotNull() & is_valid)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    exclude_own: bool = True,
    pivots: int = 32,
    pivot_sample: int = 2048,
    block_rows: int = 8192,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's top k candidates by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Ranks start at 1 and ties are broken by lowest id. A query with fewer than k candidates returns
    all of them. With `exclude_own`, the candidate with the query's id is skipped. Scores are exact
    64-bit integers if both inputs are integral, and doubles otherwise. A query is compared only
    with vectors of the same dimension. Rows are dropped if the id is null, or if the vector is null
    or empty, has a null or non-finite component, or is large enough that a score could overflow (a
    norm of 2^31 for integers). Duplicate ids keep their lexicographically smallest vector.

    Pivots are selected from `pivot_sample` candidates and affect only performance, not results.
    Each task processes about `block_rows` queries and `block_rows` candidates.
    """
    if min(k, pivots, pivot_sample, block_rows) < 1:
        raise ValueError("k, pivots, pivot_sample and block_rows must be at least 1")
    spark = candidates.sparkSession
    input_dfs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema[vector].dataType.elementType, IntegralType)
        for df in input_dfs
    )
    element_type = "long" if is_integral else "double"
    queries, candidates = (
        _filter_valid_vectors(df, vec_id, vector, element_type) for df in input_dfs
    )
    num_buckets = max(candidates.count() // pivot_sample, 1)
    sample = candidates.filter(hash_bucket(F.col("id"), num_buckets) == 0).take(
        pivot_sample
    )
    pivot_vectors = choose_pivots([row.vector for row in sample], pivots)

    def compute_distances(batch: pa.RecordBatch) -> ColumnBatch:
        distances = np.zeros((len(batch), len(pivot_vectors)))
        for row_indices, matrix in matrices_by_length(batch["vector"]):
            distances[row_indices] = pivot_distances(matrix, pivot_vectors)
        return {"distances": list(distances)}

    with temporary_folder(spark, "pivots") as temp_dir:

        def prepare_blocks(df: DataFrame, block_col: str) -> tuple[DataFrame, int]:
            """Deduplicate by id, add pivot distances and `block_col`; also return the block count."""
            df = df.groupBy("id").agg(F.min("vector").alias("vector"))
            df = map_with_columns(
                df, compute_distances, "distances array<double>", vector=F.col("vector")
            )
            df, metrics = stash_measured(df, temp_dir / block_col, rows=F.count("*"))
            num_blocks = max(math.ceil(metrics["rows"] / block_rows), 1)
            return (
                df.withColumn(block_col, hash_bucket(F.col("id"), num_blocks)),
                num_blocks,
            )

        def replicate(df: DataFrame, block_col: str, num_blocks: int) -> DataFrame:
            return df.withColumn(
                block_col, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
            )

        queries, num_query_blocks = prepare_blocks(queries, "query_block")
        candidates, num_candidate_blocks = prepare_blocks(candidates, "block")
        combined = replicate(
            queries.withColumn("asks", F.lit(True)), "block", num_candidate_blocks
        ).unionByName(
            replicate(
                candidates.withColumn("asks", F.lit(False)),
                "query_block",
                num_query_blocks,
            )
        )
        block_results = map_groups(
            combined.withColumn("size", F.size("vector")),
            ["size", "query_block", "block"],
            lambda block: _search_block(block, k, exclude_own),
            f"query_id long, vec_id long, score {element_type}",
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = block_results.select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        return materialize(
            ranked.filter(F.col("rank") <= k), create_scratch_dir(spark, "top-k")
        )
