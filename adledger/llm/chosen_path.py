"""Candidate generation for set similarity joins using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018. Each
bucket samples token positions and assigns its sets to child buckets by their tokens at those
positions. It samples 1/threshold positions on average, so a pair at the threshold shares one child
in expectation. Small buckets are brute-forced on sketches. Large buckets are split again, unless
their mean similarity is so high that splitting would not shrink them; then all their sets become
candidates. Independent runs are added until the target recall is met at the depths they reached.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.llm.arrays import to_matrix, to_numpy
from adledger.llm.frames import ColumnBatch, map_partitions, hash_bucket
from adledger.llm.links import LinkAccumulator, get_forest_edges
from adledger.llm.shingles import SKETCH_BITS, NUM_MINHASHES
from adledger.operators.keyed import (
    salted_lookup_join,
    collect_salt_mask,
    bloom_filter_join,
)
from adledger.sources.files import Location
from adledger.sources.scratch import materialize, stash_measured

log = logging.getLogger(__name__)

# Split large buckets this many levels at once, since each bucket size check requires a shuffle.
_LEVELS_PER_PASS = 3

# Depth assumed when planning the initial runs. If they go deeper, more runs are added.
_PLANNED_DEPTH = 1 + _LEVELS_PER_PASS

# Stop splitting a bucket once its mean similarity reaches this fraction of the threshold.
_DENSITY_THRESHOLD = 0.8

# Fraction of the false negative budget reserved for sketch estimation error.
_SKETCH_FALSE_NEGATIVE_RATE = 0.02


@dataclass(frozen=True)
class ChosenPathSearch:
    """Search for pairs with similarity >= `threshold`, finding each with probability `recall`."""

    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = 512

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.leaf_size > 1):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1 and leaf_size > 1"
            )

    def miss_probability(self, depths: list[int]) -> float:
        """Return the probability that runs of the given depths all miss a pair at the threshold.

        The pair's shared buckets form a branching process. All runs sample the same tokens, so
        their joint extinction probability is averaged over the number of tokens the pair shares.
        """
        num_shared = np.arange(NUM_MINHASHES + 1)
        pmf = np.array(
            [float(math.comb(NUM_MINHASHES, k)) for k in range(NUM_MINHASHES + 1)]
        )
        pmf *= self.threshold**num_shared * (1 - self.threshold) ** (
            NUM_MINHASHES - num_shared
        )
        p_extra, min_branches = math.modf(1 / self.threshold)
        p_extinct = [np.zeros(NUM_MINHASHES + 1)]
        for _ in range(max(depths, default=0)):
            p_branch_miss = 1 - num_shared / NUM_MINHASHES * (1 - p_extinct[-1])
            p_extinct.append(
                p_branch_miss**min_branches * (1 - p_extra + p_extra * p_branch_miss)
            )
        return float((pmf * math.prod(p_extinct[depth] for depth in depths)).sum())

    def _runs_to_add(self, depths: list[int]) -> int:
        max_miss_rate = (1 - self.recall) * (1 - _SKETCH_FALSE_NEGATIVE_RATE)
        if (1 - self.threshold) ** NUM_MINHASHES >= max_miss_rate:
            raise ValueError("this recall is out of reach at so low a threshold")
        depth = max(depths, default=_PLANNED_DEPTH)
        num_runs = 0
        while self.miss_probability(depths + [depth] * num_runs) > max_miss_rate:
            num_runs += 1
        return num_runs

    def candidate_edges(self, sets_df: DataFrame, scratch_dir: Location) -> DataFrame:
        """Return edges from `child` to a smaller `parent` whose components cover the similar pairs.

        `sets_df` has one row per `node`, with its `tokens` and `sketch`.
        """
        depths, leaf_dfs, dense_dfs = [], [], []
        while num_runs := self._runs_to_add(depths):
            seeds = F.sequence(F.lit(len(depths)), F.lit(len(depths) + num_runs - 1))
            depths += [
                self._descend(sets_df, seeds, leaf_dfs, dense_dfs, scratch_dir)
            ] * num_runs
        log.info(
            "chosen paths: %d runs, %d levels deep at most", len(depths), max(depths)
        )
        return get_forest_edges(
            reduce(
                DataFrame.unionByName, dense_dfs, self._brute_force(sets_df, leaf_dfs)
            )
        )

    def _children(self, buckets: Column) -> Column:
        """Return a set's child buckets for an array of parent buckets."""

        def split_bucket(bucket: Column) -> Column:
            num_branches = F.floor(
                1 / self.threshold + hash_bucket(bucket, 2**20) / 2**20
            )
            branches = F.transform(
                F.sequence(F.lit(1), num_branches), lambda n: F.xxhash64(bucket, n)
            )
            return F.transform(
                branches,
                lambda b: F.xxhash64(
                    b, F.get("tokens", hash_bucket(b, NUM_MINHASHES).cast("int"))
                ),
            )

        return F.flatten(F.transform(buckets, split_bucket))

    def _descend(
        self,
        sets_df: DataFrame,
        seeds: Column,
        leaf_dfs: list,
        dense_dfs: list,
        scratch_dir: Location,
    ) -> int:
        """Run once per seed, appending small buckets to `leaf_dfs` and dense ones to `dense_dfs`.

        Returns the depth reached. Buckets are only counted and joined here, never collected.
        """
        members_df = sets_df.select(
            "node", F.explode(self._children(seeds)).alias("bucket")
        )
        is_large = F.col("count") > self.leaf_size
        depth = 1
        while True:
            sizes_df = members_df.groupBy("bucket").agg(
                F.count("*").alias("count"), collect_salt_mask("node")
            )
            members_df, metrics = stash_measured(
                salted_lookup_join(
                    members_df,
                    sizes_df.filter("count > 1"),
                    ["bucket"],
                    "node",
                    "inner",
                ),
                scratch_dir.fresh("buckets"),
                large=F.count_if(is_large),
            )
            leaf_dfs.append(members_df.filter(~is_large).select("bucket", "node"))
            if not metrics["large"]:
                return depth
            large_df, metrics = stash_measured(
                self._judged(members_df.filter(is_large), sets_df, scratch_dir),
                scratch_dir.fresh("judged"),
                loose=F.count_if(~F.col("dense")),
            )
            dense_dfs.append(large_df.filter("dense").select("node", "root"))
            if not metrics["loose"]:
                return depth
            members_df = large_df.filter("NOT dense").select(
                "node", F.explode("below").alias("bucket")
            )
            depth += _LEVELS_PER_PASS

    def _judged(
        self, members_df: DataFrame, sets_df: DataFrame, scratch_dir: Location
    ) -> DataFrame:
        """Annotate large-bucket members with `below` (sub-buckets), `root` (min node), `dense`."""
        descendants = F.array("bucket")
        for _ in range(_LEVELS_PER_PASS):
            descendants = self._children(descendants)
        members_df = materialize(
            members_df.join(
                bloom_filter_join(sets_df, members_df, "node"), "node"
            ).select(
                "bucket",
                "node",
                F.get("sketch", 0).alias("bits"),
                descendants.alias("below"),
            ),
            scratch_dir.fresh("large"),
        )
        # With bits mapped to +/-1, the mean product of two sketches estimates their similarity.
        # Squaring each bit's sum therefore gives its total over all pairs without a self-join.
        squares_sql = " + ".join(
            f"pow(sum(2 * getbit(bits, {bit}) - 1), 2)" for bit in range(64)
        )
        mean_similarity = F.expr(
            f"(({squares_sql}) / 64 - count(*)) / count(*) / (count(*) - 1)"
        )
        buckets_df = members_df.groupBy("bucket").agg(
            F.min("node").alias("root"),
            (mean_similarity >= _DENSITY_THRESHOLD * self.threshold).alias("dense"),
            collect_salt_mask("node"),
        )
        return salted_lookup_join(
            members_df, buckets_df, ["bucket"], "node", "inner"
        ).drop("bucket", "bits")

    def _brute_force(self, sets_df: DataFrame, leaf_dfs: list[DataFrame]) -> DataFrame:
        """Compare all sketch pairs within each small bucket and link those that may be similar."""
        members_df = reduce(DataFrame.unionByName, leaf_dfs)
        buckets_df = (
            members_df.join(sets_df.select("node", "sketch"), "node")
            .groupBy("bucket")
            .agg(
                F.sort_array(F.collect_list(F.struct("node", "sketch"))).alias(
                    "members"
                )
            )
            .select("members")
        )
        variance = (
            (1 - self.threshold) * (self.threshold + 1 / SKETCH_BITS) / NUM_MINHASHES
        )
        z = NormalDist().inv_cdf((1 - self.recall) * _SKETCH_FALSE_NEGATIVE_RATE)
        # The estimate skews low, so allow an extra margin of two tokens.
        cutoff = self.threshold + z * math.sqrt(variance) - 2 / NUM_MINHASHES
        return map_partitions(
            buckets_df,
            lambda batches: (
                _link_similar_sketches(batch["members"], cutoff) for batch in batches
            ),
            "node long, root long",
        )


def _link_similar_sketches(buckets: pa.ListArray, cutoff: float) -> ColumnBatch:
    members = buckets.values
    nodes = to_numpy(members.field("node"))
    packed_sketches = to_matrix(members.field("sketch")).view(np.uint8)

    def iter_forests() -> Iterator[ColumnBatch]:
        for start, end in pairwise(buckets.offsets.to_pylist()):
            signs = (
                np.unpackbits(packed_sketches[start:end], axis=1).astype(np.float32) * 2
                - 1
            )
            left, right = np.nonzero(signs @ signs.T >= cutoff * signs.shape[1])
            if len(left) > end - start:
                accumulator = LinkAccumulator(
                    nodes[start:end], np.ones(end - start, np.int64)
                )
                accumulator.add(left[left < right], right[left < right])
                yield accumulator.rows()

    forests = list(iter_forests())
    return {
        name: np.concatenate([nodes[:0], *(forest[name] for forest in forests)])
        for name in ("node", "root")
    }
