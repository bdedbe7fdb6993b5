"""Sample distinct SentencePiece segmentations of texts, and decode piece ids.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples
k of them without replacement. There are exponentially many, so the noise is generated top-down by
A* search (Maddison, Tarlow and Minka, "A* Sampling", 2014). The frontier holds disjoint sets of
paths. The lattice's backward pass gives each set's exact probability mass, and a Gumbel located at
its log mass, truncated at the parent's value, is the set's maximum perturbed score. Each iteration
pops the best set, extracts the path with that score, and pushes the remaining paths back.
"""

import heapq
import math
from collections.abc import Iterator
from functools import cache
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.arrays import (
    RaggedArray,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_numpy,
)
from adledger.llm.frames import (
    ColumnBatch,
    map_with_columns,
    column_ddl,
    map_texts,
    sanitize_text,
)
from adledger.llm.lattice import Lattice, PieceVocabulary

_SLICE_BYTES = 2**20

_SAMPLE_SCHEMA = "sample int, ids array<int>, log_probability double, log_inclusion double, lossless boolean"

# A random path through a text's lattice, as (start byte offset of each arc, arcs).
_Rollout = tuple[np.ndarray, np.ndarray]


@cache
def _load_piece_vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


class _PathSet(NamedTuple):
    """The set of paths that first diverge from `arcs` at a step in the range [`first`, `end`).

    If set, `turn` is the arc they diverge on. `costs` holds the cumulative costs of `arcs`, from 0.
    """

    arcs: np.ndarray
    costs: np.ndarray
    first: int
    end: int
    turn: int | None = None


class _AStarSearch:
    """Gumbel-perturbed A* search over the lattice paths of a single text."""

    def __init__(self, lattice: Lattice, rng: np.random.Generator):
        self._lattice, self._random = lattice, rng
        self._frontier = []
        self._ties = count()
        self._settled = 0
        self.value = rng.gumbel()

    def paths(self, rollouts: list[_Rollout]) -> Iterator[tuple[np.ndarray, float]]:
        """Yield the top paths and their log probabilities, leaving the next best score in `value`.

        A set's best path has the same distribution as a random path from that set, so each popped
        set is completed from one of `rollouts`, which are presampled for many texts at once.
        """
        prefix = []
        for starts, rollout_arcs in rollouts:
            prefix_bytes = self._lattice.length[prefix].sum()
            arcs = np.concatenate(
                [np.int32(prefix), rollout_arcs[starts.searchsorted(prefix_bytes) :]]
            )
            costs = np.zeros(len(arcs) + 1)
            self._lattice.cost.take(arcs).cumsum(out=costs[1:])
            yield arcs, 0.0 - costs[-1]
            self._push(_PathSet(arcs, costs, self._settled, len(arcs)))
            if not self._frontier:
                self.value = -math.inf
                return
            prefix = self._pop()

    def _push(self, path_set: _PathSet) -> None:
        if path_set.turn is not None:
            log_branch_prob = -self._lattice.cost[path_set.turn]
        elif branch_prob := -math.expm1(
            path_set.costs[path_set.first] - path_set.costs[path_set.end]
        ):
            log_branch_prob = math.log(branch_prob)
        else:
            return
        gumbel = self._random.gumbel(log_branch_prob - path_set.costs[path_set.first])
        heapq.heappush(
            self._frontier,
            (np.logaddexp(-self.value, -gumbel), next(self._ties), path_set),
        )

    def _pop(self) -> list[int]:
        """Pop the best set and return its best path up to the end of the chunk it diverges in."""
        neg_score, _, path_set = heapq.heappop(self._frontier)
        self.value = -neg_score
        if path_set.turn is None:
            path_set = self._narrow(path_set)
        self._settled = path_set.end
        prefix = [*path_set.arcs[: path_set.first].tolist(), path_set.turn]
        while node := self._lattice.target[prefix[-1]]:
            prefix.append(self._lattice.draw_arc(node, self._random.random()))
        return prefix

    def _narrow(self, path_set: _PathSet) -> _PathSet:
        """Sample the step and arc where the set's best path diverges, and requeue the rest."""
        low = path_set.costs[path_set.first]
        high = path_set.costs[path_set.end]
        cost = low - math.log1p(self._random.random() * math.expm1(low - high))
        step = (
            int(
                path_set.costs.searchsorted(min(cost, math.nextafter(high, 0)), "right")
            )
            - 1
        )
        self._push(path_set._replace(end=step))
        self._push(path_set._replace(first=step + 1))
        sibling_arcs = self._lattice.arcs_beside(int(path_set.arcs[step]))
        best_arc = max(
            sibling_arcs, key=lambda arc: self._random.gumbel(-self._lattice.cost[arc])
        )
        step_paths = path_set._replace(first=step, end=step + 1)
        for arc in sibling_arcs:
            if arc != best_arc:
                self._push(step_paths._replace(turn=arc))
        return step_paths._replace(turn=best_arc)


def _log_inclusion_probability(margins: np.ndarray) -> np.ndarray:
    """Return log P(score + Gumbel noise > threshold), where each margin is score - threshold."""
    exp_margins = np.exp(np.clip(margins, -30, 30))
    return np.where(margins < -30, margins, np.log(-np.expm1(-exp_margins)))


def _sample_batch(
    batch: pa.RecordBatch, vocab: PieceVocabulary, samples: int, alpha: float
) -> ColumnBatch:
    texts = vocab.prefixed(batch["text"])
    lattice = Lattice(vocab, texts, alpha)
    rngs = [np.random.default_rng(seed % 2**64) for seed in batch["seed"].to_pylist()]
    uniforms = RaggedArray(np.empty(len(texts.values)), texts.offsets)
    rollouts = []
    for _ in range(samples):
        for rng, text_uniforms in zip(rngs, uniforms.rows(), strict=True):
            rng.random(out=text_uniforms)
        starts, arcs = lattice.dive(uniforms.values)
        bounds = starts.searchsorted(texts.offsets)
        starts -= np.repeat(texts.offsets[:-1], np.diff(bounds))
        rollouts.append(
            [(starts[a:b], arcs[a:b]) for a, b in pairwise(bounds.tolist())]
        )

    sampled_paths, counts, thresholds = [], [], []
    for rng, *text_rollouts in zip(rngs, *rollouts, strict=True):
        search = _AStarSearch(lattice, rng)
        paths = list(search.paths(text_rollouts))
        sampled_paths += paths
        counts.append(len(paths))
        thresholds.append(search.value)

    paths, log_probabilities = zip(*sampled_paths, strict=True)
    row_indices = np.repeat(np.arange(len(batch)), counts)
    counts = np.array(counts)
    ids = RaggedArray(
        lattice.piece.take(np.concatenate(paths)),
        lengths_to_offsets([len(p) for p in paths]),
    )
    return {
        "key": batch["key"].take(row_indices),
        "sample": concat_ranges(np.zeros_like(counts), counts),
        "ids": ids.to_arrow(),
        "log_probability": log_probabilities,
        "log_inclusion": _log_inclusion_probability(
            np.array(log_probabilities) - np.array(thresholds)[row_indices]
        ),
        "lossless": pc.equal(
            vocab.spell(ids), to_binary_array(texts).take(row_indices)
        ),
    }


def sample_segmentations(
    docs: DataFrame,
    model_path: str | Path,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample `samples` distinct segmentations of each row's full text, or all if it has fewer.

    A segmentation's probability is the product of its piece probabilities raised to `alpha`,
    normalised. The output columns are the key, `sample` (0-based, in sampling order), `ids`,
    `log_probability`, `log_inclusion` and `lossless` (whether the ids decode back to the text).
    The inclusion probability is the probability of outscoring the best unsampled segmentation.
    Weighting samples by probability / inclusion probability gives unbiased estimates (Kool,
    van Hoof and Welling, 2019).

    Sampling depends only on `seed`, the key and the text, so task retries, repartitioning and
    duplicate rows all give the same samples. Null keys are treated like any other key. A null or
    empty text has one segmentation with no ids. No shuffle is required.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be at least 1, and alpha not negative")
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    input_df = docs.select(
        F.col(key).alias("key"),
        F.xxhash64(F.lit(seed), F.col(key).cast("string")).alias("seed"),
        sanitize_text(text).alias("text"),
    )
    return map_texts(
        input_df,
        lambda batch: _sample_batch(
            batch, _load_piece_vocabulary(model.value), samples, alpha
        ),
        f"{column_ddl(input_df, 'key')}, {_SAMPLE_SCHEMA}",
        _SLICE_BYTES,
    ).withColumnRenamed("key", key)


def _decode_batch(id_lists: pa.Array, vocab: PieceVocabulary) -> list[str | None]:
    ids = to_numpy(pc.list_flatten(id_lists).fill_null(-1))
    ids = np.where((ids >= 0) & (ids < len(vocab.lengths)), ids, vocab.unknown_id)
    offsets = lengths_to_offsets(to_numpy(pc.list_value_length(id_lists).fill_null(0)))
    decoded_bytes = to_numpy(vocab.spell(RaggedArray(ids, offsets)))
    return [
        (
            content.removeprefix(vocab.prefix).decode(errors="replace")
            if is_valid
            else None
        )
        for content, is_valid in zip(
            decoded_bytes, to_numpy(id_lists.is_valid()), strict=True
        )
    ]


def decode_pieces(df: DataFrame, model_path: str | Path, ids: str = "ids") -> DataFrame:
    """Decode a column of piece ids into a new `decoded` text column, null where the list is null.

    Control pieces decode to an empty string. Null or unknown ids and invalid UTF-8 bytes are
    replaced with U+FFFD.
    """
    model = df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    return map_with_columns(
        df,
        lambda batch: {
            "decoded": _decode_batch(batch["ids"], _load_piece_vocabulary(model.value))
        },
        "decoded string",
        ids=F.col(ids).cast("array<long>"),
    )
