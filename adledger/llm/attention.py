"""A small causal transformer in NumPy that predicts the class of the next token.

Token and position embeddings pass through blocks of multi-head causal self-attention and a
feed-forward layer, each with a pre-layer norm and a residual connection, then a final layer norm.
The output is a two-level hierarchical softmax (group, then class within the group), so it costs
2 * sqrt(classes) per token. A class may contain a single token.

Activations have shape (features, tokens), which keeps NumPy's inner loops long. Each layer returns
its output and a backward function that maps the output gradient to input and weight gradients.
Inference needs no gradients, so it computes the same probabilities with a cheaper layout.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from adledger.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

# Windows per tile and per batch during inference, small enough to fit in the CPU cache.
_WINDOWS_PER_TILE = 16
_WINDOWS_PER_BATCH = 160

# Windows whose tokens are sorted together by class group, and tokens per softmax batch.
_WINDOWS_PER_SORT = 6400
_TOKENS_PER_BATCH = 1024

# Logits are base 2 and clipped to this magnitude, so the softmax can skip max subtraction.
_MAX_LOGIT = 40.0

_LAYER_NORM_EPSILON = 1e-5

# Initial Adagrad accumulator value, so that a row's first few tokens do not cause full-size steps.
_INITIAL_SQUARED_GRADIENTS = 100.0

_BackwardFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TransformerConfig:
    """Model dimensions and training hyperparameters.

    Inference windows of `context` tokens advance by `stride`, so a token outside its text's
    first window sees more than `context - stride` preceding tokens.
    """

    width: int = 12
    context: int = 16
    stride: int = 12
    classes: int = 1024
    windows_per_step: int = 160
    learning_rate: float = 0.1
    seed: int = 0
    layers: int = 1
    heads: int = 2
    expansion: int = 4

    def __post_init__(self):
        if not 0 < self.stride <= self.context or self.width < 1 or self.classes < 2:
            raise ValueError("need 0 < stride <= context, width >= 1 and classes >= 2")
        if min(self.layers, self.heads, self.expansion) < 1 or self.width % self.heads:
            raise ValueError(
                "need layers, heads and expansion >= 1, and heads that divide width"
            )


class ContextWindows(NamedTuple):
    """Input ids, next-token targets and the loss mask, each of shape (windows, positions)."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray

    def take(self, indices: np.ndarray | slice) -> ContextWindows:
        """Return the windows at the given indices."""
        return ContextWindows(*(array[indices] for array in self))


def build_context_windows(
    texts: RaggedArray, context: int, stride: int
) -> ContextWindows:
    """Build overlapping windows in which every token is unmasked exactly once, in order.

    Each text must end with the end-of-text id, which also serves as the input for its first token.
    """
    lengths = texts.lengths
    window_counts = 1 - (-np.maximum(lengths - context, 0) // stride)
    shifts = concat_ranges(np.zeros_like(window_counts), window_counts) * stride
    starts = np.repeat(texts.offsets[:-1], window_counts) + shifts
    padded = np.concatenate(
        [texts.values[-1:], texts.values, np.zeros(context + 1, np.int32)]
    )
    windows = sliding_window_view(padded, context + 1)[starts]
    positions = np.arange(context, dtype=np.int32)
    first = np.where(shifts > 0, context - stride, 0).astype(np.int32)
    end = np.minimum(np.repeat(lengths, window_counts) - shifts, context).astype(
        np.int32
    )
    loss_mask = (positions >= first[:, None]) & (positions < end[:, None])
    return ContextWindows(windows[:, :-1], windows[:, 1:], loss_mask)


def _exp2_in_place(logits: np.ndarray) -> np.ndarray:
    if logits.max() > _MAX_LOGIT or logits.min() < -_MAX_LOGIT:
        np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
    return np.exp2(logits, out=logits)


@lru_cache(maxsize=4)
def _centering_matrix(width: int, dtype: np.dtype) -> np.ndarray:
    """Return the matrix that subtracts the mean from a token's features."""
    return np.eye(width, dtype=dtype) - 1 / width


def _take_columns(x: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `x[:, indices]` for in-range indices, using the fastest bounds-checking mode."""
    return x.take(indices, axis=1, mode="wrap")


def _layer_norm(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, _BackwardFn]:
    gain, bias = weights[:, :, None]
    centering = _centering_matrix(len(x), x.dtype)
    x_hat = centering @ x
    inv_std = 1 / np.sqrt(
        np.einsum("ij,ij->j", x_hat, x_hat) / len(x) + _LAYER_NORM_EPSILON
    )
    x_hat *= inv_std

    def backward(d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d_x = (centering * gain.T) @ d_out
        d_x -= x_hat * (np.einsum("ij,ij->j", d_x, x_hat) / len(x))
        d_x *= inv_std
        return d_x, np.array(
            [np.einsum("ij,ij->i", d_out, x_hat), np.einsum("ij->i", d_out)]
        )

    out = x_hat * gain
    out += bias
    return out, backward


def _self_attention(
    x: np.ndarray, weights: np.ndarray, shape: TransformerConfig
) -> tuple[np.ndarray, _BackwardFn]:
    """Apply causal self-attention. `weights` stacks the query, key, value and output matrices."""
    width = shape.width
    heads = shape.heads
    context = shape.context
    num_windows = x.shape[1] // context
    scaling = np.repeat([math.sqrt(heads / width), 1, 1], width).astype(x.dtype)[
        :, None
    ]
    w_qkv = weights[:-width] * scaling
    w_out = weights[-width:]

    def by_window(array: np.ndarray) -> np.ndarray:
        """Return a view with one matrix per head and window, with positions as columns."""
        return array.reshape(heads, -1, num_windows, context).swapaxes(1, 2)

    qkv = (w_qkv @ x).reshape(3, *x.shape)
    queries, keys, values = map(by_window, qkv)
    attention, attended = np.empty(
        (heads, context, x.shape[1]), x.dtype
    ), np.empty_like(x)
    np.matmul(keys.mT, queries, out=by_window(attention))
    _exp2_in_place(attention)
    attention *= _causal_mask(context, num_windows, x.dtype)
    attention *= 1 / attention.sum(axis=1, keepdims=True)
    np.matmul(values, by_window(attention), out=by_window(attended))

    def backward(d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d_attended = w_out.T @ d_out
        d_scores = np.empty_like(attention)
        d_qkv = np.empty_like(qkv)
        d_queries, d_keys, d_values = map(by_window, d_qkv)
        np.matmul(by_window(d_attended), by_window(attention).mT, out=d_values)
        d_attended *= math.log(2)
        np.matmul(values.mT, by_window(d_attended), out=by_window(d_scores))
        d_scores -= (
            (d_attended * attended)
            .reshape(heads, -1, x.shape[1])
            .sum(axis=1, keepdims=True)
        )
        d_scores *= attention
        np.matmul(keys, by_window(d_scores), out=d_queries)
        np.matmul(queries, by_window(d_scores).mT, out=d_keys)
        d_qkv = d_qkv.reshape(len(w_qkv), -1)
        return w_qkv.T @ d_qkv, np.vstack([d_qkv @ x.T * scaling, d_out @ attended.T])

    return w_out @ attended, backward


@lru_cache(maxsize=4)
def _causal_mask(context: int, num_windows: int, dtype: np.dtype) -> np.ndarray:
    """Return a (positions, tokens) mask that is 1 where the token may attend to the position."""
    return np.tile(np.tri(context, dtype=dtype).T, num_windows)


def _feed_forward(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, _BackwardFn]:
    w_in, w_out = weights.reshape(2, -1, len(x))
    hidden = w_in @ x
    np.maximum(hidden, np.zeros_like(hidden[0]), out=hidden)

    def backward(d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d_hidden = w_out @ d_out
        d_hidden *= (hidden > 0).view(np.uint8)
        return w_in.T @ d_hidden, np.vstack([d_hidden @ x.T, hidden @ d_out.T])

    return w_out.T @ hidden, backward


def _residual_block(
    layer: Callable, x: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, _BackwardFn]:
    """Compute `x + layer(layer_norm(x))`. The first two weight rows are the norm gain and bias."""
    normed, norm_backward = _layer_norm(x, weights[:2])
    out, layer_backward = layer(normed, weights[2:])
    out += x

    def backward(d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d_normed, d_layer = layer_backward(d_out)
        d_x, d_norm = norm_backward(d_normed)
        d_x += d_out
        return d_x, np.vstack([d_norm, d_layer])

    return out, backward


def _hierarchical_softmax(
    x: np.ndarray, weights: np.ndarray, prior: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, _BackwardFn]:
    """Compute the probability of each token's class. `prior` has shape (groups, group size).

    The backward function takes the loss mask and differentiates the unmasked tokens' loss in bits.
    """
    num_groups, group_size = prior.shape
    w_group = weights[:num_groups]
    w_member = weights[num_groups:].reshape(num_groups, group_size, -1)
    group_ids = classes // group_size
    token_idx = np.arange(len(classes))
    order = np.argsort(group_ids.astype(np.min_scalar_type(num_groups)), kind="stable")
    group_counts = np.bincount(group_ids, minlength=num_groups)
    inverse_order = np.empty_like(order)
    inverse_order[order] = token_idx
    spans = [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(group_counts).tolist())
    ]

    group_scores, x_sorted = _exp2_in_place(w_group @ x), _take_columns(x, order)
    group_scores *= prior.sum(axis=1, keepdims=True)
    member_scores = np.empty((group_size, len(classes)), x.dtype)
    for w, span in zip(w_member, spans, strict=True):
        np.matmul(w, x_sorted[:, span], out=member_scores[:, span])
    _exp2_in_place(member_scores)
    member_scores *= _take_columns(prior.T, group_ids.take(order))
    group_total = group_scores.sum(axis=0)
    member_total = member_scores.sum(axis=0)
    group_targets = group_ids * len(token_idx) + token_idx
    member_targets = (classes - group_ids * group_size).take(order) * len(
        token_idx
    ) + token_idx

    def backward(loss_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for scores, total, targets, mask in (
            (group_scores, group_total, group_targets, loss_mask),
            (member_scores, member_total, member_targets, loss_mask.take(order)),
        ):
            scores *= mask / total
            scores.ravel()[targets] -= mask
        d_sorted = np.empty_like(x_sorted)
        for w, span in zip(w_member, spans, strict=True):
            np.matmul(w.T, member_scores[:, span], out=d_sorted[:, span])
        d_x = w_group.T @ group_scores
        d_x += _take_columns(d_sorted, inverse_order)
        return d_x, np.vstack(
            [
                group_scores @ x.T,
                *(member_scores[:, span] @ x_sorted[:, span].T for span in spans),
            ]
        )

    member_probs = (member_scores.take(member_targets) / member_total).take(
        inverse_order
    )
    return (group_scores.take(group_targets) / group_total).astype(
        np.float64
    ) * member_probs, backward


def _fold_norm_into_projection(projection: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """Fold a layer norm's gain and bias into a projection of `_normalize_tiles` output."""
    return np.column_stack([projection * norm[0], projection @ norm[1]])


def _normalize_tiles(x: np.ndarray) -> np.ndarray:
    """Scale centered tiles to unit variance and set their bias feature to 1."""
    variance = np.einsum("tij,tij->tj", x, x) / (x.shape[1] - 1)
    out = x * (1 / np.sqrt(variance + _LAYER_NORM_EPSILON))[:, None]
    out[:, -1] = 1
    return out


class _InferenceModel:
    """Transformer weights rearranged for inference only.

    Activations have shape (tiles, features, tokens). Everything added to them is pre-centered,
    and an extra last feature carries the biases, so layer norm reduces to scaling.
    """

    def __init__(
        self, shape: TransformerConfig, parts: list[np.ndarray], prior: np.ndarray
    ):
        embeddings, *layers, final_norm, w_softmax = parts
        self._shape = shape
        self._prior = prior
        width = shape.width
        centering = np.pad(_centering_matrix(width, prior.dtype), ((0, 1), (0, 0)))
        self._ids, self._positions = np.split(
            embeddings @ centering.T, [-shape.context]
        )
        self._layers = []
        for attention, feed_forward in zip(layers[::2], layers[1::2], strict=True):
            w_qkv = _fold_norm_into_projection(attention[2:-width], attention[:2])
            w_qkv[:width] *= math.sqrt(shape.heads / width)
            w_in, w_out = feed_forward[2:].reshape(2, -1, width)
            self._layers += [
                (
                    w_qkv,
                    partial(self._attend, shape=shape),
                    centering @ attention[-width:],
                ),
                (
                    _fold_norm_into_projection(w_in, feed_forward[:2]),
                    self._rectify,
                    centering @ w_out.T,
                ),
            ]
        w_group, w_member = np.split(
            _fold_norm_into_projection(w_softmax, final_norm), [len(prior)]
        )
        self._vectors = [
            np.vstack([w_group, w]) for w in np.split(w_member, len(prior))
        ]

    @staticmethod
    def _attend(qkv: np.ndarray, shape: TransformerConfig) -> np.ndarray:
        (num_tiles, _, tile_size), heads, context = (
            qkv.shape,
            shape.heads,
            shape.context,
        )

        def by_window(array: np.ndarray) -> np.ndarray:
            return array.reshape(
                num_tiles, heads, -1, _WINDOWS_PER_TILE, context
            ).swapaxes(2, 3)

        queries, keys, values = qkv.reshape(
            num_tiles, 3, heads, -1, tile_size
        ).swapaxes(0, 1)
        scores = np.empty((num_tiles, heads, context, tile_size), keys.dtype)
        attended = np.empty_like(values)
        np.matmul(by_window(keys).mT, by_window(queries), out=by_window(scores))
        _exp2_in_place(scores)
        scores *= _causal_mask(context, _WINDOWS_PER_TILE, scores.dtype)
        np.matmul(by_window(values), by_window(scores), out=by_window(attended))
        attended *= 1 / (np.ones((1, context), scores.dtype) @ scores)
        return attended.reshape(num_tiles, -1, tile_size)

    @staticmethod
    def _rectify(hidden: np.ndarray) -> np.ndarray:
        return np.maximum(hidden, np.zeros(hidden.shape[1:], hidden.dtype), out=hidden)

    def states(self, inputs: np.ndarray) -> np.ndarray:
        """Return the normalized final hidden states as (tokens, features), padded to full tiles."""
        inputs = np.pad(inputs, ((0, -len(inputs) % _WINDOWS_PER_TILE), (0, 0)))
        tile_size = _WINDOWS_PER_TILE * self._shape.context
        num_features = self._shape.width + 1
        states = np.empty((*inputs.shape, num_features), self._ids.dtype)
        for start in range(0, len(inputs), _WINDOWS_PER_BATCH):
            rows = slice(start, start + _WINDOWS_PER_BATCH)
            x = self._ids.take(inputs[rows], axis=0)
            x += self._positions
            x = x.reshape(-1, tile_size, num_features).mT.copy()
            for w_in, layer, w_out in self._layers:
                x += w_out @ layer(w_in @ _normalize_tiles(x))
            states[rows].reshape(-1, tile_size, num_features)[:] = _normalize_tiles(
                x
            ).mT
        return states.reshape(-1, num_features)

    def softmax(
        self, states: np.ndarray, token_idx: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each token's class. `token_idx` selects rows of `states`."""
        (num_groups, group_size), group_prior = self._prior.shape, self._prior.sum(
            axis=1
        )
        group_ids = classes // group_size
        probs = np.empty(len(classes))
        order = np.argsort(
            group_ids.astype(np.min_scalar_type(num_groups)), kind="stable"
        )
        for group_id, indices in enumerate(
            RaggedArray(order, lengths_to_offsets(np.bincount(group_ids))).rows()
        ):
            for start in range(0, len(indices), _TOKENS_PER_BATCH):
                batch = indices[start : start + _TOKENS_PER_BATCH]
                x = states.take(token_idx.take(batch), axis=0).T.copy()
                scores = _exp2_in_place(self._vectors[group_id] @ x)
                group_scores = scores[:num_groups]
                member_scores = scores[num_groups:]
                targets = (classes.take(batch) - group_id * group_size) * len(
                    batch
                ) + np.arange(len(batch))
                member_probs = member_scores.take(targets) / (
                    self._prior[group_id] @ member_scores
                )
                probs[batch] = (
                    group_scores[group_id] / (group_prior @ group_scores)
                ).astype(np.float64) * member_probs
        return probs * group_prior.take(group_ids) * self._prior.take(classes)


class Transformer:
    """A transformer stored as one weight matrix: a row per token id, then the shared rows.

    The shared rows hold the position embeddings, the layers in order, and the softmax weights.
    Before training, class probabilities follow `token_frequencies`, or are uniform if omitted.
    """

    def __init__(
        self,
        shape: TransformerConfig,
        token_classes: np.ndarray,
        dtype: type = np.float32,
        token_frequencies: np.ndarray | None = None,
    ):
        self.shape = shape
        self.class_of = token_classes
        self.ids = len(token_classes)
        group_size = math.isqrt(shape.classes - 1) + 1
        prior = np.ones(shape.classes)
        if token_frequencies is not None:
            prior = (
                np.bincount(token_classes, token_frequencies, shape.classes)
                / token_frequencies.sum()
            )
        self._prior = (
            np.pad(prior, (0, -len(prior) % group_size))
            .reshape(-1, group_size)
            .astype(dtype)
        )

        block = [
            (
                partial(_residual_block, partial(_self_attention, shape=shape)),
                2 + 4 * shape.width,
            ),
            (
                partial(_residual_block, _feed_forward),
                2 + 2 * shape.expansion * shape.width,
            ),
        ]
        layers, sizes = zip(*block * shape.layers, (_layer_norm, 2), strict=True)
        starts = self.ids + shape.context + lengths_to_offsets(sizes)
        self._layers = list(zip(layers, map(slice, starts, starts[1:]), strict=True))
        self._output = slice(starts[-1], None)

        num_rows = starts[-1] + len(self._prior) + self._prior.size
        rng = np.random.default_rng(shape.seed)
        self.weights = 0.12 * rng.standard_normal((num_rows, shape.width), dtype)
        self.weights[starts[:-1]], self.weights[starts[:-1] + 1] = 1, 0
        self.weights[self._output] = 0
        self._squares = np.full(num_rows, _INITIAL_SQUARED_GRADIENTS, dtype)

    def _forward(self, batch: ContextWindows) -> tuple[np.ndarray, list[_BackwardFn]]:
        """Return each position's target class probability and the layers' backward functions."""
        x = self.weights.take(batch.inputs, axis=0)
        x += self.weights[self.ids : self.ids + self.shape.context]
        x = np.ascontiguousarray(x.reshape(-1, self.shape.width).T)
        backward_fns = []
        for layer, rows in self._layers:
            x, backward = layer(x, self.weights[rows])
            backward_fns.append(backward)
        classes = self.class_of.take(batch.targets).ravel()
        probs, backward = _hierarchical_softmax(
            x, self.weights[self._output], self._prior, classes
        )
        return probs, [*backward_fns, backward]

    def class_probabilities(self, batch: ContextWindows) -> np.ndarray:
        """Return the probability of each unmasked token's class, given the preceding tokens."""
        slices = [
            slice(self.ids + self.shape.context),
            *(rows for _, rows in self._layers),
        ]
        weights = [self.weights[rows] for rows in (*slices, self._output)]
        model = _InferenceModel(self.shape, weights, self._prior)
        probs = [np.empty(0)]
        for start in range(0, len(batch.inputs), _WINDOWS_PER_SORT):
            inputs, targets, loss_mask = batch.take(
                slice(start, start + _WINDOWS_PER_SORT)
            )
            classes = self.class_of.take(targets[loss_mask])
            probs.append(
                model.softmax(model.states(inputs), np.flatnonzero(loss_mask), classes)
            )
        return np.concatenate(probs)

    def gradient(self, batch: ContextWindows) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the unmasked tokens' loss in bits, as (rows, values)."""
        d_x, layer_grads = batch.counted.ravel(), []
        for backward in reversed(self._forward(batch)[1]):
            d_x, d_weights = backward(d_x)
            layer_grads.append(d_weights)

        is_present = np.zeros(self.ids, bool)
        is_present[batch.inputs] = True
        ids = np.flatnonzero(is_present)
        id_to_index = np.empty(self.ids, np.intp)
        id_to_index[ids] = np.arange(len(ids))
        indices = id_to_index.take(batch.inputs).ravel()
        grads = [
            np.array([np.bincount(indices, feature) for feature in d_x], d_x.dtype).T,
            np.einsum("fwp->pf", d_x.reshape(-1, *batch.inputs.shape)),
            *reversed(layer_grads),
        ]
        return np.append(ids, np.arange(self.ids, len(self.weights))), np.vstack(grads)

    def learn(self, texts: RaggedArray) -> None:
        """Train for one epoch over the texts using row-wise Adagrad."""
        config = self.shape
        batch = build_context_windows(texts, config.context, config.context)
        num_steps = -(-len(batch.inputs) // config.windows_per_step)
        for step in range(num_steps):
            # Taking every n-th window mixes many texts into each step.
            rows, gradient = self.gradient(batch.take(slice(step, None, num_steps)))
            accumulator = (
                self._squares[rows]
                + np.einsum("ij,ij->i", gradient, gradient) / config.width
            )
            self._squares[rows] = accumulator
            gradient *= (config.learning_rate / np.sqrt(accumulator))[:, None]
            self.weights[rows] = self.weights.take(rows, axis=0) - gradient
