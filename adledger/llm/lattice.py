"""SentencePiece vocabulary and the lattice of all segmentations of a text into its pieces."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from adledger.llm.arrays import (
    RaggedArray,
    to_binary_array,
    lengths_to_offsets,
    strings_to_bytes,
    to_numpy,
)

# Byte length of a UTF-8 character, indexed by its leading byte; 0 for continuation bytes.
_UTF8_CHAR_LENGTHS = np.repeat(np.uint8([1, 0, 2, 3, 4]), [128, 64, 32, 16, 16])

# Zipf-Mandelbrot rank shift, which keeps the top few pieces from taking all the probability mass.
_RANK_SHIFT = 10


class PieceVocabulary:
    """A SentencePiece vocabulary with byte fallback, stored as a unigram distribution and a trie.

    A unigram model's scores are log probabilities. A BPE model's are only ranks, so its pieces
    are assigned Zipf probabilities in vocabulary order. Texts are encoded without the model's
    normalization, so decoding is lossless.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        all_ids = list(range(processor.vocab_size()))
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if not all(processor.is_byte(self.byte_ids.tolist())):
            raise ValueError("the SentencePiece model must have byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = np.flatnonzero(
            ~np.any([check(all_ids) for check in special_checks], axis=0)
        )
        self.prefix = (
            b" " if processor.encode("a", out_type=str)[0].startswith("▁") else b""
        )

        surfaces = [b""] * len(all_ids)
        for piece_id, piece in zip(
            normal_ids, processor.id_to_piece(normal_ids.tolist()), strict=True
        ):
            surfaces[piece_id] = piece.replace("▁", " ").encode()
        self._index({surfaces[piece_id]: piece_id for piece_id in normal_ids.tolist()})
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[processor.unk_id()] = "\N{REPLACEMENT CHARACTER}".encode()
        self.unknown_id = processor.unk_id()
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.lengths = np.array([len(surface) for surface in surfaces], np.int32)

        scores = np.array(processor.get_score(normal_ids.tolist()))
        if (scores == scores.round()).all():
            zipf_weights = 1 / (np.arange(len(scores)) + _RANK_SHIFT)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.log_probabilities = np.full(len(all_ids), scores.min())
        self.log_probabilities[normal_ids] = scores

    def _index(self, surface_to_id: dict[bytes, int]) -> None:
        """Build the trie, rooted at state 0, and the table of byte pairs that a piece may span."""
        states = {b"": 0}
        for surface in surface_to_id:
            for end in range(1, len(surface) + 1):
                states.setdefault(surface[:end], len(states))
        self.piece_at = np.array(
            [surface_to_id.get(prefix, -1) for prefix in states], np.int32
        )
        self.next_state = np.zeros(256 * len(states), np.min_scalar_type(len(states)))
        self.joined = np.tile(_UTF8_CHAR_LENGTHS == 0, 256)
        for prefix, state in list(states.items())[1:]:
            self.next_state[256 * states[prefix[:-1]] + prefix[-1]] = state
            if len(prefix) > 1:
                self.joined[256 * prefix[-2] + prefix[-1]] = True

    def prefixed(self, texts: pa.Array) -> RaggedArray:
        """Return the bytes of each text, with the model's prefix prepended to non-empty texts."""
        text_bytes = strings_to_bytes(texts)
        needs_prefix = (text_bytes.lengths > 0) & bool(self.prefix)
        values = np.insert(
            text_bytes.values, text_bytes.offsets[:-1][needs_prefix], ord(" ")
        )
        return RaggedArray(
            values, lengths_to_offsets(text_bytes.lengths + needs_prefix)
        )

    def spell(self, ids: RaggedArray) -> pa.Array:
        """Decode rows of piece ids to bytes without stripping the prefix."""
        piece_bytes = strings_to_bytes(self.surfaces.take(ids.values))
        return to_binary_array(
            RaggedArray(piece_bytes.values, piece_bytes.offsets[ids.offsets])
        )


class Lattice:
    """All segmentations of a batch of texts, with probabilities raised to the power `alpha`.

    Texts are split into chunks at boundaries that no piece can span, about once per word, and
    identical chunks share their nodes. A node is a byte position in a chunk, and node 0 is the end
    of every chunk. A node's outgoing arcs range from `first_arc[node]` to `first_arc[node + 1]`.
    An arc's `cost` is the negative log probability of taking it from its source node,
    marginalized over all continuations.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: RaggedArray, alpha: float):
        data = texts.values
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joined.take(
            data[:-1].astype(np.uint16) * 256 + data[1:]
        )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded_chunks = to_binary_array(
            RaggedArray(data, boundaries)
        ).dictionary_encode()
        chunks = strings_to_bytes(encoded_chunks.dictionary)

        # Nodes are ordered by remaining bytes, so each level depends only on earlier levels.
        remaining = np.repeat(chunks.offsets[1:], chunks.lengths) - np.arange(
            len(chunks.values)
        )
        level_offsets = lengths_to_offsets(np.bincount(np.append(remaining, 0)))
        rank = np.argsort(np.argsort(-chunks.lengths, kind="stable"))
        nodes = (level_offsets[remaining] + np.repeat(rank, chunks.lengths)).astype(
            np.int32
        )

        self._connect(vocabulary, chunks.values, remaining, nodes)
        self._weigh(alpha * vocabulary.log_probabilities, level_offsets)
        self._chunk_starts = boundaries[:-1]
        self._chunk_nodes = nodes[chunks.offsets[:-1]].take(
            to_numpy(encoded_chunks.indices)
        )

    def _connect(
        self,
        vocabulary: PieceVocabulary,
        data: np.ndarray,
        remaining: np.ndarray,
        nodes: np.ndarray,
    ) -> None:
        """Build arcs by walking the trie from all positions at once, with byte fallback."""
        char_lengths = _UTF8_CHAR_LENGTHS.take(data)
        has_piece = np.zeros(len(data), bool)
        positions = np.flatnonzero(char_lengths)
        states = np.zeros(len(positions), np.intp)
        length = 0
        matches = []
        while len(positions):
            states = vocabulary.next_state.take(
                256 * states + data[length:].take(positions)
            )
            states = states.astype(np.intp)
            length = length + 1
            ids = vocabulary.piece_at.take(states)
            hits = np.flatnonzero(ids >= 0)
            starts = positions.take(hits)
            matches.append((starts, ids.take(hits), length))
            has_piece[starts[char_lengths.take(starts) == length]] = True
            active = np.flatnonzero((states > 0) & (remaining.take(positions) > length))
            positions = positions.take(active)
            states = states.take(active)
        fallback_positions = np.flatnonzero(~has_piece)
        matches.insert(
            0, (fallback_positions, vocabulary.byte_ids[data[fallback_positions]], 1)
        )

        source_nodes = [nodes.take(starts) for starts, _, _ in matches]
        self.first_arc = lengths_to_offsets(
            np.bincount(np.concatenate(source_nodes), minlength=len(data) + 1)
        )
        self.piece, self.target = np.empty((2, self.first_arc[-1]), np.int32)
        # Put longer pieces first: they are more likely, so sampling usually stops at the first arc.
        write_offsets = self.first_arc[1:].copy()
        next_nodes = np.where(remaining > 1, np.roll(nodes, -1), 0)
        for sources, (starts, ids, length) in zip(source_nodes, matches, strict=True):
            write_offsets[sources] = arcs = write_offsets.take(sources) - 1
            self.piece[arcs], self.target[arcs] = ids, next_nodes[length - 1 :].take(
                starts
            )
        self.length = vocabulary.lengths.take(self.piece)

    def _weigh(self, log_weights: np.ndarray, level_offsets: np.ndarray) -> None:
        """Run the backward pass, summing the weights of all paths from each node to its chunk's end."""
        self.cost, self._chance = np.empty((2, len(self.piece)))
        backward_scores = np.zeros(level_offsets[-1])
        for start, end in pairwise(level_offsets[1:].tolist()):
            bounds = self.first_arc[start : end + 1]
            arcs = slice(bounds[0], bounds[-1])
            arc_offsets = bounds[:-1] - bounds[0]
            out_degrees = np.diff(bounds)
            arc_scores = log_weights.take(self.piece[arcs]) + backward_scores.take(
                self.target[arcs]
            )
            max_scores = np.maximum.reduceat(arc_scores, arc_offsets)
            exp_sums = np.add.reduceat(
                np.exp(arc_scores - max_scores.repeat(out_degrees)), arc_offsets
            )
            backward_scores[start:end] = max_scores + np.log(exp_sums)
            self.cost[arcs] = (
                backward_scores[start:end].repeat(out_degrees) - arc_scores
            )
        np.exp(-self.cost, out=self._chance)
        # Each node's last arc absorbs any probability mass left over from rounding error.
        self._chance[self.first_arc[2:] - 1] = np.inf

    def arcs_beside(self, arc: int) -> list[int]:
        """Return the other arcs with the same source node."""
        node = int(self.first_arc.searchsorted(arc, "right")) - 1
        return [
            sibling
            for sibling in range(*self.first_arc[node : node + 2])
            if sibling != arc
        ]

    def draw_arc(self, node: int, random_value: float) -> int:
        """Sample an outgoing arc of `node` using a uniform random number."""
        arc = int(self.first_arc[node])
        while (random_value := random_value - self._chance[arc]) >= 0:
            arc += 1
        return arc

    def dive(self, random_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path through all texts, returning the arcs' starting byte offsets and the arcs.

        `random_values` holds one uniform random number per byte. Sampling is vectorized across chunks.
        """
        sampled_arcs = np.full(len(random_values), -1, np.int32)
        positions = self._chunk_starts
        nodes = self._chunk_nodes
        while len(positions):
            arcs = self.first_arc.take(nodes)
            residuals = random_values.take(positions) - self._chance.take(arcs)
            pending = np.flatnonzero(residuals >= 0)
            residuals = residuals.take(pending)
            while len(pending):
                arcs[pending] = next_arcs = arcs.take(pending) + 1
                residuals -= self._chance.take(next_arcs)
                still_pending = np.flatnonzero(residuals >= 0)
                pending = pending.take(still_pending)
                residuals = residuals.take(still_pending)
            sampled_arcs[positions] = arcs
            nodes = self.target.take(arcs)
            active = np.flatnonzero(nodes)
            positions = positions.take(active) + self.length.take(arcs.take(active))
            nodes = nodes.take(active)
        starts = np.flatnonzero(sampled_arcs >= 0)
        return starts, sampled_arcs.take(starts)
