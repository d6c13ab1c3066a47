"""Sample subword segmentations from a piece lattice by forward filtering and backward sampling (Kudo, 2018).

Text is split into *segments* between adjacent bytes that no piece spans, mostly at word starts. Segments
are independent, so the lattice is built once per distinct segment and processing is vectorised across them.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from riskframe.errors import ConfigError
from riskframe.llm.vocabulary import PieceVocabulary

_BLOCK_BYTES = 2**20 + 2**18
_RANDOM_BITS = 32


class _LatticeEdges(NamedTuple):
    """Piece occurrences as parallel arrays of last byte positions and piece ids."""

    last: np.ndarray
    piece: np.ndarray


class PieceSampler:
    """Samples a segmentation in proportion to the product of its piece probabilities raised to ``alpha``."""

    def __init__(self, vocabulary: PieceVocabulary, alpha: float):
        if len(vocabulary.byte_ids) != 256:
            raise ConfigError("lossless encoding needs a model with byte fallback")
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self._lengths = np.array([len(text) for text in vocabulary.texts], np.int32)
        self._weights = np.full(
            len(vocabulary.texts), alpha * min(vocabulary.log_probabilities.values())
        )
        self._is_character = np.zeros(len(vocabulary.texts), bool)
        self._joined = np.zeros((256, 256), bool)
        # A trie node's id is its index in ``transitions`` plus one; each key packs the parent node and a byte.
        transitions: dict[int, int] = {}
        piece_id_by_node = {}
        for piece_id, log_probability in vocabulary.log_probabilities.items():
            text, node = vocabulary.texts[piece_id], 0
            for byte in text:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            piece_id_by_node[node] = piece_id
            self._weights[piece_id] = alpha * log_probability
            self._is_character[piece_id] = len(text.decode()) == 1
            self._joined[list(text[:-1]), list(text[1:])] = True
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self._completed = np.array(
            [piece_id_by_node.get(node, -1) for node in range(len(transitions) + 1)],
            np.int32,
        )

    def encode(self, texts: list[bytes], seeds: np.ndarray) -> pa.ListArray:
        """Encode texts as piece ids, adding a leading space. Each draw depends only on seed and byte position."""
        prefixed = [text and b" " + text for text in texts]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        text_offsets = np.cumsum([0, *map(len, prefixed)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        # Adding a byte's position in ``data`` to its counter base gives the seed plus its position within its text.
        counter_bases = np.repeat(
            seeds - text_offsets[:-1],
            np.diff(np.searchsorted(segment_offsets, text_offsets)),
        )

        sampled_ids = np.full(len(data), -1, np.int32)
        block_bounds = np.unique(
            np.searchsorted(
                segment_offsets, [*range(0, len(data), _BLOCK_BYTES), len(data)]
            )
        )
        for start, end in pairwise(block_bounds):
            self._sample(
                data,
                segment_offsets[start : end + 1],
                counter_bases[start:end],
                sampled_ids,
            )
        ends = np.flatnonzero(sampled_ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, text_offsets).astype(np.int32), sampled_ids[ends]
        )

    def _sample(
        self,
        data: np.ndarray,
        segment_offsets: np.ndarray,
        counter_bases: np.ndarray,
        sampled_ids: np.ndarray,
    ) -> None:
        """Sample each segment backwards, writing each piece id to ``sampled_ids`` at its last byte position."""
        buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(counter_bases), buffers
        ).dictionary_encode()
        _, offsets, values = segments.dictionary.buffers()
        distinct_offsets = np.frombuffer(
            offsets, np.int64, len(segments.dictionary) + 1
        )
        distinct_data = np.frombuffer(values, np.uint8, distinct_offsets[-1])
        depths = np.arange(len(distinct_data)) - np.repeat(
            distinct_offsets[:-1], np.diff(distinct_offsets)
        )
        first_edges, edge_piece_ids, cdf = self._filter(
            self._edges(distinct_data, depths), depths
        )

        positions, remaining = segment_offsets[1:] - 1, np.diff(segment_offsets)
        nodes = distinct_offsets[1:].take(segments.indices.to_numpy()) - 1
        while len(positions):
            draws = _splitmix64_uniform(counter_bases + positions)
            edge_indices = first_edges.take(nodes)
            pending = np.flatnonzero(draws >= cdf.take(edge_indices))
            while len(pending):
                edge_indices[pending] += 1
                pending = pending[draws[pending] >= cdf.take(edge_indices[pending])]
            sampled_ids[positions] = piece_ids = edge_piece_ids.take(edge_indices)
            lengths = self._lengths.take(piece_ids)
            active = np.flatnonzero(remaining > lengths)
            positions, remaining, nodes = (
                (array - lengths).take(active)
                for array in (positions, remaining, nodes)
            )
            counter_bases = counter_bases.take(active)

    def _edges(self, data: np.ndarray, depths: np.ndarray) -> _LatticeEdges:
        """Find all pieces within segments, longest first. Out-of-vocabulary characters use byte fallback."""
        has_next_byte = np.append(depths[1:] > 0, False)
        has_char_piece = np.zeros(len(data), bool)
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        edges_by_length = []
        while len(ends):
            nodes = self._steps.get_indexer(nodes << 8 | data.take(ends)) + 1
            piece_ids = self._completed.take(nodes)
            matched = np.flatnonzero(piece_ids >= 0)
            edges_by_length.append(
                _LatticeEdges(
                    ends.take(matched).astype(np.int32), piece_ids.take(matched)
                )
            )
            char_ends = edges_by_length[-1].last[
                self._is_character.take(edges_by_length[-1].piece)
            ]
            for offset in range(len(edges_by_length)):
                has_char_piece[char_ends - offset] = True
            active = np.flatnonzero((nodes > 0) & has_next_byte.take(ends))
            ends = ends.take(active) + 1
            nodes = nodes.take(active)
        fallback_positions = np.flatnonzero(~has_char_piece).astype(np.int32)
        fallback_edges = _LatticeEdges(
            fallback_positions, self._byte_ids[data[fallback_positions]]
        )
        return _LatticeEdges(
            *map(
                np.concatenate,
                zip(*reversed(edges_by_length), fallback_edges, strict=True),
            )
        )

    def _filter(
        self, edges: _LatticeEdges, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass and return each position's first edge, plus each edge's piece id and CDF value.

        Probabilities are accumulated as integers so that they do not depend on the other texts in the batch.
        """
        by_depth = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        ranks = np.empty(len(depths), np.int64)
        ranks[by_depth] = np.arange(len(depths))
        edge_order = np.sort(
            ranks.take(edges.last) << 32 | np.arange(len(edges.last))
        ) & (2**32 - 1)
        ends = edges.last.take(edge_order)
        piece_ids = edges.piece.take(edge_order)
        edge_offsets = np.flatnonzero(np.diff(ends, prepend=-1, append=-1))
        nodes = ends.take(edge_offsets[:-1])
        in_degrees = np.diff(edge_offsets)
        node_depths = depths.take(nodes)

        log_mass = np.zeros(len(depths))
        cdf = np.empty(len(ends), np.int64)
        for low, high in pairwise(
            np.flatnonzero(np.diff(node_depths, prepend=-1, append=-1))
        ):
            level = slice(edge_offsets[low], edge_offsets[high])
            starts = edge_offsets[low:high] - edge_offsets[low]
            sizes = in_degrees[low:high]
            lengths = self._lengths.take(piece_ids[level])
            prefix_log_mass = log_mass.take(ends[level] - lengths) * (
                lengths <= node_depths[low]
            )
            scores = prefix_log_mass + self._weights.take(piece_ids[level])
            max_scores = np.maximum.reduceat(scores, starts)
            masses = np.exp(scores - np.repeat(max_scores, sizes))
            totals = np.add.reduceat(masses, starts)
            log_mass[nodes[low:high]] = max_scores + np.log(totals)
            # Round up so that each position's edges cover the full range of random draws.
            scaled_probs = np.ceil(
                masses * np.repeat(2.0**_RANDOM_BITS / totals, sizes)
            ).astype(np.int64)
            cumulative = np.cumsum(scaled_probs)
            cdf[level] = cumulative - np.repeat(
                (cumulative - scaled_probs).take(starts), sizes
            )

        first_edges = np.zeros(len(depths), np.int64)
        first_edges[nodes] = edge_offsets[:-1]
        return first_edges, piece_ids, cdf


def _splitmix64_uniform(counters: np.ndarray) -> np.ndarray:
    """Return a uniform integer in ``[0, 2 ** _RANDOM_BITS)`` for each counter, using SplitMix64."""
    state = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return (state >> (64 - _RANDOM_BITS)).view(np.int64)
