"""SentencePiece vocabulary and segmentation lattice, with Viterbi and n-best path search."""

import heapq
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from shoptrail.llm import blocks
from shoptrail.llm.blocks import TextBlock

# Costs are negative log probabilities scaled to integers, so that sums and ties are exact.
UNITS_PER_NAT = 1000
UNREACHABLE = 1 << 60

_WORD_MARK = "▁"
_CODE_BITS = 21
_BOUNDARY = (1 << _CODE_BITS) - 1
_BYTE_PENALTY_NATS = 10

# An edge is a piece id or, for byte fallback, the negated UTF-8 length of the character.
_NO_EDGE = -5


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores as is, or convert BPE merge ranks using Zipf's law."""
    if np.any(scores != np.round(scores)):
        return scores
    weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(weights / weights.sum())


@dataclass(frozen=True)
class PieceVocabulary:
    """The vocabulary of a pretrained model with byte fallback, stored as arrays and a flat trie."""

    surfaces: pa.Array
    costs: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    longest: int
    # Transition n leads to trie node n + 1. Its key packs the parent node id and a code point.
    steps: pd.Index
    piece_of_step: np.ndarray
    # Per byte pair: whether it occurs in a piece, or its second byte is a UTF-8 continuation byte.
    inseparable: np.ndarray

    @classmethod
    def load(cls, path: Path) -> "PieceVocabulary":
        """Load the vocabulary from a SentencePiece ``.model`` file."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not model.is_byte(int(byte_ids[0])):
            raise ValueError(
                f"{path} has no byte pieces, so it cannot spell every text."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        pieces = {i: model.id_to_piece(i).replace(_WORD_MARK, " ") for i in ids}
        piece_bytes = {piece_id: piece.encode() for piece_id, piece in pieces.items()}

        costs = np.full(len(model) - _NO_EDGE, UNREACHABLE)
        scores = _log_probabilities(np.array([model.get_score(i) for i in ids]))
        costs[ids] = np.rint(-scores * UNITS_PER_NAT)
        byte_widths = np.arange(1, 5)
        costs[-byte_widths] = byte_widths * (
            costs[ids].max() + _BYTE_PENALTY_NATS * UNITS_PER_NAT
        )

        transitions, node_to_piece = {}, {}
        for piece_id, piece in pieces.items():
            node = 0
            for char in piece:
                node = transitions.setdefault(
                    node << _CODE_BITS | ord(char), len(transitions) + 1
                )
            node_to_piece[node] = piece_id
        inseparable = np.zeros((256, 256), bool)
        inseparable[:, 0x80:0xC0] = True
        for pair in {
            pair for piece in piece_bytes.values() for pair in itertools.pairwise(piece)
        }:
            inseparable[pair] = True

        piece_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids.tolist())
        }
        piece_bytes[model.unk_id()] = model.decode([model.unk_id()]).encode()
        return cls(
            surfaces=pa.array(
                [piece_bytes.get(i, b"") for i in range(len(model))], pa.large_binary()
            ),
            costs=costs,
            byte_ids=byte_ids,
            unknown_id=model.unk_id(),
            longest=max(map(len, pieces.values())),
            steps=pd.Index(list(transitions)),
            piece_of_step=np.array(
                [node_to_piece.get(n, _NO_EDGE) for n in transitions.values()], np.int32
            ),
            inseparable=inseparable.ravel(),
        )

    def cuts(self, block: TextBlock) -> np.ndarray:
        """Return offsets that no piece can span. Runs between them have independent lattices."""
        is_boundary = np.ones(len(block.data) + 1, bool)
        is_boundary[1:-1] = ~self.inseparable[
            block.data[:-1].astype(np.uint16) << 8 | block.data[1:]
        ]
        is_boundary[block.offsets] = True
        return np.flatnonzero(is_boundary)


class Lattice:
    """A segmentation lattice over many runs of text, with the forward Viterbi cost of every node.

    Each run has a head node followed by one node per character. ``edges[node, length - 1]`` is the
    piece of ``length`` characters that ends at the node.
    """

    def __init__(self, vocabulary: PieceVocabulary, runs: TextBlock) -> None:
        self.vocabulary, self.data = vocabulary, runs.data
        char_offsets = np.flatnonzero(runs.data & 0xC0 != 0x80)
        run_bounds = np.searchsorted(char_offsets, runs.offsets)
        code_points = np.frombuffer(
            runs.data.tobytes().decode().encode("utf-32-le"), "<i4"
        )
        self.codes = np.insert(code_points, run_bounds, _BOUNDARY)
        self.first_bytes = np.insert(char_offsets, run_bounds, runs.offsets)
        heads = run_bounds + np.arange(len(run_bounds))
        self.heads, self.tails = heads[:-1], heads[1:] - 1
        self._find_edges()
        self._sweep_forward()

    def _find_edges(self) -> None:
        """Populate ``edges`` with a vectorised trie traversal starting at every character."""
        self.edges = np.full(
            (len(self.codes), self.vocabulary.longest), _NO_EDGE, np.int32
        )
        ends = np.flatnonzero(self.codes != _BOUNDARY)
        self.edges[ends, 0] = self.first_bytes[ends] - self.first_bytes[ends + 1]
        transitions = np.full(len(ends), -1)
        for column in range(self.vocabulary.longest):
            transitions = self.vocabulary.steps.get_indexer(
                (transitions + 1) << _CODE_BITS | self.codes[ends]
            )
            active_idx = np.flatnonzero(transitions >= 0)
            transitions = transitions[active_idx]
            ends = ends[active_idx]
            piece_ids = self.vocabulary.piece_of_step[transitions]
            match_idx = np.flatnonzero(piece_ids != _NO_EDGE)
            self.edges[ends[match_idx], column] = piece_ids[match_idx]
            ends = ends + 1

    def _sweep_forward(self) -> None:
        """Run Viterbi on all runs. ``detour`` is the extra cost of a node's second-best path."""
        self.best, self.last_length = np.zeros((2, len(self.codes)), np.int64)
        self.detour = np.full(len(self.codes), UNREACHABLE)
        nodes, depth = self.heads + 1, 1
        while len(nodes := nodes[self.codes[nodes] != _BOUNDARY]):
            lengths = np.arange(1, min(depth, self.vocabulary.longest) + 1)[:, None]
            costs = self.best[nodes - lengths]
            costs += self.vocabulary.costs[self.edges[nodes, : len(lengths)].T]
            self.best[nodes] = min_cost = costs.min(axis=0)
            self.last_length[nodes] = length = ((costs == min_cost) * lengths).max(
                axis=0
            )
            costs[length - 1, np.arange(len(nodes))] = UNREACHABLE
            self.detour[nodes] = np.minimum(
                costs.min(axis=0) - min_cost, self.detour[nodes - length]
            )
            nodes, depth = nodes + 1, depth + 1

    def best_ids(self) -> pa.Array:
        """Return the piece ids of each run's lowest-cost path. Ties go to the longer last piece."""
        on_path = np.zeros(len(self.codes), bool)
        nodes = self.tails
        while len(nodes := nodes[self.codes[nodes] != _BOUNDARY]):
            on_path[nodes] = True
            nodes = nodes - self.last_length[nodes]
        nodes = np.flatnonzero(on_path)
        edges = self.edges[nodes, self.last_length[nodes] - 1]
        id_counts = np.maximum(-edges, 1)
        ids = np.repeat(edges, id_counts)
        fallback_offsets = np.repeat(
            self.first_bytes[nodes[edges < 0]], id_counts[edges < 0]
        )
        fallback_offsets += blocks.positions_within_runs(id_counts[edges < 0])
        ids[ids < 0] = self.vocabulary.byte_ids[self.data[fallback_offsets]]
        run_bounds = np.append(np.searchsorted(nodes, self.heads), len(nodes))
        return blocks.as_lists(ids, blocks.counts_to_offsets(id_counts)[run_bounds])

    def _incoming(self, node: int) -> list[tuple[int, int, int]]:
        """Return ``(source, edge, extra cost over the best path)`` for each edge into ``node``."""
        best_cost = self.best.item
        edge_cost = self.vocabulary.costs.item
        return [
            (
                node - length,
                edge,
                best_cost(node - length) + edge_cost(edge) - best_cost(node),
            )
            for length, edge in enumerate(self.edges[node].tolist(), start=1)
            if edge != _NO_EDGE
        ]

    def _departures(self, path: tuple | None) -> dict[int, list[int]]:
        """Map run index to piece ids where the linked-list ``path`` differs from the best path."""
        ids_by_run, changed_runs = {}, set()
        while path:
            run_idx, source, node, edge, path = path
            edge_ids = [edge] if edge >= 0 else self._byte_ids(node)
            ids_by_run.setdefault(run_idx, []).extend(edge_ids)
            if node - source != self.last_length.item(node):
                changed_runs.add(run_idx)
        return {
            run_idx: ids
            for run_idx, ids in ids_by_run.items()
            if run_idx in changed_runs
        }

    def _byte_ids(self, node: int) -> list[int]:
        return self.vocabulary.byte_ids[list(chr(self.codes[node]).encode())].tolist()

    def next_best(
        self, runs: Sequence[int]
    ) -> Iterator[tuple[int, dict[int, list[int]]]]:
        """Yield alternative paths through ``runs``, best first, as extra cost and ``_departures``.

        A* extends paths backward from the end. A node's forward cost is an exact heuristic, so
        paths are produced in order with no wasted expansions. Ties go to the node nearest the
        start, so that equal-cost paths do not multiply the work.
        """
        heads = self.heads[runs].tolist()
        tails = self.tails[runs].tolist()
        counter, incoming_cache = itertools.count(), {}
        heap = [(0, len(runs) - 1, tails[-1], next(counter), None)]
        while heap:
            extra_cost, run_idx, node, _, path = heapq.heappop(heap)
            if node == heads[run_idx]:
                if run_idx == 0:
                    if changes := self._departures(path):
                        yield extra_cost, changes
                    continue
                run_idx, node = run_idx - 1, tails[run_idx - 1]
            if node not in incoming_cache:
                incoming_cache[node] = self._incoming(node)
            for source, edge, delta in incoming_cache[node]:
                new_path = run_idx, source, node, edge, path
                heapq.heappush(
                    heap, (extra_cost + delta, run_idx, source, next(counter), new_path)
                )
