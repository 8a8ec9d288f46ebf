"""Segmentation lattices for a SentencePiece vocabulary, with Viterbi and n-best search.

Strings are UTF-8 bytes with a space in place of the word boundary marker. Scores are integers, so ties are exact.
"""

from bisect import insort
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from smeltery.llm.arrays import ragged_indices, unpack

WORD_BOUNDARY_MARKER = "▁"
SCORE_SCALE = 10**6
NO_ALTERNATIVE = 2**62
# Byte fallback scores this much lower than the rarest piece, matching SentencePiece's penalty for unknown pieces.
_BYTE_PENALTY = 10


class Vocabulary:
    """The pieces of a byte-fallback model: their bytes (`spellings`), log probabilities (`scores`) and a trie.

    A unigram model stores log probabilities. A BPE model stores merge ranks, which are converted using Zipf's law.
    """

    def __init__(self, model_proto: bytes) -> None:
        self.model = model = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = {
            piece_id: model.id_to_piece(piece_id)
            .replace(WORD_BOUNDARY_MARKER, " ")
            .encode()
            for piece_id in ids
        }
        if not model.is_byte(int(self.byte_ids[0])) or any(
            b" " in piece.lstrip(b" ") for piece in pieces.values()
        ):
            raise ValueError(
                "the model must have byte fallback, and no piece may span two words"
            )
        id_to_bytes = pieces | {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(model))],
            pa.large_binary(),
        )

        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if np.all(scores == np.round(scores)):
            zipf = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf / zipf.sum())
        self.scores = np.full(
            len(model), round((scores.min() - _BYTE_PENALTY) * SCORE_SCALE)
        )
        self.scores[ids] = np.round(scores * SCORE_SCALE)

        # Trie transitions are keyed by parent node and byte. A node's id is its incoming transition's index plus one.
        transitions, node_to_piece = {}, {}
        for piece_id, piece in pieces.items():
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            node_to_piece[node] = piece_id
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [node_to_piece.get(node, -1) for node in range(len(transitions) + 1)]
        )

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of every piece in `data` that ends at or before `limits[start]`.

        Characters without a piece of their own fall back to bytes, so every string has a segmentation.
        """
        char_idx = np.cumsum((data & 0xC0) != 0x80) - 1
        char_lengths = np.bincount(char_idx)
        is_piece = np.zeros(len(char_lengths), bool)
        results = []
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        while len(start):
            length = len(results) + 1
            node = self._steps.get_indexer(node << 8 | data[start + length - 1]) + 1
            piece_ids = self._piece_at[node]
            match_starts = start[piece_ids >= 0]
            results.append(
                (
                    match_starts,
                    np.full(len(match_starts), length),
                    piece_ids[piece_ids >= 0],
                )
            )
            is_piece[
                char_idx[match_starts][char_lengths[char_idx[match_starts]] == length]
            ] = True
            active = np.flatnonzero((node > 0) & (start + length < limits[start]))
            start, node = start[active], node[active]
        fallback_starts = np.flatnonzero(~is_piece[char_idx])
        results.append(
            (
                fallback_starts,
                np.full(len(fallback_starts), 1),
                self.byte_ids[data[fallback_starts]],
            )
        )
        return tuple(np.concatenate(column) for column in zip(*results))


class Lattice:
    """Segmentation lattices for a batch of strings. A string has one node before each byte and one after the last.

    The constructor runs the Viterbi forward pass on all strings at once. `forward` is the best score up to each node.
    """

    def __init__(self, vocabulary: Vocabulary, strings: pa.Array) -> None:
        data, bounds = unpack(strings)
        string_idx, pos = ragged_indices(np.diff(bounds))
        start, length, piece_ids = vocabulary.matches(data, bounds[1:][string_idx])
        self._first_nodes = bounds[:-1] + np.arange(len(strings))
        self._last_nodes = bounds[1:] + np.arange(len(strings))
        source = start + string_idx[start]
        by_target = np.argsort(source + length, kind="stable")
        start = start[by_target]
        length = length[by_target]
        self._source = source[by_target]
        self._piece = piece_ids[by_target]
        self._target, self._score = (
            self._source + length,
            vocabulary.scores[self._piece],
        )
        self._edges_into = np.cumsum(
            np.bincount(self._target + 1, minlength=len(data) + len(strings) + 1)
        )

        self.forward = np.full(len(data) + len(strings), -NO_ALTERNATIVE)
        self.forward[self._first_nodes] = 0
        depth = pos[start] + length
        by_depth = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        for first, end in pairwise(np.cumsum(np.bincount(depth)).tolist()):
            edges = by_depth[first:end]
            np.maximum.at(
                self.forward,
                self._target[edges],
                self.forward[self._source[edges]] + self._score[edges],
            )

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each string's best-path ids, their bounds, and the margin over the runner-up (or `NO_ALTERNATIVE`)."""
        slack = self.forward[self._target] - self.forward[self._source] - self._score
        backpointers = np.zeros(len(self.forward), np.int64)
        np.maximum.at(
            backpointers, self._target[slack == 0], np.flatnonzero(slack == 0)
        )
        on_path = np.zeros(len(self.forward), bool)
        node, first = self._last_nodes, self._first_nodes
        while len(active := np.flatnonzero(node > first)):
            on_path[node[active]] = True
            node = self._source[backpointers[node[active]]]
            first = first[active]
        nodes = np.flatnonzero(on_path)
        slack[backpointers[nodes]] = NO_ALTERNATIVE
        alt_edges = np.flatnonzero(on_path[self._target])
        margins = np.full(len(self._last_nodes), NO_ALTERNATIVE)
        np.minimum.at(
            margins,
            np.searchsorted(self._last_nodes, self._target[alt_edges]),
            slack[alt_edges],
        )
        return (
            self._piece[backpointers[nodes]],
            np.append(np.searchsorted(nodes, self._first_nodes), len(nodes)),
            margins,
        )

    def paths(self, string_idx: int, num_paths: int) -> Iterator[list[tuple[int, int]]]:
        """Yield a string's top `num_paths` paths, best first, each as a list of (byte offset, piece id) pairs.

        Runs A* backwards from the end of the string, using the forward score of a partial path's current node as
        the heuristic. The heuristic is exact, so the frontier needs only one entry per remaining path.
        """
        first = int(self._first_nodes[string_idx])
        last = int(self._last_nodes[string_idx])
        # Expand the most recent of equally scored partial paths first, so that ties don't widen the search.
        tiebreaker = count(0, -1)
        frontier = [(-int(self.forward[last]), next(tiebreaker), last, 0, None)]
        while frontier and num_paths:
            _, _, node, suffix_score, suffix = frontier.pop(0)
            if node == first:
                path = []
                while suffix:
                    step, suffix = suffix
                    path.append(step)
                yield path
                num_paths -= 1
            for edge in range(
                self._edges_into.item(node), self._edges_into.item(node + 1)
            ):
                source = self._source.item(edge)
                score = suffix_score + self._score.item(edge)
                new_suffix = ((source - first, self._piece.item(edge)), suffix)
                insort(
                    frontier,
                    (
                        -self.forward.item(source) - score,
                        next(tiebreaker),
                        source,
                        score,
                        new_suffix,
                    ),
                )
            del frontier[num_paths:]
