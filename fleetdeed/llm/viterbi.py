"""SentencePiece segmentation of character streams using a streaming Viterbi search.

The search keeps the best path to each boundary in a sliding window as long as the longest piece.
Once all surviving paths converge on one boundary, the pieces before it are final: they are
committed and their state is released. Multiple streams advance in lockstep, one character at a
time, so that every operation is vectorized across streams.

A unigram model scores a path by its pieces' log probabilities. A BPE model has merge ranks instead,
and summing those would give a different segmentation than the model was trained with. However, a
sequence is a text's BPE encoding if and only if each adjacent pair is the encoding of its own
characters. Transitions between such pairs therefore score 0 and all others score -inf, leaving the
BPE encoding as the only valid path.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice, pairwise
from math import inf

import numpy as np
import pandas as pd

NO_PIECE = -1

# The trie root (empty string). It is the start state and also represents unknown characters.
_ROOT = 0
_NUM_CODE_POINTS = 0x110000
# Log-probability penalty for an unknown character, relative to a unigram model's rarest piece.
_UNKNOWN_PENALTY = 10.0
_MAX_TABLE_ENTRIES = 1 << 19
# With fewer active streams than this, vectorization is slower than decoding each one separately.
_MIN_VECTORIZED_STREAMS = 64

# In single-stream decoding, a boundary is a list of its position and its best path's score, last
# piece and backpointer.
_POSITION, _SCORE, _PIECE, _BACK = range(4)


class _MemoTable(dict):
    """Lazily populated cache for a function of integer keys."""

    def __init__(self, function: Callable[[int], float], dtype: type):
        super().__init__()
        self._function, self._dtype = function, dtype

    def __missing__(self, key: int) -> float:
        if len(self) >= _MAX_TABLE_ENTRIES:
            self.clear()
        self[key] = value = self._function(key)
        return value

    def take(self, keys: np.ndarray) -> np.ndarray:
        inverse, unique_keys = pd.factorize(keys)
        return np.fromiter(map(self.__getitem__, unique_keys.tolist()), self._dtype)[
            inverse
        ]


class StreamingViterbi:
    """Viterbi decoder for a model's pieces and their `scores`, which are merge ranks if `is_bpe`.

    Pieces are identified by index into `nodes`, which lists all pieces, prefixes and characters.
    Any single character can be a piece, even if it is out of vocabulary.
    """

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        prefixes = {
            piece[:length] for piece in scores for length in range(len(piece) + 1)
        }
        self.nodes = sorted(prefixes.union(*scores))
        self._number = {text: node for node, text in enumerate(self.nodes)}
        self._scores = scores
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._window = max(map(len, scores))
        self._sizes = [max(len(text), 1) for text in self.nodes]
        # Suffix links: each node's longest suffix that is a piece, and its longest proper one.
        self._longest = [self._ending(text) if text else _ROOT for text in self.nodes]
        self._shorter = [self._ending(text[1:]) for text in self.nodes]
        self._moves = _MemoTable(self._move, np.int64)
        self._steps = _MemoTable(
            self._bpe_step if is_bpe else self._unigram_step, np.float64
        )

    def cut(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Segment concatenated streams, returning the piece ending at each position or `NO_PIECE`."""
        pieces_by_end = np.full(len(code_points), NO_PIECE, np.int32)
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        for start, length in zip(starts[:_MIN_VECTORIZED_STREAMS], lengths):
            for position, piece in self.follow(
                memoryview(code_points[start : start + length])
            ):
                pieces_by_end[start + position - 1] = piece
        self._advance_in_step(
            code_points,
            starts[_MIN_VECTORIZED_STREAMS:],
            lengths[_MIN_VECTORIZED_STREAMS:],
            pieces_by_end,
        )
        return pieces_by_end

    def follow(self, code_points: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Decode one stream, yielding each (end position, piece) on the best path once it is final.

        Convergence is checked once per window length. The remaining path is committed at the end.
        """
        window = deque([[0, 0.0, _ROOT, None]], self._window)
        node = _ROOT
        for position, code_point in enumerate(code_points, 1):
            node = self._moves[node * _NUM_CODE_POINTS + code_point]
            piece = self._longest[node]
            best = [position, -inf]
            while piece != NO_PIECE and best[_SCORE] != 0:
                prev = window[-self._sizes[piece]]
                score = (
                    prev[_SCORE] + self._steps[prev[_PIECE] * len(self.nodes) + piece]
                )
                if score > best[_SCORE]:
                    best = [position, score, piece, prev]
                piece = self._shorter[piece]
            window.append(best)
            if position % self._window == 0:
                survivors = islice(reversed(window), self._sizes[node] + 1)
                yield from _commit_path(_find_common_ancestor(survivors))
        yield from _commit_path(window[-1])

    def _advance_in_step(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        pieces_by_end: np.ndarray,
    ) -> None:
        """Run a vectorized `follow` on streams sorted longest first, writing to `pieces_by_end`."""
        sizes, longest, shorter = map(
            np.array, (self._sizes, self._longest, self._shorter)
        )
        scores = np.zeros((self._window, len(starts)))
        pieces = np.full(scores.shape, _ROOT, np.int32)
        backpointers = _Backpointers(starts, sizes, pieces_by_end)
        nodes = np.full(len(starts), _ROOT)
        for position in range(1, lengths.max(initial=0) + 1):
            streams = np.flatnonzero(lengths[: len(nodes)] >= position)
            offsets = starts[streams] + position - 1
            nodes = self._moves.take(
                nodes[streams] * _NUM_CODE_POINTS + code_points[offsets]
            )
            best_score = np.full(len(nodes), -inf)
            best_piece = nodes.copy()
            piece = longest[nodes]
            while len(streams):
                prev_index = (position - sizes[piece]) % self._window, streams
                pair_keys = (
                    pieces[prev_index].astype(np.int64) * len(self.nodes) + piece
                )
                score = scores[prev_index] + self._steps.take(pair_keys)
                is_better = score > best_score[streams]
                best_score[streams[is_better]], best_piece[streams[is_better]] = (
                    score[is_better],
                    piece[is_better],
                )
                is_unresolved = (shorter[piece] != NO_PIECE) & (score != 0)
                streams = streams[is_unresolved]
                piece = shorter[piece[is_unresolved]]
            current_index = position % self._window, slice(len(nodes))
            (
                scores[current_index],
                pieces[current_index],
                backpointers.pieces[offsets],
            ) = (best_score, best_piece, best_piece)
            if position % self._window == 0:
                backpointers.commit(backpointers.meeting_points(offsets, sizes[nodes]))
        backpointers.commit(starts + lengths - 1)

    def _ending(self, text: str) -> int:
        while len(text) > 1 and text not in self._scores:
            text = text[1:]
        return self._number[text] if text else NO_PIECE

    def _move(self, key: int) -> int:
        """Return the node for the longest suffix of a node's text plus the next code point."""
        node, code_point = divmod(key, _NUM_CODE_POINTS)
        text = self.nodes[node] + chr(code_point)
        while text not in self._number:
            text = text[1:]
        return self._number[text]

    def _unigram_step(self, pair_key: int) -> float:
        return self._scores.get(
            self.nodes[pair_key % len(self.nodes)], self._unknown_score
        )

    def _bpe_step(self, pair_key: int) -> float:
        """Return 0 if BPE merges (best rank, then leftmost) reproduce the two pieces, else -inf."""
        pieces = [
            self.nodes[node]
            for node in divmod(pair_key, len(self.nodes))
            if node != _ROOT
        ]
        symbols = list("".join(pieces))
        while ranks := [
            self._scores.get(left + right, -inf) for left, right in pairwise(symbols)
        ]:
            if (best_rank := max(ranks)) == -inf:
                break
            i = ranks.index(best_rank)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return 0.0 if symbols == pieces else -inf


class _Backpointers:
    """Uncommitted paths in vectorized decoding. A boundary is its preceding character's index."""

    def __init__(
        self, starts: np.ndarray, sizes: np.ndarray, pieces_by_end: np.ndarray
    ):
        self.pieces = np.zeros_like(pieces_by_end)
        self._committed = starts - 1
        self._sizes = sizes
        self._ends = pieces_by_end

    def meeting_points(
        self, boundaries: np.ndarray, lookback: np.ndarray
    ) -> np.ndarray:
        """Find where the paths to all boundaries within `lookback` converge, per active stream."""
        paths = boundaries - np.minimum(
            np.arange(lookback.max() + 1)[:, None], lookback
        )
        while (is_ahead := paths > paths.min(axis=0)).any():
            paths[is_ahead] -= self._sizes[self.pieces[paths[is_ahead]]]
        return paths[0]

    def commit(self, boundaries: np.ndarray) -> None:
        """Commit the pending paths up to `boundaries` for the first `len(boundaries)` streams."""
        current = boundaries
        stop = self._committed[: len(boundaries)]
        while (is_uncommitted := current > stop).any():
            current = current[is_uncommitted]
            stop = stop[is_uncommitted]
            self._ends[current] = self.pieces[current]
            current = current - self._sizes[self.pieces[current]]
        self._committed[: len(boundaries)] = boundaries


def _find_common_ancestor(boundaries: Iterable[list]) -> list:
    """Return the latest boundary shared by the paths to all `boundaries`."""
    paths = {boundary[_POSITION]: boundary for boundary in boundaries}
    while len(paths) > 1:
        prev = paths.pop(max(paths))[_BACK]
        paths[prev[_POSITION]] = prev
    return paths.popitem()[1]


def _commit_path(boundary: list) -> Iterator[tuple[int, int]]:
    """Return the steps from the last commit to `boundary`, and make it the new start of all paths."""
    steps, current = [], boundary
    while current[_BACK]:
        steps.append((current[_POSITION], current[_PIECE]))
        current = current[_BACK]
    boundary[_BACK] = None
    return reversed(steps)
