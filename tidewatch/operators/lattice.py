"""Executor-side segmentation: the lattice of candidate tokens for one Arrow batch, as NumPy arrays.

The texts of a batch are concatenated and every candidate token is an edge between two positions. A position
that no edge spans is a *cut point*: every segmentation passes through it. The short blocks between cut points
are independent, so each loop below is vectorized across all of them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_CODE_POINT_BITS = 21

# The trie's arcs, encoded as ``parent << 21 | code point``, and the index of the word ending at each arc, or -1.
Trie = tuple[pd.Index, np.ndarray]


class Edges(NamedTuple):
    """Candidate tokens as parallel arrays of start position, end position and word index (-1 if none)."""

    start: np.ndarray
    end: np.ndarray
    word: np.ndarray


def build_trie(words: list[str]) -> Trie:
    """Build a trie from distinct, non-empty words. Node 0 is the root, and arc ``i`` leads to node ``i + 1``."""
    arcs: dict[int, int] = {}
    terminal_arcs = []
    for word in words:
        node = 0
        for character in word:
            node = arcs.setdefault(
                node << _CODE_POINT_BITS | ord(character), len(arcs) + 1
            )
        terminal_arcs.append(node - 1)
    arc_to_word = np.full(len(arcs), -1)
    arc_to_word[terminal_arcs] = np.arange(len(words))
    return pd.Index(list(arcs), dtype="int64"), arc_to_word


def code_points_to_strings(code_points: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split code points at ``starts`` into an Arrow string array, without creating a Python string per element."""
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    offsets = pa.array(
        np.append(np.flatnonzero((data & 0xC0) != 0x80)[starts], len(data)), pa.int32()
    )
    return pa.StringArray.from_buffers(
        len(starts), offsets.buffers()[1], pa.py_buffer(data)
    )


def _concat_edges(parts: list[Edges]) -> Edges:
    return Edges(*map(np.concatenate, zip(*parts)))


def _accumulate_path_scores(
    combine: np.ufunc,
    source: np.ndarray,
    target: np.ndarray,
    score: np.ndarray,
    depth: np.ndarray,
):
    """For each position, combine the scores of all paths from the nearest cut point, ``depth`` before ``source``."""
    path_scores = np.full(
        max(source.max(initial=0), target.max(initial=0)) + 1, -np.inf
    )
    order = np.argsort(
        depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
    )
    for level, edges in enumerate(
        np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    ):
        combine.at(
            path_scores,
            target[edges],
            score[edges] + (path_scores[source[edges]] if level else 0),
        )
    return path_scores


class Lattice:
    """Candidate tokens for a batch of texts. Scores are indexed by word; the last is the out-of-vocabulary score."""

    def __init__(self, texts: pa.Array, trie: Trie):
        texts = texts.fill_null("")
        self._codes = np.frombuffer(
            "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
        )
        self._bounds = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64)]
        )
        self._row = np.repeat(np.arange(len(texts)), np.diff(self._bounds))
        self._positions = np.arange(len(self._codes))
        self._words = self._find_words(trie)

    def longest_cut(self) -> pa.Array:
        """Tokenize by forward maximum matching, falling back to an ASCII run and then a single character."""
        return self._tokens(self._longest_starts())

    def search_cut(self) -> pa.Array:
        """Return ``word``, ``start_at``, ``is_inner`` structs for longest-match tokens and subwords of matched words."""
        bounds = np.append(self._longest_starts(), len(self._codes))
        words = _concat_edges(self._words)
        token_index = np.searchsorted(bounds, words.start, side="right") - 1
        length = words.end - words.start
        is_inner = (
            (length > 1)
            & (length < np.diff(bounds)[token_index])
            & (words.end <= bounds[token_index + 1])
        )
        is_inner &= np.isin(bounds, words.start)[token_index]
        start = np.append(bounds[:-1], words.start[is_inner])
        end = np.append(bounds[1:], words.end[is_inner])
        order = np.lexsort((end, start))
        start, end = start[order], end[order]
        start_at = (start - self._bounds[self._row[start]]).astype(np.int32)
        fields = [self._spelled(start, end), start_at, order >= len(bounds) - 1]
        return self._by_text(
            start, pa.StructArray.from_arrays(fields, ["word", "start_at", "is_inner"])
        )

    def best_cut(self, scores: np.ndarray) -> pa.Array:
        """Return structs of ``best_score`` and ``tokens`` for the highest-scoring (Viterbi) segmentation."""
        edges = _concat_edges([self._characters(), self._ascii_runs(), *self._words])
        edge_scores = scores[edges.word]
        _, block_end = self._stretches(edges)
        backward = _accumulate_path_scores(
            np.maximum, edges.end, edges.start, edge_scores, block_end - edges.end
        )
        best_edges = np.flatnonzero(
            edge_scores + np.where(edges.end < block_end, backward[edges.end], 0)
            == backward[edges.start]
        )
        best_edge_at = np.empty_like(self._positions)
        best_edge_at[edges.start[best_edges]] = best_edges
        starts = self._walk(edges.end[best_edge_at])
        totals = np.bincount(
            self._row[starts],
            edge_scores[best_edge_at[starts]],
            minlength=len(self._bounds) - 1,
        )
        return pa.StructArray.from_arrays(
            [totals.astype(float), self._tokens(starts)], ["best_score", "tokens"]
        )

    def expected_uses(self, scores: np.ndarray, text_counts: np.ndarray) -> np.ndarray:
        """Compute expected word counts with the forward-backward algorithm. Each character must be a word."""
        edges = _concat_edges(self._words)
        edge_scores = scores[edges.word]
        block_start, block_end = self._stretches(edges)
        forward = _accumulate_path_scores(
            np.logaddexp, edges.start, edges.end, edge_scores, edges.start - block_start
        )
        backward = _accumulate_path_scores(
            np.logaddexp, edges.end, edges.start, edge_scores, block_end - edges.end
        )
        posterior = np.exp(
            np.where(edges.start > block_start, forward[edges.start], 0)
            + edge_scores
            + np.where(edges.end < block_end, backward[edges.end], 0)
            - backward[block_start]
        )
        return np.bincount(
            edges.word, posterior * text_counts[self._row[edges.start]]
        ).astype(float)

    def _find_words(self, trie: Trie) -> list[Edges]:
        """Find all occurrences of the trie's words, grouped by ascending length."""
        arcs, arc_to_word = trie
        remaining_chars = self._bounds[self._row + 1] - self._positions
        matches = []
        start = self._positions
        node = np.zeros_like(self._positions)
        while len(start) or not matches:
            length = len(matches) + 1
            arc = arcs.get_indexer(
                node << _CODE_POINT_BITS | self._codes[start + length - 1]
            )
            start, arc = start[arc >= 0], arc[arc >= 0]
            word = arc_to_word[arc]
            matches.append(
                Edges(start[word >= 0], start[word >= 0] + length, word[word >= 0])
            )
            can_extend = remaining_chars[start] > length
            start = start[can_extend]
            node = arc[can_extend] + 1
        return matches

    def _longest_starts(self) -> np.ndarray:
        token_ends = self._positions + 1
        for edges in [self._ascii_runs(), *self._words]:
            token_ends[edges.start] = edges.end
        return self._walk(token_ends)

    def _characters(self) -> Edges:
        return Edges(
            self._positions, self._positions + 1, np.full_like(self._positions, -1)
        )

    def _ascii_runs(self) -> Edges:
        """Return an edge from each ASCII letter or digit to the end of its alphanumeric run."""
        lowercase = self._codes | 0x20
        is_letter = (lowercase >= ord("a")) & (lowercase <= ord("z"))
        start = np.flatnonzero(
            is_letter | (self._codes >= ord("0")) & (self._codes <= ord("9"))
        )
        last_in_run = start[
            (np.diff(start, append=-1) != 1)
            | (start + 1 == self._bounds[self._row[start] + 1])
        ]
        return Edges(
            start,
            last_in_run[np.searchsorted(last_in_run, start)] + 1,
            np.full_like(start, -1),
        )

    def _joints(self, max_ends: np.ndarray) -> np.ndarray:
        """Return a mask of cut points, including the end, given that edges from ``i`` extend to ``max_ends[i]``."""
        return np.concatenate(
            [[True], np.maximum.accumulate(max_ends) == self._positions + 1]
        )

    def _stretches(self, edges: Edges) -> tuple[np.ndarray, np.ndarray]:
        """Return the cut points that enclose each edge."""
        max_ends = self._positions + 1
        np.maximum.at(max_ends, edges.start, edges.end)
        is_cut_point = self._joints(max_ends)
        cut_points = np.flatnonzero(is_cut_point)
        next_cut_index = np.cumsum(is_cut_point)[edges.start]
        return cut_points[next_cut_index - 1], cut_points[next_cut_index]

    def _walk(self, token_ends: np.ndarray) -> np.ndarray:
        """Return the token start positions, given that the token at position ``i`` ends at ``token_ends[i]``."""
        visited = self._joints(token_ends)
        frontier = np.flatnonzero(visited[:-1])
        while len(frontier):
            frontier = token_ends[frontier]
            frontier = frontier[~visited[frontier]]
            visited[frontier] = True
        return np.flatnonzero(visited[:-1])

    def _spelled(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """Extract the text of each span. Spans may overlap."""
        offsets = np.append(0, np.cumsum(end - start))
        return code_points_to_strings(
            self._codes[
                np.arange(offsets[-1]) + np.repeat(end - offsets[1:], end - start)
            ],
            offsets[:-1],
        )

    def _by_text(self, starts: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(np.searchsorted(starts, self._bounds), pa.int32()), values
        )

    def _tokens(self, starts: np.ndarray) -> pa.Array:
        return self._by_text(starts, code_points_to_strings(self._codes, starts))
