"""Bounded edit distance as Spark SQL expressions. Lengths and edits are measured in code points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.llm.columns import bind, index_range

_SEGMENT_LENGTH = 64
_ANCHOR_LENGTH = 12
_MAX_SEGMENT_LENGTH = 768
_QGRAM_LENGTH = 10
# Comparing unrelated texts is quadratic in the limit. At or above this limit, the q-gram filter is faster.
_WIDE_LIMIT = 64
# The diagonal algorithm outperforms Spark's levenshtein on texts with at least this many characters per allowed edit.
_SPARSE_EDITS = 12


def _encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, so that it can be sliced without scanning from the start."""
    return F.encode(F.make_valid_utf8(text), "UTF-32")


def _common_affix_length(
    a: Column,
    b: Column,
    max_length: Column,
    get_affix: Callable[[Column, Column], Column],
) -> Column:
    """Binary search for the length of the common prefix or suffix (per ``get_affix``), up to ``max_length``."""

    def try_extend(length: Column, bit: Column) -> Column:
        candidate = length + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            (candidate <= max_length)
            & (get_affix(a, candidate) == get_affix(b, candidate)),
            candidate,
        ).otherwise(length)

    return F.aggregate(
        F.sequence(F.log2(max_length + 1).cast("int"), F.lit(0), F.lit(-1)),
        F.lit(0),
        try_extend,
    )


def bounded_edit_distance(a: Column, b: Column, limit: Column | int) -> Column:
    """Return the Levenshtein distance between two texts, capped at ``limit + 1``, or null if either is null.

    The common prefix and suffix are stripped before computing the distance.
    """

    def compute_distance(prefix_len: Column, suffix_len: Column) -> Column:
        def strip_affixes(text: Column) -> Column:
            return F.substring(
                text, prefix_len + 1, F.length(text) - prefix_len - suffix_len
            )

        banded_distance = F.call_function(
            "levenshtein", strip_affixes(a), strip_affixes(b), F.lit(limit)
        )
        return bind(
            banded_distance,
            lambda edits: F.when(edits >= 0, edits).otherwise(limit + 1),
        )

    def bind_prefix(min_len: Column) -> Column:
        def bind_suffix(prefix_len: Column) -> Column:
            return bind(
                _common_affix_length(a, b, min_len - prefix_len, F.right),
                lambda suffix_len: compute_distance(prefix_len, suffix_len),
            )

        return bind(_common_affix_length(a, b, min_len, F.left), bind_suffix)

    passes_length_filter = F.abs(F.length(a) - F.length(b)) <= limit
    distance = bind(F.least(F.length(a), F.length(b)), bind_prefix)
    return F.when(passes_length_filter, distance).when(~passes_length_filter, limit + 1)


def _within_edits_by_segments(a: Column, b: Column, limit: Column | int) -> Column:
    """Split the texts at matching anchors and check whether the segment distances sum to at most ``limit``.

    The sum is an upper bound. True is conclusive but false is not, as the optimal alignment may bypass an anchor.
    """

    def make_state(*fields: Column) -> Column:
        return F.struct(
            *(
                field.alias(name)
                for field, name in zip(fields, ("a", "b", "reach", "edits"))
            )
        )

    def is_within_bounds(state: Column) -> Column:
        return (state["edits"] <= limit) & (state["reach"] <= _MAX_SEGMENT_LENGTH)

    def advance(state: Column, _: Column) -> Column:
        rest_a = state["a"]
        rest_b = state["b"]
        segment_len = state["reach"]
        search_start = F.shiftright(segment_len, 1)

        def split_at_anchor(anchor_offset: Column) -> Column:
            edits = state["edits"] + bounded_edit_distance(
                F.left(rest_a, segment_len),
                F.left(rest_b, search_start + anchor_offset),
                limit,
            )
            next_state = make_state(
                F.substr(rest_a, segment_len + 1),
                F.substr(rest_b, search_start + anchor_offset + 1),
                F.lit(_SEGMENT_LENGTH),
                edits,
            )
            return F.when(anchor_offset >= 0, next_state).otherwise(
                make_state(
                    rest_a, rest_b, segment_len + _SEGMENT_LENGTH, state["edits"]
                )
            )

        anchor_offset = (
            F.instr(
                F.substring(rest_b, search_start + 1, segment_len + _ANCHOR_LENGTH),
                F.substring(rest_a, segment_len + 1, _ANCHOR_LENGTH),
            )
            - 1
        )
        return F.when(
            is_within_bounds(state), bind(anchor_offset, split_at_anchor)
        ).otherwise(state)

    def finish(state: Column) -> Column:
        edits = state["edits"] + bounded_edit_distance(state["a"], state["b"], limit)
        return F.when(is_within_bounds(state), edits <= limit).otherwise(False)

    steps = index_range((F.length(a) / _SEGMENT_LENGTH).cast("int"))
    return F.aggregate(
        steps, make_state(a, b, F.lit(_SEGMENT_LENGTH), F.lit(0)), advance, finish
    )


def _count_missing_qgrams(a: Column, b: Column) -> Column:
    """Count the distinct non-overlapping q-grams of ``a`` absent from ``b``. Each requires a separate edit."""

    def qgram_hashes(text: Column, stride: int) -> Column:
        indices = index_range(
            F.floor((F.length(text) - _QGRAM_LENGTH) / stride).cast("int") + 1
        )

        def hash_slices(encoded: Column) -> Column:
            return F.transform(
                indices,
                lambda i: F.xxhash64(
                    F.substring(encoded, 4 * stride * i + 1, 4 * _QGRAM_LENGTH)
                ),
            )

        return bind(_encode_utf32(text), hash_slices)

    return F.size(F.array_except(qgram_hashes(a, _QGRAM_LENGTH), qgram_hashes(b, 1)))


def _within_edits_by_diagonals(a: Column, b: Column, limit: Column | int) -> Column:
    """Check whether the distance is at most ``limit``, in about ``limit**2 / 2`` steps regardless of text length.

    A diagonal is an offset between the two texts. For each edit count, this tracks the furthest-reaching position on
    every diagonal that can still reach the end with the remaining edits (Ukkonen, 1985). Positions are 1-based byte
    offsets.
    """

    def search(
        a_bytes: Column, b_bytes: Column, length_diff: Column, limit: Column
    ) -> Column:
        def min_diagonal(edits: Column) -> Column:
            return F.greatest(-edits, length_diff - limit + edits)

        def extend_match(position: Column, shift: Column) -> Column:
            def matches_at(offset: Column, size: Column | int) -> Column:
                return F.substring(a_bytes, offset, size) == F.substring(
                    b_bytes, offset + shift, size
                )

            bits = F.sequence(
                F.log2(F.octet_length(a_bytes) + 4).cast("int"), F.lit(2), F.lit(-1)
            )
            sizes = F.transform(
                bits, lambda bit: F.call_function("shiftleft", F.lit(1), bit)
            )
            sizes = F.when(matches_at(position, 32), sizes).otherwise(F.lit([16, 8, 4]))
            end = F.aggregate(
                sizes,
                position,
                lambda offset, size: F.when(
                    matches_at(offset, size), offset + size
                ).otherwise(offset),
            )
            return F.when(
                matches_at(position, 4),
                F.when(matches_at(position, 8), end).otherwise(position + 4),
            ).otherwise(position)

        def is_unfinished(frontier: Column, edits: Column) -> Column:
            furthest = F.coalesce(
                F.get(frontier, length_diff - min_diagonal(edits)), F.lit(0)
            )
            return frontier.isNotNull() & (furthest <= F.octet_length(a_bytes))

        def advance(frontier: Column, edits: Column) -> Column:
            def apply_best_edit(i: Column) -> Column:
                return F.greatest(
                    F.get(frontier, i - 1),
                    F.greatest(F.get(frontier, i), F.get(frontier, i + 1)) + 4,
                )

            low = min_diagonal(edits + 1)
            high = F.least(edits + 1, length_diff + limit - edits - 1)
            starts = F.transform(
                F.sequence(low - min_diagonal(edits), high - min_diagonal(edits)),
                apply_best_edit,
            )
            return F.when(
                is_unfinished(frontier, edits),
                F.zip_with(
                    starts, F.sequence(4 * low, 4 * high, F.lit(4)), extend_match
                ),
            )

        initial_frontier = F.array(extend_match(F.lit(1), F.lit(0)))
        within_limit = F.aggregate(
            index_range(limit),
            initial_frontier,
            advance,
            lambda frontier: ~is_unfinished(frontier, limit),
        )
        return F.when(F.abs(length_diff) <= limit, within_limit).when(
            F.abs(length_diff) > limit, False
        )

    def bind_and_search(a_bytes: Column, b_bytes: Column) -> Column:
        arg_arrays = F.array(F.length(b) - F.length(a)), F.array(
            F.lit(limit).cast("int")
        )
        return F.zip_with(
            *arg_arrays,
            lambda length_diff, limit: search(a_bytes, b_bytes, length_diff, limit),
        )[0]

    return F.zip_with(
        *(F.array(_encode_utf32(text)) for text in (a, b)), bind_and_search
    )[0]


def within_edits(
    a: Column, b: Column, limit: Column | int, pieces_from: int = 512
) -> Column:
    """Return whether the Levenshtein distance between two texts is at most ``limit``, or null if either is null.

    The exact check is quadratic in the limit or the text length, so texts of at least ``pieces_from`` code points
    are compared segment by segment first. The exact check runs only if that upper bound does not accept the pair
    and, for large limits, the q-gram lower bound does not reject it.
    """
    limit = F.lit(limit)
    early_accept = F.when(
        F.length(a) >= pieces_from, _within_edits_by_segments(a, b, limit)
    )
    early_reject = F.when(
        limit >= _WIDE_LIMIT, F.when(b.isNotNull(), _count_missing_qgrams(a, b) > limit)
    )
    exact = F.when(
        limit <= F.length(a) / _SPARSE_EDITS, _within_edits_by_diagonals(a, b, limit)
    )
    exact = exact.otherwise(bounded_edit_distance(a, b, limit) <= limit)
    return F.when(early_accept, True).when(early_reject, False).otherwise(exact)
