r"""Regex-free pre-tokenization: splits text into the pieces (pre-tokens) that byte-level BPE encodes independently.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each code point maps to a character class, and each class to a transition function of a finite-state machine.
Function composition is associative, so a vectorized prefix scan computes the state after every code point. That
state, together with the previous and next states, determines whether a piece starts there.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewatch.llm.batches import pack_binary

# The first five are both classes and states. SPACE is U+0020, which prefixes the next piece; BLANK is other whitespace.
OTHER, LETTER, NUMBER, SPACE, BLANK = range(5)
# Additional classes: the apostrophe, and the letters used in contractions.
APOSTROPHE, STMD, RV, E, L = range(5, 10)
# Additional states: after a piece's leading apostrophe, after 'r or 'v, after 'l, after a contraction, text boundary.
QUOTE, QUOTE_RV, QUOTE_L, CONTRACTED, EDGE = range(5, 10)
CLASSES = STATES = range(10)

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    *b"\t\n\v\f\r ",
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_CONTRACTION_TRANSITIONS = {
    (QUOTE, STMD): CONTRACTED,
    (QUOTE, RV): QUOTE_RV,
    (QUOTE, L): QUOTE_L,
    (QUOTE_RV, E): CONTRACTED,
    (QUOTE_L, L): CONTRACTED,
}
# Maps a state to the previous states from which it continues the current piece.
_CONTINUATION_STATES = {
    LETTER: (LETTER, QUOTE_RV, QUOTE_L, SPACE),
    NUMBER: (NUMBER, SPACE),
    OTHER: (OTHER, QUOTE, SPACE),
}


def _step(state: int, char_class: int) -> int:
    if char_class == APOSTROPHE:
        return OTHER if state in _CONTINUATION_STATES[OTHER] else QUOTE
    return (
        _CONTRACTION_TRANSITIONS.get((state, char_class), LETTER)
        if char_class in (STMD, RV, E, L)
        else char_class
    )


def _begins_piece(prev_state: int, state: int, next_state: int) -> bool:
    if state in (SPACE, BLANK):
        return prev_state not in (SPACE, BLANK) or next_state not in (
            SPACE,
            BLANK,
            EDGE,
        )
    if state in (QUOTE_RV, QUOTE_L):
        return next_state != CONTRACTED
    return state != CONTRACTED and prev_state not in _CONTINUATION_STATES.get(state, ())


def _lead_byte_mask(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _code_point_classes() -> np.ndarray:
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = pack_binary(
        data, np.append(np.flatnonzero(_lead_byte_mask(data)), len(data))
    ).view(pa.string())
    classes = np.full(len(code_points), OTHER, np.uint8)
    classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = NUMBER
    classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = LETTER
    classes[list(WHITE_SPACE)] = BLANK
    for members, char_class in {
        b" ": SPACE,
        b"'": APOSTROPHE,
        b"stmd": STMD,
        b"rv": RV,
        b"e": E,
        b"l": L,
    }.items():
        classes[list(members)] = char_class
    return classes


class PreTokenizer:
    """Vectorized pre-tokenizer. Transition ``k`` belongs to class ``k``; composed transitions have higher ids."""

    def __init__(self) -> None:
        base_transitions = [
            *(
                tuple(_step(state, char_class) for state in STATES)
                for char_class in CLASSES
            ),
            (EDGE,) * len(STATES),
        ]
        transitions = list(base_transitions)
        for first in transitions:
            composed = dict.fromkeys(
                tuple(second[state] for state in first) for second in base_transitions
            )
            transitions.extend(
                [transition for transition in composed if transition not in transitions]
            )
        transition_ids = {transition: idx for idx, transition in enumerate(transitions)}
        pairs = product(transitions, repeat=2)
        self._composed = np.array(
            [transition_ids[tuple(g[state] for state in f)] for f, g in pairs], np.uint8
        )
        self._state_after = np.array(
            [transition[EDGE] for transition in transitions], np.uint16
        )
        self._restart = np.uint8(len(CLASSES))
        self._begins = np.array(
            [_begins_piece(*states) for states in product(STATES, repeat=3)]
        )
        self._classes = _code_point_classes()

    def _then(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed[first.astype(np.uint16) * len(self._state_after) + second]

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose every prefix in linear time: recursively scan adjacent pairs, then fill in the even positions."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(self._then(transitions[:-1:2], transitions[1::2]))
        prefixes[2::2] = self._then(prefixes[1:-1:2], transitions[2::2])
        return prefixes

    def piece_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each piece of the UTF-8 texts in ``data``, plus the final end offset."""
        is_lead_byte = _lead_byte_mask(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        text_starts = np.flatnonzero(is_boundary[:-1][is_lead_byte])

        transitions = self._classes[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ]
        transitions[text_starts] = self._then(self._restart, transitions[text_starts])
        states = self._state_after[self._scan(transitions)]
        prev_states = np.roll(states, 1)
        next_states = np.roll(states, -1)
        prev_states[text_starts] = next_states[text_starts - 1] = EDGE

        is_boundary[:-1][is_lead_byte] = self._begins[
            (prev_states * len(STATES) + states) * len(STATES) + next_states
        ]
        return np.flatnonzero(is_boundary)
