"""NumPy utilities for Arrow batches: size-bounded text chunks, byte buffer access and word tokenization."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 * 2**20
CHUNK_ROWS = 2**15 - 1


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``limit`` bytes of ``text``. Longer texts stay whole."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        chunk_ids = cumulative_bytes // limit + np.arange(len(batch)) // CHUNK_ROWS
        for start, stop in pairwise([*run_starts(chunk_ids), len(batch)]):
            yield batch.slice(start, stop - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each row, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary column as a flat ``dtype`` array, along with the row offsets into it."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column that shares memory with ``values``. Inverse of :func:`unpack_binary`."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


@dataclass(frozen=True)
class TokenizedWords:
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace.

    ``codes`` holds each word's index in ``distinct``, and ``starts`` its byte offset in the concatenated texts.
    The words of text ``i`` range from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedWords:
        data, text_offsets = unpack_binary(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        follows_boundary = np.ones(len(data) + 1, bool)
        follows_boundary[1:] = ~is_word_byte
        follows_boundary[text_offsets] = True
        is_word_start = is_word_byte & follows_boundary[:-1]
        word_bytes = data[is_word_byte]
        encoded = pack_binary(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        ).dictionary_encode()
        starts = np.flatnonzero(is_word_start)
        distinct = encoded.dictionary.view(pa.string())
        return cls(
            distinct,
            encoded.indices.to_numpy(),
            starts,
            np.searchsorted(starts, text_offsets),
        )


class PieceCache:
    """Per-task cache of token ids that avoids re-encoding repeated pieces of text.

    ``encode`` maps an array of pieces to a binary array of packed 32-bit ids. Both are stored as Arrow arrays, at
    about 40 bytes per entry. Above ``max_bytes``, the newer half is evicted because it holds the rarer pieces.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = 64 * 2**20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._pieces = self._ids = pa.array([], pa.binary())

    def ids(
        self, dictionary: pa.Array, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``dictionary[codes]``, and ``offsets`` converted from piece to token offsets."""
        while (
            len(self._ids) and self._pieces.nbytes + self._ids.nbytes > self._max_bytes
        ):
            self._pieces, self._ids = (
                self._pieces[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        # Build the hash table on the requested pieces, which are the smaller side.
        dict_indices = (
            pc.index_in(self._pieces, dictionary.view(pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses], new_pieces = len(self._ids) + np.arange(
                len(misses)
            ), dictionary.take(misses)
            self._pieces = pa.concat_arrays(
                [self._pieces, new_pieces.view(pa.binary())]
            )
            self._ids = pa.concat_arrays([self._ids, self._encode(new_pieces)])
        ids, piece_offsets = unpack_binary(
            self._ids.take(cache_indices).take(codes), np.int32
        )
        return ids, piece_offsets[offsets]
