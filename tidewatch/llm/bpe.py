"""Byte-level BPE encoding and decoding, processed in bounded chunks without a shuffle."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.llm.batches import (
    PieceCache,
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    chunk_text_batches,
    unpack_binary,
)
from tidewatch.llm.columns import sanitize_text
from tidewatch.llm.pretokenizer import PreTokenizer

OUTPUT_TYPES = {
    "n_tokens": "bigint",
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "token_offsets": "array<int>",
    "decoded": "binary",
}


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a ``.tiktoken`` vocabulary. Each line holds a base64-encoded token and its rank, which is also its id."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a piece as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    A heap over a linked list of parts keeps the running time near linear in the length of the piece.
    """
    get_rank, size = ranks.get, len(piece)
    if piece in ranks:
        return [ranks[piece]]
    # Linked list indexed by each part's start byte: its end offset (0 once merged away) and the previous part's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = ends[start]
        if not 0 < middle < stop or ends[middle] != stop:
            continue
        ends[start], ends[middle] = stop, 0
        if start and (rank := get_rank(piece[prev_starts[start] : stop])) is not None:
            heappush(heap, (rank, prev_starts[start], stop))
        if stop < size:
            prev_starts[stop] = start
            if (rank := get_rank(piece[start : ends[stop]])) is not None:
                heappush(heap, (rank, start, ends[stop]))
    return [ranks[piece[start:stop]] for start, stop in enumerate(ends) if stop]


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank, b"") for rank in range(max(tokens) + 1)], pa.large_binary()
    )


def _decode(
    vocab: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return the decoded bytes of each id sequence and each token's byte offset within its sequence."""
    data, token_starts = unpack_binary(vocab.take(ids))
    text_starts = token_starts[offsets]
    relative_offsets = token_starts[:-1] - np.repeat(text_starts[:-1], np.diff(offsets))
    return pack_binary(data, text_starts), to_list_array(
        relative_offsets.astype(np.int32), offsets
    )


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    outputs: Sequence[str] = ("token_ids", "token_offsets"),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each ``text`` in full, without special tokens. Return the ``keep`` columns and requested ``outputs``.

    - ``n_tokens`` and ``token_ids``; ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers.
    - ``token_offsets``: each token's byte offset in the text, for decoding any span of tokens in place.
    - ``decoded``: the bytes that the ids decode to, for round-trip checks.

    Each input row produces one output row, including duplicates. A null or empty text has no tokens. Other columns
    are dropped, as is any ``keep`` column with the same name as a requested output.
    """
    keep = [name for name in keep if name not in outputs]
    output_fields = StructType.fromDDL(
        ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    )
    pretokenizer = PreTokenizer()

    def encode_pieces(pieces: pa.Array) -> pa.Array:
        merged = (
            merge_pairs(piece, ranks) for piece in pieces.to_numpy(zero_copy_only=False)
        )
        return pa.array([array("i", ids).tobytes() for ids in merged], pa.binary())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = PieceCache(encode_pieces)
        vocab = _tokens_by_id(ranks)
        for chunk in chunk_text_batches(batches, 2 * 2**20):
            data, text_offsets = unpack_binary(chunk["text"])
            piece_offsets = pretokenizer.piece_offsets(data, text_offsets)
            pieces = pack_binary(data, piece_offsets).dictionary_encode()
            first_piece_indices = np.searchsorted(piece_offsets, text_offsets)
            ids, offsets = cache.ids(
                pieces.dictionary, pieces.indices.to_numpy(), first_piece_indices
            )
            results = {
                "n_tokens": pa.array(np.diff(offsets)),
                "token_ids": to_list_array(ids, offsets),
                "packed_ids": pack_binary(ids.astype("<u4"), offsets),
            }
            if not results.keys() >= set(outputs):
                results["decoded"], results["token_offsets"] = _decode(
                    vocab, ids, offsets
                )
            yield pa.record_batch(
                [*chunk.columns[1:], *(results[name] for name in outputs)],
                [*keep, *outputs],
            )

    passthrough_cols = [docs[name].alias(f"kept_{i}") for i, name in enumerate(keep)]
    schema = StructType([*docs.select(*keep).schema, *output_fields])
    return docs.select(sanitize_text().alias("text"), *passthrough_cols).mapInArrow(
        encode, schema
    )


def decode_ids(token_ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode an array of token ids to bytes. Null decodes to empty bytes; an out-of-range id raises an error."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = _tokens_by_id(ranks)
        for batch in batches:
            offsets = lengths_to_offsets(
                pc.list_value_length(batch).fill_null(0).to_numpy()
            )
            yield _decode(vocab, batch.flatten().to_numpy(), offsets)[0]

    return F.arrow_udf(decode, "binary")(token_ids)
