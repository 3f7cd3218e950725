"""Word shingle sets as 64-bit hashes, and their rare-first prefixes for prefix filtering across a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.batches import (
    TokenizedWords,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    run_starts,
    chunk_text_batches,
    unpack_binary,
)
from tidewatch.llm.columns import sanitize_text
from tidewatch.operators.layout import get_shuffle_partitions

# A set's suffix is summarized as a 256-bit bitmap, with one parity bit per hash bin.
PARITY_COLUMNS = ("parity_0", "parity_1", "parity_2", "parity_3")
TEXT_BYTES_PER_BUCKET = 8 * 2**20

_BLOCK_SCHEMA = "bucket int, chunk bigint, keys binary, holders binary, counts binary, documents binary"
_PREFIX_SCHEMA = (
    "doc_id bigint, size bigint, fingerprint binary, "
    f"prefix array<struct<key: bigint, remaining: bigint, {', '.join(f'{name}: bigint' for name in PARITY_COLUMNS)}>>"
)
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", np.int64), ("size", np.int64), ("fingerprint", np.uint64, 2)]
)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects the whole result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and the per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words produces a single shingle of all
    its words, or no shingles if it has no words.
    """
    words = TokenizedWords.of(pc.ascii_lower(texts))
    word_bytes = words.distinct.view(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[words.codes]

    # Zero-pad each text so that short texts still fill one shingle.
    word_counts = np.diff(words.offsets)
    padded = np.zeros(
        len(word_hashes) + (len(word_counts) + 1) * (width - 1), np.uint64
    )
    padded[
        np.arange(len(word_hashes))
        + offsets_to_parent_indices(words.offsets) * (width - 1)
    ] = word_hashes
    window_hashes = np.zeros(len(padded) - (width - 1), np.uint64)
    for shift in range(width):
        window_hashes = _mix64(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )

    offsets = lengths_to_offsets(
        np.maximum(word_counts - (width - 1), np.minimum(word_counts, 1))
    )
    first_window = words.offsets[:-1] + np.arange(len(word_counts)) * (width - 1)
    keys = window_hashes[
        np.arange(offsets[-1])
        + np.repeat(first_window - offsets[:-1], np.diff(offsets))
    ]
    for start, stop in pairwise(offsets.tolist()):
        keys[start:stop].sort()
    is_first = np.ones(len(keys) + 1, bool)
    is_first[1:-1] = keys[1:] != keys[:-1]
    is_first[offsets] = True
    return keys[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def _build_block_batch(
    buckets: np.ndarray, chunk: int, **payloads: pa.Array
) -> pa.RecordBatch:
    key_columns = {
        "bucket": buckets.astype(np.int32),
        "chunk": np.full(len(buckets), chunk),
    }
    nulls = pa.nulls(len(buckets), pa.binary())
    payload_names = ("keys", "holders", "counts", "documents")
    return pa.record_batch(
        key_columns | {name: payloads.get(name, nulls) for name in payload_names}
    )


def _bucket_shingles(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition each chunk's distinct shingles by hash, emitting a header row and one block per bucket.

    ``holders`` stores the chunk-local index of a shingle's document, or the negated document count if it occurs
    in several. Those documents are listed in the header, so even a hot shingle has one block entry per chunk.
    """
    for chunk_index, texts in enumerate(chunk_text_batches(batches)):
        chunk_id = TaskContext.get().partitionId() << 32 | chunk_index
        keys, offsets = compute_shingle_sets(texts["text"], width)
        documents = np.zeros(len(texts), _DOCUMENT_DTYPE)
        documents["doc_id"], documents["size"] = texts["doc_id"].to_numpy(), np.diff(
            offsets
        )
        for half, hashes in enumerate((keys, _mix64(keys))):
            documents["fingerprint"][:, half] = np.diff(
                np.append(np.uint64(0), np.cumsum(hashes))[offsets]
            )

        order = np.argsort(keys)
        keys = keys[order]
        holders = offsets_to_parent_indices(offsets).astype(np.int16)[order]
        key_starts = run_starts(keys)
        doc_counts = np.diff(key_starts, append=len(keys))
        is_shared = np.repeat(doc_counts > 1, doc_counts)
        header = {
            "keys": keys[is_shared],
            "holders": holders[is_shared],
            "documents": documents,
        }
        packed_header = {
            name: pack_binary(values, np.array([0, len(values)]))
            for name, values in header.items()
        }
        yield _build_block_batch(
            _mix64(np.array([chunk_id], np.uint64)) % np.uint64(buckets),
            chunk_id,
            **packed_header,
        )

        keys = keys[key_starts]
        holders = np.where(doc_counts > 1, -doc_counts, holders[key_starts]).astype(
            np.int16
        )
        bucket_ids = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        bounds = np.append(run_starts(bucket_ids), len(keys))
        yield _build_block_batch(
            bucket_ids[bounds[:-1]],
            chunk_id,
            keys=pack_binary(keys, bounds),
            holders=pack_binary(holders, bounds),
        )


def _count(bucket: pa.Table) -> pa.Table:
    """Keep each block's shingles that occur in two or more documents and add their counts. Headers pass through."""
    headers = bucket.filter(bucket["documents"].is_valid())
    blocks = bucket.filter(bucket["documents"].is_null())
    (keys, offsets), (holders, _) = unpack_binary(
        blocks["keys"], np.uint64
    ), unpack_binary(blocks["holders"], np.int16)
    shingle_ids = np.unique(keys, return_inverse=True)[1]
    doc_counts = np.bincount(shingle_ids, np.maximum(-holders, 1)).astype(np.int64)[
        shingle_ids
    ]
    is_shared = doc_counts > 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    for name, values in {
        "keys": keys,
        "holders": holders,
        "counts": doc_counts,
    }.items():
        column = pack_binary(values[is_shared], offsets).cast(blocks[name].type)
        blocks = blocks.set_column(
            blocks.column_names.index(name), blocks.field(name), column
        )
    return pa.concat_tables([headers, blocks.filter(pa.array(np.diff(offsets) > 0))])


def _find_shared_shingles(
    header: pa.Table, blocks: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, corpus document frequency and key of each shared shingle occurrence in a chunk."""
    keys = unpack_binary(blocks["keys"], np.uint64)[0]
    holders = unpack_binary(blocks["holders"], np.int16)[0]
    doc_counts = unpack_binary(blocks["counts"], np.int64)[0]
    single_doc = np.flatnonzero(holders >= 0)
    multi_doc = np.flatnonzero(holders < 0)
    multi_doc = multi_doc[np.argsort(keys[multi_doc])]
    indices = np.append(
        single_doc,
        multi_doc[
            np.searchsorted(
                keys[multi_doc], unpack_binary(header["keys"], np.uint64)[0]
            )
        ],
    )
    return (
        np.append(holders[single_doc], unpack_binary(header["holders"], np.int16)[0]),
        doc_counts[indices],
        keys[indices],
    )


def _compute_chunk_prefixes(chunk: pa.Table, threshold: Fraction) -> pa.Table:
    header = chunk.filter(chunk["documents"].is_valid())
    blocks = chunk.filter(chunk["documents"].is_null())
    documents = unpack_binary(header["documents"], _DOCUMENT_DTYPE)[0]
    doc_indices, doc_counts, keys = _find_shared_shingles(header, blocks)
    min_overlap = -(-documents["size"] * threshold.numerator // threshold.denominator)
    candidates = np.flatnonzero(
        (np.bincount(doc_indices, minlength=len(documents)) >= min_overlap)[doc_indices]
    )
    order = candidates[
        np.lexsort((keys[candidates], doc_counts[candidates], doc_indices[candidates]))
    ]
    doc_indices = doc_indices[order]
    keys = keys[order]

    doc_ends = np.searchsorted(doc_indices, np.arange(len(documents)), side="right")[
        doc_indices
    ]
    remaining = doc_ends - np.arange(len(keys))
    prefix_indices = np.flatnonzero(remaining >= min_overlap[doc_indices])
    fields = {
        "key": keys[prefix_indices].view(np.int64),
        "remaining": remaining[prefix_indices],
    }
    word_indices, bit_indices = divmod(
        keys % np.uint64(64 * len(PARITY_COLUMNS)), np.uint64(64)
    )
    for i, name in enumerate(PARITY_COLUMNS):
        running_xor = np.bitwise_xor.accumulate(
            (word_indices == i).astype(np.uint64) << bit_indices
        )
        fields[name] = (
            running_xor[doc_ends[prefix_indices] - 1] ^ running_xor[prefix_indices]
        ).view(np.int64)

    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.table(
        {
            "doc_id": documents["doc_id"].copy(),
            "size": documents["size"].copy(),
            "fingerprint": pack_binary(
                documents["fingerprint"].ravel(), 2 * np.arange(len(documents) + 1)
            ),
            "prefix": to_list_array(
                entries,
                np.searchsorted(
                    doc_indices[prefix_indices], np.arange(len(documents) + 1)
                ),
            ),
        }
    )


def select_texts_with_ids(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).filter(F.col("doc_id").isNotNull())


def compute_rare_first_prefixes(
    docs_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the shingle set's ``size``, 128-bit ``fingerprint`` and ``prefix`` for each row with a ``doc_id``.

    Shingles are sorted by exact document frequency, so two sets with Jaccard similarity of at least ``threshold``
    must share a prefix shingle. ``prefix`` lists only the prefix shingles that also occur in another document,
    so it is empty for most documents. Each entry has the shingle's ``key``, the number of shingles
    ``remaining`` (itself included), and the parity bitmap of the shingles after it.

    Counting shuffles about ten bytes per shingle, packed into blocks. The texts are not shuffled.
    """
    texts_df = select_texts_with_ids(docs_df)
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(docs_df), total_bytes // TEXT_BYTES_PER_BUCKET
    )
    # Sort so that chunk boundaries are deterministic across task retries.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
    blocks_df = sorted_df.mapInArrow(
        partial(_bucket_shingles, width=width, buckets=num_buckets), _BLOCK_SCHEMA
    )
    # Buckets are equally sized, so round-robin assignment causes less skew than hash partitioning.
    partitioned_df = blocks_df.repartitionById(
        get_shuffle_partitions(docs_df), "bucket"
    )
    counts_df = partitioned_df.groupBy("bucket").applyInArrow(
        lambda bucket: _count(bucket), _BLOCK_SCHEMA
    )
    return counts_df.groupBy("chunk").applyInArrow(
        lambda chunk: _compute_chunk_prefixes(chunk, threshold), _PREFIX_SCHEMA
    )


def pack_shingle_sets(docs_df: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id`` with its sorted shingle hashes packed into the binary column ``shingles``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in chunk_text_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": texts["doc_id"],
                    "shingles": pack_binary(
                        *compute_shingle_sets(texts["text"], width)
                    ),
                }
            )

    return select_texts_with_ids(docs_df).mapInArrow(
        pack_batches, "doc_id bigint, shingles binary"
    )
