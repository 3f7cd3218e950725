"""Store token ids as fixed-length sequences in Arrow IPC files that a trainer can memory-map.

A dataset is a directory of shards and a Parquet ``manifest`` that lists them in order. Each shard covers a
``doc_id`` range; its documents are concatenated and split into rows, and only the last row is padded. Columns:

- ``input_ids`` and ``attention_mask``: fixed-size lists, with the mask set to false on padding;
- ``doc_ids`` and ``doc_offsets``: the documents that start in the row, and their start offsets.

All record batches except the last have the same row count, so the file footer allows random access to any row.
Each task attempt writes a uniquely named file, and only successful attempts are recorded in the manifest.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewatch.llm.batches import (
    PieceCache,
    TokenizedWords,
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    chunk_text_batches,
)
from tidewatch.llm.columns import sanitize_text
from tidewatch.operators.layout import get_shuffle_partitions
from tidewatch.session import store

ROWS_PER_BATCH = 256
# Large shards keep the file count low and improve each task's word cache hit rate.
TEXT_BYTES_PER_SHARD = 192 * 2**20
_WORDS_PER_CALL = 512
_SHARD_SUMMARY_SCHEMA = "shard_no int, file_name string, n_documents bigint, n_sequences bigint, n_tokens bigint"

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return LocalFileSystem(use_mmap=True), parts.path
    return FileSystem.from_uri(uri)


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _make_text_encoder(tokenizer: Tokenizer) -> Encoder:
    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            np.array(list(map(len, ids)))
        )

    return encode


def _make_word_encoder(tokenizer: Tokenizer) -> Encoder:
    def encode_words(words: pa.Array) -> pa.Array:
        encoded = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(word_batch) + 1))
            encoded.append(pack_binary(np.array(encoding.ids, np.int32), offsets))
        return pa.concat_arrays(encoded)

    cache = PieceCache(encode_words)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedWords.of(texts)
        return cache.ids(words.distinct, words.codes, words.offsets)

    return encode


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: pa.Array, starts: np.ndarray, seq_len: int
) -> pa.RecordBatch:
    """Pack token ``ids`` into a batch of sequences. ``starts`` gives the offset of each document in ``doc_ids``."""
    padded = np.pad(ids, (0, -len(ids) % seq_len))
    row_offsets = np.searchsorted(starts, np.arange(0, len(padded) + 1, seq_len))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(ids)), seq_len
            ),
            "doc_ids": to_list_array(doc_ids, row_offsets),
            "doc_offsets": to_list_array(
                (starts % seq_len).astype(np.int32), row_offsets
            ),
        }
    )


def _rebatch_sequences(
    chunks: Iterable[tuple[np.ndarray, pa.Array, np.ndarray]], seq_len: int
) -> Iterator[pa.RecordBatch]:
    """Regroup chunks of (token ids, document ids, start offsets) into batches of :data:`ROWS_PER_BATCH` rows."""
    tokens_per_batch = ROWS_PER_BATCH * seq_len
    remainder = None
    for ids, doc_ids, starts in chunks:
        if remainder:
            starts = np.concatenate([remainder[2], starts + len(remainder[0])])
            ids = np.concatenate([remainder[0], ids])
            doc_ids = pa.concat_arrays([remainder[1], doc_ids])
        while len(ids) >= tokens_per_batch:
            num_docs = np.searchsorted(starts, tokens_per_batch)
            yield _build_sequence_batch(
                ids[:tokens_per_batch], doc_ids[:num_docs], starts[:num_docs], seq_len
            )
            ids = ids[tokens_per_batch:]
            doc_ids = doc_ids[num_docs:]
            starts = starts[num_docs:] - tokens_per_batch
        remainder = (ids, doc_ids, starts) if len(ids) else None
    if remainder:
        yield _build_sequence_batch(*remainder, seq_len)


def _write_shard(
    output_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write this task's batches to a shard file and yield one summary row. Do nothing if there are no batches."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_no = TaskContext.get().partitionId()
    file_name = f"shard-{shard_no:06d}-{uuid.uuid4().hex}.arrow"
    fs, path = _resolve_filesystem(output_dir)
    fs.create_dir(path)
    counts = np.zeros(3, np.int64)
    with fs.open_output_stream(
        posixpath.join(path, file_name)
    ) as sink, pa.ipc.new_file(sink, first_batch.schema) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            counts += (
                len(batch["doc_ids"].flatten()),
                len(batch),
                batch["attention_mask"].flatten().true_count,
            )
    summary = {"shard_no": pa.array([shard_no], pa.int32()), "file_name": [file_name]}
    yield pa.record_batch(
        summary | dict(zip(("n_documents", "n_sequences", "n_tokens"), counts[:, None]))
    )


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    seq_len: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``output_dir`` must be new and accessible to both Spark and Arrow on every executor. ``tokenizer_path`` is a
    Hugging Face tokenizers JSON file. Set ``by_word`` if the tokenizer splits on whitespace and discards it: each
    task then encodes a distinct word only once. Returns the manifest, where ``first_token`` is the total token
    count of all preceding shards.

    Null or empty text is encoded as just ``end_id``. Rows with a duplicate ``doc_id`` are all written, ordered by
    text, and null ids sort first. Empty input produces an empty manifest. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = _load_tokenizer(tokenizer_json)
    id_dtype = (
        np.uint16 if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else np.uint32
    )
    make_encoder = _make_word_encoder if by_word else _make_text_encoder
    sample_text = pa.array([" Two  words,\tand\na line. "])
    if not np.array_equal(
        make_encoder(tokenizer)(sample_text)[0],
        _make_text_encoder(tokenizer)(sample_text)[0],
    ):
        raise ValueError(
            "by_word needs a tokenizer that splits at white space and drops it"
        )

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        encode = None
        for chunk in chunk_text_batches(batches):
            encode = encode or make_encoder(_load_tokenizer(tokenizer_json))
            ids, offsets = encode(chunk["text"])
            ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            yield ids_with_eos, chunk["doc_id"], offsets[:-1] + np.arange(len(chunk))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shard(
            output_dir, _rebatch_sequences(encode_batches(batches), seq_len)
        )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    total_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(
        docs_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // TEXT_BYTES_PER_SHARD + 1,
    )
    sorted_df = texts_df.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards_df = sorted_df.mapInArrow(write_partition, _SHARD_SUMMARY_SCHEMA)
    # An unpartitioned window is safe here because there is only one row per task.
    preceding_window = Window.orderBy("shard_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest_df = shards_df.withColumn(
        "first_token", F.coalesce(F.sum("n_tokens").over(preceding_window), F.lit(0))
    )
    return store(manifest_df, f"{output_dir}/manifest")


class TokenShard:
    """Context manager for random access to one shard. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str):
        fs, path = _resolve_filesystem(uri)
        self._file = fs.open_input_file(path)
        self._reader = pa.ipc.open_file(self._file)
        num_batches = self._reader.num_record_batches
        self._rows_per_batch = len(self._reader.get_batch(0))
        self._rows = (num_batches - 1) * self._rows_per_batch + len(
            self._reader.get_batch(num_batches - 1)
        )

    def __enter__(self) -> TokenShard:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, row: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence as zero-copy views of the file."""
        batch_index, row_index = divmod(range(self._rows)[row], self._rows_per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield chunks of complete documents in order, as (document ids, concatenated token ids, offsets)."""
        doc_ids = pa.array([], pa.int64())
        starts = np.empty(0, np.int64)
        buffer = []
        num_buffered = 0
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            row_indices = pc.list_parent_indices(batch["doc_offsets"]).to_numpy()
            batch_starts = (
                row_indices * batch["input_ids"].type.list_size
                + batch["doc_offsets"].flatten().to_numpy()
            )
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
            starts = np.append(starts, batch_starts + num_buffered)
            buffer.append(
                batch["input_ids"]
                .flatten()
                .filter(batch["attention_mask"].flatten())
                .to_numpy()
            )
            num_buffered += len(buffer[-1])
            if len(starts) > 1:
                # Keep the last document buffered, since it may continue in the next batch.
                ids = np.concatenate(buffer)
                last_start = starts[-1]
                yield doc_ids[:-1], ids[:last_start], starts
                doc_ids = doc_ids[-1:]
                starts = starts[-1:] - last_start
                buffer = [ids[last_start:]]
                num_buffered = num_buffered - last_start
        yield doc_ids, np.concatenate(buffer), np.append(starts, num_buffered)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``packed_ids``.

    ``packed_ids`` holds the token ids, including the end token, as little-endian unsigned 32-bit integers.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            token_offset = entry["first_token"]
            with TokenShard(f"{input_dir}/{entry['file_name']}") as shard:
                for doc_ids, ids, offsets in shard.documents():
                    columns = [
                        doc_ids,
                        token_offset + offsets[:-1],
                        np.diff(offsets),
                        pack_binary(ids.astype("<u4"), offsets),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "packed_ids"]
                    )
                    token_offset += len(ids)

    manifest_df = spark.read.schema(
        f"{_SHARD_SUMMARY_SCHEMA}, first_token bigint"
    ).parquet(f"{input_dir}/manifest")
    shards_df = manifest_df.repartitionById(
        get_shuffle_partitions(manifest_df), "shard_no"
    )
    return shards_df.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary"
    )
