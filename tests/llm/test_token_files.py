import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, data_folder, random_texts
from tidewatch.llm.queries import WORD_VOCABULARY, token_file_round_trip
from tidewatch.llm.tables import vocabulary_path
from tidewatch.llm.token_files import TokenShard, read_token_files, write_token_files
from tidewatch.session import overridden


def written(rows, vocabulary=WORD_VOCABULARY):
    """Yield the expected token file records for ``rows``, which must already be sorted."""
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    offset = 0
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        yield doc_id, offset, len(token_ids), token_ids.tobytes()
        offset += len(token_ids)


@pytest.mark.parametrize(
    ("vocabulary", "by_word"), [(WORD_VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_order_across_shards_and_batches(
    spark, table, tmp_path, vocabulary, by_word
):
    fragments = [*"aΣİé \n\t'1.😀 \x1c", "'s", "<|endoftext|>"]
    texts = [*EDGE_CASE_TEXTS, *random_texts(fragments, 300, 40)]
    rows = [(None, "first"), (-5, "a"), (-5, "a"), (-5, "b"), *enumerate(texts)]
    docs = table(
        f"{DOCS_SCHEMA}, start string", [(*row, "x") for row in reversed(rows)]
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = write_token_files(
            docs, str(tmp_path), vocabulary_path(vocabulary), 1, 4, by_word
        )
    assert manifest.count() > 1
    assert_same_rows(read_token_files(spark, str(tmp_path)), written(rows, vocabulary))


def test_sequence_and_mask_reads_are_zero_copy(table, tmp_path):
    rows = [(1, generate_text(3000, 0))]
    (shard,) = write_token_files(
        table(DOCS_SCHEMA, rows), str(tmp_path), vocabulary_path(WORD_VOCABULARY), 1, 7
    ).collect()
    token_ids = np.frombuffer(next(written(rows))[3], "<u4")
    with TokenShard(str(tmp_path / shard.file_name)) as sequences:
        assert len(sequences) == shard.n_sequences == -(-len(token_ids) // 7)
        allocated_before = pa.total_allocated_bytes()
        views = {
            index: sequences[index] for index in (0, 255, 256, 600, len(sequences) - 1)
        }
        assert pa.total_allocated_bytes() <= allocated_before
        for index, (values, mask) in views.items():
            unpadded_ids = token_ids[7 * index : 7 * index + 7].tolist()
            assert (
                values.tolist() == unpadded_ids + [0] * (7 - len(unpadded_ids))
                and values.dtype == np.uint16
            )
            assert mask.to_pylist() == [pos < len(unpadded_ids) for pos in range(7)]


def test_ignores_orphaned_shard_from_failed_attempt(spark, table, tmp_path):
    # Simulate a partially written shard.
    (tmp_path / "shard-000000-lost.arrow").write_bytes(b"ARROW1")
    write_token_files(
        table(DOCS_SCHEMA, [(1, "a b")]),
        str(tmp_path),
        vocabulary_path(WORD_VOCABULARY),
        1,
    )
    assert_same_rows(read_token_files(spark, str(tmp_path)), written([(1, "a b")]))


def test_empty_input_writes_empty_dataset(spark, table, tmp_path):
    assert (
        write_token_files(
            table(DOCS_SCHEMA, []), str(tmp_path), vocabulary_path(WORD_VOCABULARY), 1
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_by_word_rejects_whitespace_preserving_tokenizer(table, tmp_path):
    with pytest.raises(ValueError, match="by_word"):
        write_token_files(
            table(DOCS_SCHEMA, []),
            str(tmp_path),
            vocabulary_path("byte_bpe_50k.json"),
            1,
            by_word=True,
        )


def test_query_matches_full_text_tokenization(spark):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows("sf0.01", "documents")
    )
    expected = [(*row[:3], zlib.crc32(row[3])) for row in written(rows)]
    assert_same_rows(token_file_round_trip(spark, data_folder("sf0.01")), expected)
