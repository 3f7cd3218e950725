import hashlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, read_table_rows
from tests.support import (
    assert_same_rows,
    data_folder,
    get_executed_plan,
    random_texts,
    to_row_tuples,
)
from tidewatch.llm.batches import PieceCache, chunk_text_batches, unpack_binary
from tidewatch.llm.bpe import OUTPUT_TYPES, decode_ids, encode_texts, read_ranks
from tidewatch.llm.pretokenizer import PreTokenizer
from tidewatch.llm.queries import BYTE_VOCABULARY, bpe_round_trip
from tidewatch.llm.tables import vocabulary_path

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *"''  stmdrvelSa1!\n\t\x1c\x85 　é٣½中😀́",
    "'ll",
    "'re",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(BYTE_VOCABULARY))


def build_reference_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokenizer_matches_reference_regex():
    short_texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("' \nsrel1!é", repeat=length)
    ]
    texts = [*short_texts, *random_texts(EDGE_CASE_FRAGMENTS, 3000, 30)]
    data, offsets = unpack_binary(pa.array(texts))
    pieces = [
        data[start:stop].tobytes()
        for start, stop in pairwise(PreTokenizer().piece_offsets(data, offsets))
    ]
    assert pieces == [
        piece.encode() for text in texts for piece in regex.findall(PATTERN, text)
    ]


def test_encoding_matches_tiktoken_across_code_points(table, ranks):
    code_points = [*range(0xD800), *range(0xE000, 0x33500), 0xE0001, 0x10FFFF]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[start::8])
        for start in range(8)
    ]
    actual = dict(
        to_row_tuples(
            encode_texts(table(DOCS_SCHEMA, enumerate(texts)), ranks, ["packed_ids"])
        )
    )
    for doc_id, text in enumerate(texts):
        assert (
            actual[doc_id]
            == np.array(
                build_reference_encoding(ranks).encode_ordinary(text), "<u4"
            ).tobytes()
        )


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_round_trip_with_correct_offsets(table, vocabulary):
    ranks = read_ranks(vocabulary_path(vocabulary))
    texts = [*EDGE_CASE_TEXTS, *random_texts(EDGE_CASE_FRAGMENTS, 200, 40)]
    reference = build_reference_encoding(ranks)
    encoded_df = encode_texts(
        table(DOCS_SCHEMA, enumerate(texts)), ranks, list(OUTPUT_TYPES)
    )
    rows = (
        encoded_df.withColumn("again", decode_ids("token_ids", ranks))
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == reference.encode_ordinary(text) and row[
            "n_tokens"
        ] == len(row["token_ids"])
        assert row["decoded"] == row["again"] == text.encode()
        spans = pairwise([*row["token_offsets"], None])
        assert [
            row["decoded"][start:stop] for start, stop in spans
        ] == reference.decode_tokens_bytes(row["token_ids"])


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(table, ranks):
    schema = f"{DOCS_SCHEMA}, n_tokens string, kept_0 int"
    docs_df = table(
        schema, [(1, "a b", "x", 0), (1, "a b", "x", 0), (None, None, None, None)]
    )
    encoded_df = encode_texts(docs_df, ranks, ["n_tokens"], keep=docs_df.columns)
    assert_same_rows(
        encoded_df, [(1, "a b", 0, 2), (1, "a b", 0, 2), (None, None, None, 0)]
    )
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert encode_texts(table(schema, []), ranks).count() == 0


def test_cache_eviction_does_not_change_ids():
    cache = PieceCache(
        lambda pieces: pa.array([np.int32(len(p.as_py())).tobytes() for p in pieces]),
        max_bytes=20,
    )
    for _ in range(3):
        ids, offsets = cache.ids(
            pa.array([b"a", b"bc"]), np.array([1, 0, 1]), np.array([0, 0, 3])
        )
        assert (ids.tolist(), offsets.tolist()) == ([2, 1, 2], [0, 0, 3])


def test_chunking_does_not_split_rows():
    texts = ["", "aaaa", "b" * 50, "", "cc"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in chunk_text_batches([pa.record_batch({"text": texts})], limit=5)
    ]
    assert len(chunks) > 1 and sum(chunks, []) == texts


def test_bpe_round_trip_query_matches_tiktoken(spark, ranks):
    expected = []
    encode = build_reference_encoding(ranks).encode_ordinary
    for row in read_table_rows("sf0.01", "documents"):
        ids = np.array(encode(row["text"]), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids.tobytes(), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(bpe_round_trip(spark, data_folder("sf0.01")), expected)
