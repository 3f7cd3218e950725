"""Predefined corpus queries. Each applies one operator to a full table in a data directory."""

from __future__ import annotations

from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.bpe import encode_texts, read_ranks
from tidewatch.llm.jaccard import find_near_duplicate_groups
from tidewatch.llm.line_dedup import dedup_lines
from tidewatch.llm.mixing import assign_copies, plan_mix
from tidewatch.llm.neighbours import find_nearest_neighbours
from tidewatch.llm.quality_model import QualityModel
from tidewatch.llm.quality_rules import BASE_RULES, apply_rules
from tidewatch.llm.tables import read_corpus_table, read_documents, vocabulary_path
from tidewatch.llm.token_files import read_token_files, write_token_files
from tidewatch.llm.toxicity import ToxicityModel
from tidewatch.operators.ranking import add_global_row_number
from tidewatch.session import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_reference_sql(name: str) -> str:
    """Read the DuckDB reference SQL for the query ``name``. The SQL expects a view named ``documents``."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def with_token_digests(encoded_df: DataFrame) -> DataFrame:
    """Replace ``packed_ids`` and ``decoded`` with their SHA-256 digests."""
    digests = {
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(digests).drop("packed_ids", "decoded")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of the token ids and decoded text."""
    ranks = read_ranks(vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    encoded_df = encode_texts(
        read_documents(spark, data_dir), ranks, ["n_tokens", "packed_ids", "decoded"]
    )
    return with_token_digests(encoded_df)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on every document, and report its main metrics."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = apply_rules(read_documents(spark, data_dir), report=metric_names)
    base_failed = reduce(or_, (rule.test(evaluated_df) for rule in BASE_RULES))
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files in the shared scratch directory, then read them back and summarize each one."""
    output_dir = new_scratch_path(spark, "tokens")
    vocab_path = vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), output_dir, vocab_path, end_id=1, by_word=True
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), width=4, threshold=0.85
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document, removing lines that match an earlier line within two edits or 5% of the length."""
    return dedup_lines(
        read_documents(spark, data_dir).select("doc_id", "text"), edit_percent=5
    )


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3 to the sources, in code point order with nulls last."""
    sources_df = add_global_row_number(
        docs.select("source").distinct(), "place", [F.asc_nulls_last("source")]
    )
    return sources_df.select("source", ((F.col("place") - 1) % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix weighted by :func:`build_cyclic_weights`."""
    docs = read_documents(spark, data_dir)
    mixed_df = assign_copies(docs, plan_mix(docs, build_cyclic_weights(docs)))
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _fit_and_score(
    spark: SparkSession,
    data_dir: str,
    model_cls: type[ToxicityModel | QualityModel],
    label_column: str,
    threshold: float,
) -> DataFrame:
    """Fit the model on an 80% training split, then score all documents."""
    docs = read_documents(spark, data_dir)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~_is_holdout())
        .withColumnRenamed(label_column, "label")
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return (
        model_cls.fit(docs, labels)
        .score(docs)
        .select("doc_id", _is_holdout().alias("held_out"), "score", predicted)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels in the 20% ``held_out`` split are never used."""
    return _fit_and_score(spark, data_dir, ToxicityModel, "toxic", threshold=0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. Labels in the 20% ``held_out`` split are never used."""
    return _fit_and_score(spark, data_dir, QualityModel, "quality", threshold=0.3)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose ``vec_id`` is a multiple of 50."""
    return find_nearest_neighbours(
        read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5
    )
