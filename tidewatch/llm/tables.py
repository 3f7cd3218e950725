"""Read corpus tables from a data directory and locate vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewatch.sources.filesystem import Folder
from tidewatch.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Minimum split size: Spark creates at most one scan task per this many bytes.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it is too small for Spark to split."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, table_path(data_dir, "documents")).total_bytes()
        < parallelism * _MIN_SPLIT_BYTES
    )
    return docs_df.repartition(parallelism) if is_small else docs_df


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
