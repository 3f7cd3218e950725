"""Shared test data and pure Python reference implementations for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import data_folder
from tidewatch.llm.queries import read_reference_sql
from tidewatch.sources.tables import table_path

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "é É 😀　中文 \x00",
    "a\n\n\na\n",
    "x" * 30_000,
    "to be " * 20_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(count: int, seed: int) -> str:
    """Generate ``count`` random pseudo-words with very few repeated n-grams."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)
    )


def read_table_rows(dataset: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_folder(dataset), table_name)).to_pylist()


def run_reference_sql(query_name: str, documents: pa.Table) -> list[tuple]:
    """Run the reference SQL for ``query_name`` against ``documents`` in DuckDB and return the rows."""
    connection = duckdb.connect()
    connection.register("documents", documents)
    return connection.sql(read_reference_sql(query_name)).fetchall()


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]
