import random
from itertools import product
from pathlib import Path
from string import ascii_lowercase
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.llm.support import (
    DOCS_SCHEMA,
    edit_distance,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support import (
    assert_same_rows,
    data_folder,
    get_executed_plan,
    random_texts,
    to_row_tuples,
)
from tidewatch import session
from tidewatch.llm import line_dedup
from tidewatch.llm.edit_distance import bounded_edit_distance, within_edits
from tidewatch.llm.line_dedup import dedup_lines
from tidewatch.llm.queries import deduplicated_lines


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *"abé😀"]) + text[pos + rng.randint(0, 1) :]
    return text


def dedup_lines_brute_force(rows, max_edits, min_length, edit_percent=0):
    """Reference implementation that deduplicates by comparing each line with every earlier line."""

    def is_near_duplicate(a, b):
        limit = max(max_edits, max(len(a), len(b)) * edit_percent // 100)
        comparable = min(len(a), len(b)) >= min_length and abs(len(a) - len(b)) <= limit
        return comparable and edit_distance(a, b) <= limit

    seen = set()
    for doc_id, text in sorted(rows):
        kept_lines, counts = [], [0, 0, 0]
        for line in text.split("\n"):
            match_type = 0
            if split_words(line):
                match_type = (
                    1
                    if line in seen
                    else (
                        2
                        if any(is_near_duplicate(line, other) for other in seen)
                        else 0
                    )
                )
                counts[match_type] += 1
                seen.add(line)
            kept_lines += [] if match_type else [line]
        yield doc_id, "\n".join(kept_lines), sum(counts), *counts[1:]


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 30])
def test_bounded_edit_distance_matches_reference(table, limit):
    rng = random.Random(limit)
    pairs = [
        (text, apply_random_edits(text, rng.randint(0, limit + 3), rng))
        for text in random_texts("abé😀", 600, 40)
    ]
    pairs += [("", ""), ("", "a"), ("a" * 200, "b" + "a" * 198 + "b")]
    df = table("a string, b string", [*pairs, (None, "a")])
    expected = [(a, b, min(edit_distance(a, b), limit + 1)) for a, b in pairs]
    assert_same_rows(
        df.select("*", bounded_edit_distance(df.a, df.b, limit)),
        [*expected, (None, "a", None)],
    )


def test_within_edits_threshold_is_exact_for_long_texts(table):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abé😀 ", k=rng.randint(700, 1400))) for _ in range(20)
    ] + ["ab" * 500, "a" * 1024]
    pairs = [
        (text, apply_random_edits(text, rng.randint(2, 80), rng) + "#")
        for text in texts
    ]
    pairs += [
        (text, other)
        for text in texts
        for other in (text[:300] + text[420:], f"#{text[::-1]}", "")
    ]
    df = table(
        "a string, b string",
        [*pairs, *(pair[::-1] for pair in pairs), (texts[0], None), (None, "a")],
    )
    df = session.store(
        df.withColumn("distance", F.coalesce(F.levenshtein("a", "b"), F.lit(1)))
    )
    result = df.select(
        *(
            within_edits(df.a, df.b, df.distance - delta).alias(f"less_{delta}")
            for delta in (0, 1)
        )
    )
    assert_same_rows(result, [(True, False)] * 2 * len(pairs) + [(None, None)] * 2)


def test_detects_long_near_duplicate_without_full_levenshtein(table, monkeypatch):
    call_function = F.call_function

    def fail_on_long_input(name, first_arg, *args):
        if name == "levenshtein":
            first_arg = F.when(F.length(first_arg) < 1000, first_arg).otherwise(
                F.raise_error("measured whole")
            )
        return call_function(name, first_arg, *args)

    monkeypatch.setattr(F, "call_function", fail_on_long_input)
    # Synthetic data: generated text and a near duplicate of it.
    line = generate_text(4000, 0)
    docs = table(
        DOCS_SCHEMA,
        [(1, line), (2, apply_random_edits(line, len(line) // 40, random.Random(0)))],
    )
    assert_same_rows(
        dedup_lines(docs, edit_percent=5).select("doc_id", "text"), [(1, line), (2, "")]
    )


def test_small_edit_distances_are_exact_without_quadratic_levenshtein(
    table, monkeypatch
):
    rng = random.Random(0)
    call_function = F.call_function
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(150, 600)))
        for alphabet in ["ab", "abcdefé😀 "] * 100
    ]
    pairs = [
        (text, apply_random_edits(text, rng.randint(0, 10), rng))
        for text in [*texts, *["ab" * 128, "a" * 256] * 10]
    ]
    pairs += [
        (text, other)
        for text in texts[:6]
        for other in (text[9:], text[:-9], f"####{text[:-5]}")
    ]
    pairs += [
        (text * 12, apply_random_edits(text * 12, 100, rng)) for text in texts[:4]
    ]
    df = table("a string, b string", [*pairs, *(pair[::-1] for pair in pairs)])
    df = session.store(df.withColumn("distance", F.levenshtein("a", "b")))

    def fail_on_levenshtein(name, *args):
        return (
            F.raise_error("quadratic").cast("int")
            if name == "levenshtein"
            else call_function(name, *args)
        )

    monkeypatch.setattr(F, "call_function", fail_on_levenshtein)
    df = df.withColumn("more", F.explode(F.lit([-1, 0, 1])))
    is_within_limit = within_edits(df.a, df.b, df.distance + df.more, pieces_from=10**6)
    result = df.select("more", is_within_limit.alias("close"))
    assert_same_rows(result, [(-1, False), (0, True), (1, True)] * 2 * len(pairs))


def test_detects_near_duplicates_in_mixed_unicode_scripts(table):
    # Synthetic data: random lines, each with a copy that has two characters replaced from another script.
    rng = random.Random(0)
    scripts = [
        "abcdef",
        "aéñłš§",
        "a“”–…’",
        "абвэюя",
        "αβγχψω",
        "水火木金土日",
        "a😀😁😂אב",
    ]
    lines = [
        ("".join(rng.choices(script, k=50)), other_script[-1])
        for script, other_script in product(scripts, repeat=2)
    ]
    docs = table(
        DOCS_SCHEMA,
        enumerate(
            f"{line}\n{replacement}{line[1:-1]}{replacement}"
            for line, replacement in lines
        ),
    )
    assert_same_rows(
        dedup_lines(docs).select("doc_id", "text"), enumerate(line for line, _ in lines)
    )


@pytest.mark.parametrize(
    ("max_edits", "min_length", "lines_per_tile"),
    [(2, 8, 2048), (3, 4, 5), (0, 1, 2048)],
)
def test_dedup_lines_matches_brute_force(table, max_edits, min_length, lines_per_tile):
    rng = random.Random(max_edits)
    lines = ["", " \r", *random_texts("abé😀 ", 25, 22, seed=1)]
    for _ in range(400):
        lines.append(apply_random_edits(rng.choice(lines), rng.randint(0, 5), rng))
    ids = rng.sample([-(2**63), 2**63 - 1, *range(-50, 50)], 102)
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 8)))) for doc_id in ids
    ]
    result = dedup_lines(
        table(DOCS_SCHEMA, rows), max_edits, min_length, lines_per_tile
    )
    assert_same_rows(result, dedup_lines_brute_force(rows, max_edits, min_length))
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_multi_pass_dedup_with_edit_percent_matches_brute_force(table, monkeypatch):
    rng = random.Random(0)
    lines = list(random_texts("abé😀 ", 20, 110, seed=2))
    for _ in range(100):
        lines.append(apply_random_edits(rng.choice(lines), rng.randint(0, 40), rng))
    monkeypatch.setattr(line_dedup, "CHARACTERS_PER_PASS", sum(map(len, lines)) // 2)
    rows = list(enumerate(rng.sample(lines, len(lines))))
    assert_same_rows(
        dedup_lines(table(DOCS_SCHEMA, rows), 2, 8, 5, edit_percent=25),
        dedup_lines_brute_force(rows, 2, 8, 25),
    )


@pytest.fixture
def working_tables(monkeypatch):
    """Record each intermediate table write as (file contents, total rows in the intermediate tables still on disk)."""
    store, row_counts, writes = session.store, {}, []

    def store_spy(df, path, *options):
        stored_df = store(df, path, *options)
        table_dir = Path(urlsplit(path).path)
        files = [pq.read_table(file) for file in table_dir.glob("*.parquet")]
        row_counts[table_dir] = sum(map(len, files))
        writes.append(
            (
                files,
                sum(
                    count
                    for directory, count in row_counts.items()
                    if directory.exists()
                ),
            )
        )
        return stored_df

    monkeypatch.setattr(session, "store", store_spy)
    return writes


def test_each_pass_deletes_its_intermediate_tables(table, monkeypatch, working_tables):
    rows = [
        (seed, f"{generate_text(10 + seed, seed)}\n{generate_text(10 + seed, seed)}!")
        for seed in range(60)
    ]
    total_chars = sum(len(text) for _, text in rows)
    peak_rows = []
    for n_passes in (1, 3):
        working_tables.clear()
        monkeypatch.setattr(line_dedup, "CHARACTERS_PER_PASS", total_chars // n_passes)
        result = dedup_lines(table(DOCS_SCHEMA, rows), edit_percent=5)
        assert_same_rows(
            result, [(doc_id, text.split("\n")[0], 2, 0, 1) for doc_id, text in rows]
        )
        peak_rows.append(max(rows_on_disk for _, rows_on_disk in working_tables))
    assert peak_rows[1] < peak_rows[0] / 2


def test_distinct_lines_are_stored_sorted_by_length(table, working_tables):
    dedup_lines(
        table(
            DOCS_SCHEMA,
            [(seed, generate_text(5 + seed * 7 % 40, seed)) for seed in range(100)],
        ),
        edit_percent=5,
    )
    lengths = [file["length"].to_pylist() for file in working_tables[0][0]]
    assert sum(map(len, lengths)) == 100 and lengths == [
        sorted(file_lengths) for file_lengths in lengths
    ]


def test_shared_prefix_alone_produces_no_candidate_pairs(table, monkeypatch):
    original_confirmed = line_dedup._confirmed
    candidate_counts = []

    def confirmed_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(line_dedup, "_confirmed", confirmed_spy)
    rows = [
        (doc_id, f"{generate_text(10, 0)} {letter * 60}")
        for doc_id, letter in enumerate("abcdefgh")
    ]
    assert_same_rows(
        dedup_lines(table(DOCS_SCHEMA, rows), edit_percent=5).select("doc_id", "text"),
        rows,
    )
    assert candidate_counts == [0, 0]


@pytest.mark.parametrize("lines_per_tile", [100, 2048])
def test_deduplicates_similar_lines_without_materializing_all_pairs(
    table, working_tables, lines_per_tile
):
    # Synthetic data: lines with identical character counts, plus near duplicates of the last twenty.
    rng = random.Random(0)
    similar_lines = [
        f"{generate_text(30, 0)[:70]}{''.join(rng.sample(ascii_lowercase, 26))}"
        for _ in range(300)
    ]
    rows = list(
        enumerate(
            [
                *similar_lines,
                *(f"{line[:75]}#{line[76:-1]}#" for line in similar_lines[-20:]),
            ]
        )
    )
    result = dedup_lines(
        table(DOCS_SCHEMA, rows), lines_per_tile=lines_per_tile, edit_percent=5
    )
    assert_same_rows(
        result.select("doc_id", "text"), enumerate([*similar_lines, *[""] * 20])
    )
    assert max(sum(map(len, files)) for files, _ in working_tables) < 20 * len(rows)


def test_dedup_lines_creates_no_dataframe_from_driver_data(spark, table, monkeypatch):
    line = generate_text(20, 0)
    docs = table(DOCS_SCHEMA, [(1, line), (2, f"{line}!")])
    with monkeypatch.context() as patch:
        patch.delattr(type(spark), "createDataFrame")
        result = dedup_lines(docs, edit_percent=5)
    assert_same_rows(result.select("doc_id", "text"), [(1, line), (2, "")])


def test_evenly_spaced_edits_match_up_to_threshold_at_any_length(table):
    rng, cases = random.Random(0), []
    for length in (40, 59, 60, 86, 87, 162, 399, 400, 420, 486, 808, 3000):
        for replacement, extra_edits, order in product(("#", ""), (0, 1), (1, -1)):
            line, n_edits = (
                "".join(rng.choices("abcdefgé😀", k=length)),
                length // 20 + extra_edits,
            )
            edit_positions = {
                (2 * i + 1) * length // (2 * n_edits) for i in range(n_edits)
            }
            edited_line = "".join(
                replacement if pos in edit_positions else char
                for pos, char in enumerate(line)
            )
            pair = [line, edited_line][::order]
            cases.append(("\n".join(pair), "\n".join(pair[: 1 + extra_edits])))
    result = dedup_lines(
        table(DOCS_SCHEMA, enumerate(text for text, _ in cases)), edit_percent=5
    )
    assert_same_rows(
        result.select("doc_id", "text"), enumerate(expected for _, expected in cases)
    )


def test_handles_long_lines_nulls_duplicate_rows_and_column_collisions(table):
    long_line = generate_text(8000, 0)
    rows = [
        (1, long_line),
        (1, long_line),
        (2, f"!{long_line}!\n\nown"),
        (3, f"???{long_line}"),
        (4, None),
        (5, ""),
        (None, long_line),
    ]
    docs = table(
        f"{DOCS_SCHEMA}, row int, n_lines string, col int",
        [(*row, 7, "x", 8) for row in rows],
    )
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "n_exact_removed", "n_near_removed"]
    expected = [
        *[(1, long_line, 7, 1, 8, 0, 0)] * 2,
        (2, "\nown", 7, 2, 8, 0, 1),
        (3, f"???{long_line}", 7, 1, 8, 0, 0),
        (4, None, 7, 0, 8, 0, 0),
        (5, "", 7, 0, 8, 0, 0),
        (None, long_line, 7, 1, 8, 0, 0),
    ]
    assert_same_rows(result, expected)


def test_empty_input_returns_no_rows(table):
    assert dedup_lines(table(DOCS_SCHEMA, [])).count() == 0


def test_query_removes_exact_and_near_duplicate_lines(spark):
    result = to_row_tuples(deduplicated_lines(spark, data_folder("sf0.01")))
    before = [
        line
        for row in read_table_rows("sf0.01", "documents")
        for line in row["text"].split("\n")
        if split_words(line)
    ]
    after = [line for row in result for line in row[1].split("\n") if split_words(line)]
    n_lines, n_exact, n_near = (
        sum(row[column] for row in result) for column in (2, 3, 4)
    )
    assert (n_lines, n_exact, len(after)) == (
        len(before),
        len(before) - len(set(before)),
        len(set(after)),
    )
    assert 0 < n_near == len(set(before) - set(after)) < n_exact
