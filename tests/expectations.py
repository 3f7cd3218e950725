"""Validate built-in query results on any dataset, using reference SQL if available or a custom check otherwise."""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import accumulate, combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tests import models
from tests.support import assert_same_rows, to_row_tuples
from tidewatch.plans.catalog import has_sql, resolve_sql_statements
from tidewatch.sources.tables import SCHEMAS, table_path


class Tables:
    """DuckDB views over a data directory. Each reference SQL statement is materialized at most once."""

    def __init__(self, data_dir: str):
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            self._database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)

    def table(self, sql: str, *dependencies: str) -> pa.Table:
        for dependency in dependencies:
            for name, statement in resolve_sql_statements(dependency).items():
                self._database.execute(
                    f"CREATE TABLE IF NOT EXISTS {name} AS {statement}"
                )
        return pa.table(self._database.sql(sql))

    def rows(self, sql: str, *dependencies: str) -> list[tuple]:
        return to_row_tuples(self.table(sql, *dependencies))

    def now(self, feed: str):
        return self.rows(
            f"SELECT coalesce(max(arrived_at), to_timestamp(0)) FROM {feed}"
        )[0][0]

    def events(self) -> list[tuple]:
        return self.rows(
            "SELECT arrived_at, msg_id, user_name, item, event_ms FROM valid_events",
            "valid_events",
        )

    def lexicon(self) -> dict[str, int]:
        from_clause = "FROM word_lists WHERE list_name = 'lexicon' AND word <> ''"
        return dict(
            self.rows(
                f"SELECT word, greatest(max(freq), 1) {from_clause} GROUP BY word"
            )
        )


get_duckdb_tables = cache(Tables)
CHECKS = {}


def check_query(name: str, result: pa.Table, data_dir: str) -> None:
    tables = get_duckdb_tables(data_dir)
    if has_sql(name):
        expected = tables.table(f"FROM {name}", name)
        assert result.column_names == expected.column_names
        assert_same_rows(result, expected)
    else:
        CHECKS[name](to_row_tuples(result), tables)


def check(function):
    CHECKS[function.__name__] = function
    return function


@check
def rule_reload_alarm_stream(rows, tables):
    reviews = tables.rows(
        "SELECT arrived_at, game_id, list(word) FROM review_phrases WHERE feed = 'segmented' GROUP BY msg_id, 1, 2",
        "review_phrases",
    )
    rule_updates = tables.table("FROM alarm_rules").to_pylist()
    assert_same_rows(
        rows,
        models.simulate_alarms_with_reloads(
            rule_updates, reviews, tables.now("segmented_reviews")
        ),
    )


@check
def user_history_stream(rows, tables):
    assert_same_rows(
        rows, models.user_histories(tables.events(), tables.now("behavior_feed"))
    )


@check
def frequency_buffer_stream(rows, tables):
    assert_same_rows(rows, models.frequency_buffers(tables.events()))


@check
def user_snapshot_upsert(rows, tables):
    assert_same_rows(
        rows, models.build_user_snapshot(tables.events(), tables.now("behavior_feed"))
    )


@check
def audited_event_export(rows, tables):
    events = tables.events()
    input_count = len(tables.table("SELECT msg_id FROM behavior_feed"))
    assert rows == [
        (
            input_count,
            len(events),
            input_count - len(events),
            sum(event[3] for event in events),
        )
    ]


@check
def history_chunked_export(rows, tables):
    expected = tables.rows(
        "SELECT user_name, count(*), max(event_ms) FROM recent_history GROUP BY 1",
        "recent_history",
    )
    assert_same_rows([row[:3] for row in rows], expected)
    chunk_sizes = Counter(row[3:] for row in rows)
    for (writer, chunk_number), size in chunk_sizes.items():
        assert chunk_number == 1 or (writer, chunk_number - 1) in chunk_sizes
        assert size == 64 if (writer, chunk_number + 1) in chunk_sizes else size <= 64


@check
def item_distinct_users_approx(rows, tables):
    exact = tables.rows(
        "SELECT item, count(*), count(DISTINCT user_name) FROM valid_events GROUP BY 1",
        "valid_events",
    )
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in exact])
    errors = [
        (abs(actual[2] - expected[2]), expected[2])
        for actual, expected in zip(sorted(rows), sorted(exact))
    ]
    assert all(row[2] >= 1 for row in rows)
    assert all(error <= max(0.2 * user_count, 5) for error, user_count in errors)
    assert sum(
        error <= max(0.05 * user_count, 2) for error, user_count in errors
    ) >= 0.95 * len(errors)


@check
def event_delay_quantiles_approx(rows, tables):
    delays_by_day = defaultdict(list)
    for arrived_at, _, _, _, event_ms in tables.events():
        if event_ms > 0:
            delays_by_day[arrived_at.date()].append(
                models.epoch_ms(arrived_at) - event_ms
            )
    assert sorted(row[0] for row in rows) == sorted(delays_by_day)
    for day, count, late_count, *quantiles in rows:
        sorted_delays = sorted(delays_by_day[day])
        assert (count, late_count) == (
            len(sorted_delays),
            sum(delay > 72 * 3_600_000 for delay in sorted_delays),
        )
        assert quantiles == sorted(quantiles)
        for q, delay in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(sorted_delays, delay) + 1
            max_rank = bisect_right(sorted_delays, delay)
            assert (
                min_rank <= max_rank
                and min_rank - 0.001 * count - 1
                <= q * count
                <= max_rank + 0.001 * count + 1
            )


@check
def frequent_words_approx_stream(rows, tables):
    exact_counts = dict(tables.rows("FROM word_count WHERE word <> ''", "word_count"))
    approx_counts = dict(rows)
    total_words = sum(exact_counts.values())
    assert len(approx_counts) == len(rows)
    assert {
        word for word, count in exact_counts.items() if count >= total_words / 1000
    } <= approx_counts.keys()
    for word, estimate in rows:
        assert (
            exact_counts[word] >= total_words / 2000
            and 0 <= exact_counts[word] - estimate <= total_words / 5000
        )


@check
def table_to_cells(rows, tables):
    reviews = tables.table(
        "SELECT * REPLACE (epoch_us(arrived_at) // 1000 AS arrived_at) FROM segmented_reviews"
    )
    cells = [
        (str(review["msg_id"]), "review", name, str(value))
        for review in reviews.to_pylist()
        for name, value in review.items()
        if name != "msg_id" and value is not None
    ]
    assert_same_rows(
        rows, [(*cell, "rowkey:{},列族:{},列:{},值:{}".format(*cell)) for cell in cells]
    )


@check
def balanced_comment_shards(rows, tables):
    assert_same_rows(
        [row[:3] for row in rows],
        tables.rows("SELECT msg_id, user_name, body FROM comment_feed"),
    )
    shard_sizes = Counter(row[3] for row in rows)
    assert shard_sizes.keys() <= set(range(10))
    assert all(
        abs(shard_sizes[shard] - len(rows) / 10) <= len(rows) / 100 + 30
        for shard in range(10)
    )


@check
def most_probable_segmentation(rows, tables):
    model = models.UnigramModel(tables.lexicon())
    texts = dict(
        tables.rows(
            "SELECT msg_id, replace(coalesce(body, ''), chr(9), ' ') FROM comment_feed"
        )
    )
    assert sorted(row[0] for row in rows) == sorted(texts)
    for msg_id, score, tokens in rows:
        text = texts[msg_id]
        assert "".join(tokens) == text
        starts = accumulate(map(len, tokens), initial=0)
        assert all(
            token in model.tokens_at(text, start)
            for token, start in zip(tokens, starts)
        )
        assert (
            score
            == pytest.approx(model.best_score(text))
            == sum(map(model.score, tokens))
        )


@check
def lexicon_reestimation(rows, tables):
    texts = [body for (body,) in tables.rows("SELECT body FROM comment_feed")]
    assert_same_rows(rows, models.reestimate_weights(texts, tables.lexicon()).items())


@check
def page_paragraphs(rows, tables):
    pages = tables.rows("SELECT page_id, html FROM pages")
    assert_same_rows(
        rows,
        [
            (page_id, *entry)
            for page_id, html in pages
            for entry in enumerate(models.extract_paragraphs(html), 1)
        ],
    )


@check
def person_json_decode(rows, tables):
    lines = tables.rows(
        "SELECT line_id, line FROM profile_lines WHERE origin = 'person_json'"
    )
    expected = [
        (line_id, i, *person)
        for line_id, line in lines
        for i, person in enumerate(models.persons(line), 1)
    ]
    assert_same_rows(rows, expected)


@check
def profile_json_encode(rows, tables):
    profiles = {
        name: fields
        for name, *fields in tables.rows("FROM profile_cogroup", "profile_cogroup")
    }
    assert sorted(row[0] for row in rows) == sorted(profiles)
    for name, document, address_count, phone_count in rows:
        addresses, phones = profiles[name]
        address_parts = [f"{address}#".split("#") for address in addresses]
        parsed_addresses = [
            {"city": city, "postcode": postcode or None}
            for city, postcode, *_ in address_parts
        ]
        assert json.loads(document) == {
            "username": name,
            "addresses": parsed_addresses,
            "phones": Counter(phones),
        }
        assert (address_count, phone_count) == (
            len(addresses),
            len(phones),
        ) and "\n" not in document


@check
def review_json_round_trip(rows, tables):
    source_rows = tables.rows("SELECT * EXCLUDE arrived_at FROM segmented_reviews")
    assert_same_rows([(row[0], *row[3:]) for row in rows], source_rows)
    for _, key, message, *values in rows:
        assert key == str(values[0]) and "\n" not in message
        assert json.loads(message) == dict(
            zip(["gameId", "gameName", "review", "reviewSeg"], values)
        )


@check
def review_sample(rows, tables):
    feed = tables.rows("FROM review_feed")
    assert len(set(rows)) == len(rows) and set(rows) <= set(feed)
    for key_fn in (lambda row: None, lambda row: row[2], lambda row: row[1].date()):
        sample_counts = Counter(map(key_fn, rows))
        assert all(
            abs(sample_counts[key] - n / 2) <= 3 * math.sqrt(n)
            for key, n in Counter(map(key_fn, feed)).items()
        )


def _split_train_test(rows, tables):
    """Split rows into train and test sets, holding out the last seven days.

    The first field must be the arrival time; it is dropped from the output.
    """
    cutoff = tables.now("segmented_reviews") - timedelta(days=7)
    return [row[1:] for row in rows if row[0] < cutoff], [
        row[1:] for row in rows if row[0] >= cutoff
    ]


@check
def learned_segmentation(rows, tables):
    reviews = tables.rows(
        "SELECT arrived_at, msg_id, review_seg FROM segmented_reviews WHERE review_seg IS NOT NULL"
    )
    train_set, test_set = map(dict, _split_train_test(reviews, tables))
    assert sorted(row[0] for row in rows) == sorted(test_set)
    candidate_boundaries = boundary_errors = 0
    for msg_id, length, tokens in rows:
        expected_tokens = [token for token in test_set[msg_id].split("\t") if token]
        assert (
            all(tokens)
            and "".join(tokens) == "".join(expected_tokens)
            and length == len("".join(expected_tokens))
        )
        candidate_boundaries += max(length - 1, 0)
        boundary_errors += len(
            set(accumulate(map(len, tokens)))
            ^ set(accumulate(map(len, expected_tokens)))
        )
    assert len(train_set) < 100 or boundary_errors <= candidate_boundaries * (
        0.15 if len(train_set) >= 1000 else 0.25
    )


@check
def pretrained_segmentation(rows, tables):
    reviews = tables.rows(
        "SELECT msg_id, replace(review, chr(9), ' ') FROM valid_reviews",
        "valid_reviews",
    )
    assert_same_rows([(msg_id, "".join(tokens)) for msg_id, tokens in rows], reviews)
    assert all(all(tokens) for _, tokens in rows)
    if len(rows) > 1000:
        lexicon = tables.lexicon()
        matched_chars = sum(
            len(token)
            for _, tokens in rows
            for token in tokens
            if len(token) > 1 and token in lexicon
        )
        assert matched_chars > 0.3 * sum(len(text) for _, text in reviews)


@check
def search_mode_segmentation(rows, tables):
    lexicon = tables.lexicon()
    terms_by_game = defaultdict(set)
    expected = []
    for game_id, word in tables.rows(
        "SELECT game_id, word FROM active_rule_terms", "active_rule_terms"
    ):
        terms_by_game[game_id].add(word)
    for msg_id, game_id, review in tables.rows(
        "SELECT msg_id, game_id, review FROM valid_reviews", "valid_reviews"
    ):
        base_tokens, tokens = models.longest_cut(review.replace("\t", " "), lexicon), []
        for token, start in zip(
            base_tokens, accumulate(map(len, base_tokens), initial=0)
        ):
            spans = combinations(range(len(token) + 1), 2) if token in lexicon else ()
            subwords = [
                (token[a:b], start + a, True)
                for a, b in spans
                if 1 < b - a < len(token)
            ]
            tokens += [
                (token, start, False),
                *(subword for subword in subwords if subword[0] in lexicon),
            ]
        review_terms = {
            "".join(base_tokens[i : i + length])
            for i in range(len(base_tokens))
            for length in range(1, 5)
        }
        review_terms |= {word for word, _, _ in tokens}
        tokens.sort(key=lambda token: (token[1], len(token[0])))
        expected.append(
            (msg_id, game_id, tokens, sorted(terms_by_game[game_id] & review_terms))
        )
    assert_same_rows(rows, expected)


@check
def review_harvest(rows, tables):
    pages = tables.rows(
        "SELECT page_id, game_id, html FROM review_pages WHERE game_id IS NOT NULL"
    )
    expected = [
        (page_id, position, game_id, str(game_id), text)
        for page_id, game_id, html in pages
        for position, text in enumerate(
            models.extract_paragraphs(html, "div", "item-text-body"), 1
        )
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    for *_, key, review, payload in rows:
        assert (
            json.loads(payload) == {"gameId": key, "review": review}
            and "\n" not in payload
        )


@check
def learned_spam_scores(rows, tables):
    labelled_rows = tables.rows(
        "SELECT arrived_at, msg_id, reason IS NOT NULL FROM judged_reviews "
        "WHERE feed = 'segmented' AND coalesce(reason, 'pattern') = 'pattern'",
        "judged_reviews",
    )
    train_set, test_set = _split_train_test(labelled_rows, tables)
    assert_same_rows([row[:2] for row in rows], test_set)
    assert all(0 <= row[2] <= 1 for row in rows)
    spam_scores, ham_scores = (
        [score for _, is_spam, score in rows if is_spam == label]
        for label in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in spam_scores for neg in ham_scores
    )
    n_train_spam = sum(is_spam for _, is_spam in train_set)
    assert n_train_spam < 80 or u_statistic >= len(spam_scores) * len(ham_scores) * (
        0.85 if n_train_spam >= 500 else 0.6
    )
