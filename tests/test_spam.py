"""Tests for the spam filter. Patterns and reviews are synthetic test data."""

import pytest

from tests.support import assert_same_rows, at, to_row_tuples
from tidewatch.operators import spam
from tidewatch.operators.spam import SpamPolicy, build_pattern_report

MACROS = [
    ("<m>", "x"),
    ("<m>", "[0-9]"),
    ("<m>", None),
    ("<or>", "加群|私聊"),
    ("<outer>", "<m>!"),
    ("<void>", None),
]
PATTERNS = {
    11: ("id<m>{3}", "id[0-9]{3}", "usable"),
    12: ("<or>领", "加群|私聊领", "usable"),
    13: ("<outer>", "<m>!", "usable"),
    14: ("^(?=.*送)(?=.*\\d)", "^(?=.*送)(?=.*\\d)", "usable"),
    15: ("id<m>{3}", "id[0-9]{3}", "usable"),
    16: ("(?<!不)卖号.*钱", "(?<!不)卖号.*钱", "usable"),
    17: ("x<void>", None, "unknown_macro"),
    18: ("(<m>", "([0-9]", "invalid"),
    19: ("", None, "empty"),
    20: (None, None, "empty"),
}


@pytest.fixture(scope="module")
def entries(table):
    macros = [
        (entry_id, "macro", name, body, None)
        for entry_id, (name, body) in enumerate(MACROS)
    ]
    patterns = [
        (entry_id, "pattern", None, body, "ads")
        for entry_id, (body, _, _) in PATTERNS.items()
    ]
    return table("spam_patterns", reversed(macros + patterns))


@pytest.fixture(autouse=True, params=[1000, 2], ids=["one pass", "several passes"])
def page_size(request, monkeypatch):
    monkeypatch.setattr(spam, "PAGE_SIZE", request.param)


def make_reviews(table, texts):
    return table(
        "segmented_reviews",
        [(msg_id, at(), 1, None, text, "") for msg_id, text in enumerate(texts)],
    )


def test_macros_are_expanded_once_as_plain_text(entries):
    assert_same_rows(
        build_pattern_report(entries),
        [(pattern_id, "ads", *rest) for pattern_id, (_, *rest) in PATTERNS.items()],
    )


def test_first_failed_check_determines_rejection_reason(table, entries):
    expected_by_text = {
        None: ("malformed", None),
        "id123": ("no_han", None),
        '<a title="好">ok</a>': (None, None),
        "好" * 9_998 + "😀<br>": (None, None),
        "好" * 9_998 + "加群": ("too_long", None),
        "加群 i<b>d123": ("pattern", 11),
        "好 ID123 私聊": (None, None),
        "好 加群": ("pattern", 12),
        "1 送": ("pattern", 14),
        "１ 送": (None, None),
        "1\r送": (None, None),
        "不卖号 钱": (None, None),
    }
    classified_df = SpamPolicy.from_table(entries).judge(
        make_reviews(table, expected_by_text)
    )
    assert to_row_tuples(classified_df.select("reason", "pattern_id")) == list(
        expected_by_text.values()
    )


def test_duplicate_patterns_have_no_exclusive_hits(table, entries):
    hits_df = SpamPolicy.from_table(entries).pattern_hits(
        make_reviews(table, ["好 id123", "加群 id123", "加群", "id123"])
    )
    expected_counts = {
        11: (2, 2, 0),
        12: (2, 1, 1),
        13: (0, 0, 0),
        14: (0, 0, 0),
        15: (2, 0, 0),
        16: (0, 0, 0),
    }
    assert_same_rows(
        hits_df,
        [
            (pattern_id, "ads", *counts)
            for pattern_id, counts in expected_counts.items()
        ],
    )


def test_script_and_max_length_are_configurable_and_patterns_are_optional(table):
    classified_df = SpamPolicy(script="[a-z]", max_length=3).judge(
        make_reviews(table, ["ok", "好", "long"])
    )
    assert [row.reason for row in classified_df.collect()] == [
        None,
        "no_han",
        "too_long",
    ]
