import re
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import at, random_texts, to_row_tuples
from tidewatch.functions import times
from tidewatch.functions.markup import strip_html, strip_tags
from tidewatch.functions.prefilter import contains_any, extract_literal_prefixes
from tidewatch.functions.text import (
    format_counts,
    render_template,
    split_fields,
    strict_integer,
)

CONTROL_CHARS = "".join(map(chr, range(0x21)))


def test_split_fields_drops_only_trailing_empty_fields(apply):
    lines = [" a  b  ", "", "   ", None, "a\tb　c"]
    assert apply(lambda line: split_fields(line, " "), lines) == [
        ["", "a", "", "b"],
        [""],
        [],
        [],
        ["a\tb　c"],
    ]
    assert apply(lambda line: split_fields(line, "|"), ["a|b||"]) == [["a", "b"]]


def test_strict_integer_accepts_only_ascii_digits_with_optional_sign(apply):
    valid_cases = {
        "7": 7,
        "+007": 7,
        "-0": 0,
        "0" * 30 + "1": 1,
        "-9223372036854775808": -(2**63),
    }
    invalid_inputs = [
        "",
        " 7",
        "7 ",
        "7\n",
        "7.0",
        "1e3",
        "７",
        "+",
        "7L",
        "9223372036854775808",
        None,
    ]
    assert apply(strict_integer, [*valid_cases, *invalid_inputs]) == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]
    assert apply(
        lambda text: strict_integer(text, "int"), ["2147483647", "2147483648"]
    ) == [2**31 - 1, None]


def test_render_template_inserts_values_unescaped_and_nulls_as_empty_strings(apply):
    assert apply(lambda _: render_template("<p>{value}%s</p>"), ["a&{b}", None]) == [
        "<p>a&{b}%s</p>",
        "<p>%s</p>",
    ]


def test_format_counts_sorts_words_by_code_point(apply):
    counts = [{"a1": 2, "a": 0, "😀": 1, "～": 3, "B": 4}]
    assert apply(format_counts, counts, "map<string, bigint>") == [
        "B:4 a:0 a1:2 ～:3 😀:1"
    ]


def test_markup_stripping_examples(apply):
    texts = [" <script>x</script><b>y</b> ", " y ", "<>", "a &amp; b　", None]
    assert apply(strip_tags, texts) == ["xy", " y ", "<>", "a &amp; b　", None]
    assert apply(strip_html, texts) == ["y", "y", "<>", "a &amp; b　", None]


def test_markup_stripping_matches_reference_regexes(apply):
    fragments = [
        "<",
        ">",
        "<script",
        "</script>",
        "<STYLE",
        "</sTyle>",
        "<b>",
        "a",
        " ",
        "\n",
        "$1",
        "\\",
        "\0",
        "😀",
    ]
    texts = random_texts(fragments, 3000, 12)
    tag_re = re.compile("<[^>]+>")
    script_re, style_re = (
        re.compile(f"(?is)<{name}[^>]*>.*?</{name}>") for name in ("script", "style")
    )
    assert apply(strip_tags, texts) == [
        tag_re.sub("", text).strip(CONTROL_CHARS) if tag_re.search(text) else text
        for text in texts
    ]
    expected = [
        tag_re.sub("", style_re.sub("", script_re.sub("", text))).strip(CONTROL_CHARS)
        for text in texts
    ]
    assert apply(strip_html, texts) == expected


def test_long_unclosed_markup_is_preserved(apply):
    texts = ["<" * 500_000, "<>" * 250_000, "<script" * 70_000]
    assert apply(strip_tags, texts) == apply(strip_html, texts) == texts


@pytest.mark.parametrize(
    "regex, words",
    [
        ("ab|cd", ["ab", "cd"]),
        ("(ab|cd).*?(e|f)", ["ab", "cd"]),
        (r"ab\d+", ["ab"]),
        ("abc?", ["ab"]),
        (r"ab\Q\E?", ["a"]),
        ("a{0}b", []),
        ("(ab|cd)?x", []),
        ("(ab|)x", []),
        ("ab.|cd", []),
        ("(?i)ab", []),
        ("^ab", []),
    ],
)
def test_extract_literal_prefixes(regex, words):
    assert extract_literal_prefixes(regex) == words


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*"abc|()?*+.^", "(a|bc)", "{0,2}", r"\(", r"\|", "[(a|b)]"])
    ),
    st.text("abc(|"),
)
def test_regex_match_starts_with_an_extracted_prefix(fragments, text):
    regex = "".join(fragments)
    try:
        match = re.search(regex, text[:12])
    except re.error:
        return
    if match and extract_literal_prefixes(regex):
        assert match[0].startswith(tuple(extract_literal_prefixes(regex)))


def test_contains_any_matches_substring_search(apply):
    alphabet = list("abcXY_09好玩卡顿闪退𠀀é")
    words = {word for word in random_texts(alphabet, 60, 3, seed=1) if len(word) > 1}
    texts = random_texts([*alphabet, " ", "-"], 500, 6)
    assert apply(lambda text: contains_any(text, words), texts) == [
        any(w in text for w in words) for text in texts
    ]


def test_intervals_are_epoch_aligned(table):
    df = table("time timestamp", [(at(3),), (at(5.999999),), (at(-0.000001),)])
    interval = timedelta(seconds=3)
    bounds = [
        times.interval_start(df.time, interval),
        times.next_boundary(df.time, interval),
    ]
    assert to_row_tuples(df.select(*bounds, times.utc_date(df.time))) == [
        (at(3), at(3), date(2025, 1, 1)),
        (at(3), at(6), date(2025, 1, 1)),
        (at(-3), at(0), date(2024, 12, 31)),
    ]


def test_add_duration_ignores_daylight_saving(apply):
    assert apply(
        lambda time: times.add_duration(time, timedelta(days=3)),
        [at(days=66)],
        "timestamp",
    ) == [at(days=69)]


def test_format_epoch_uses_given_time_zone(apply):
    expected_by_epoch_ms = {
        0: "1970-01-01 08:00:00",
        -1: "1970-01-01 07:59:59",
        # This local time does not exist in the session time zone (DST gap).
        1741458600000: "2025-03-09 02:30:00",
        -62135625600000: "0001-01-01 00:00:00",
        -62135625600001: None,
        253402271999999: "9999-12-31 23:59:59",
        253402272000000: None,
        2**63 - 1: None,
        -(2**63): None,
    }
    for unit, values in (
        ("milliseconds", expected_by_epoch_ms),
        ("seconds", [value // 1000 for value in expected_by_epoch_ms]),
    ):
        actual = apply(
            lambda epoch: times.format_epoch(
                epoch, unit, "yyyy-MM-dd HH:mm:ss", "+08:00"
            ),
            values,
            "bigint",
        )
        assert actual == list(expected_by_epoch_ms.values())
    paris_times = apply(
        lambda epoch: times.format_epoch(epoch, "seconds", "d MMM, H", "Europe/Paris"),
        [0],
        "int",
    )
    assert paris_times == ["1 Jan, 1"]


def test_day_bounds_align_to_local_midnight(apply):
    def get_bounds(epoch):
        return F.array(*times.day_bounds(epoch, "seconds", "+08:00"))

    assert apply(get_bounds, [57599, 57600, 2**62], "bigint") == [
        [-28800, 57600],
        [57600, 144000],
        [None, None],
    ]
    with pytest.raises(ValueError, match="unit"):
        times.epoch_seconds(F.lit(1), "minutes")
