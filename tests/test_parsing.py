"""Tests for parsing malformed and edge-case input. All malformed lines and personal details are synthetic."""

import json
import random

from tests import models
from tests.support import assert_same_rows, at, random_texts, to_row_tuples
from tidewatch.operators import profiles, reviews
from tidewatch.operators.behavior import parse_events
from tidewatch.operators.logs import filter_by_level, parse_logs
from tidewatch.operators.pages import extract_paragraphs

PAYLOADS = [
    '{"gameId":"7","review":"好玩"}',
    ' { "review" : "\\u597d\\t\\ud83d\\ude00" , "x" : {"gameId":1,"a":1,"a":2} , "game\\u0049d" : "+007" } ',
    '{"gameId":7,"review":"a"}',
    '{"gameId":7,"gameId":"8","review":"a"}',
    '{"gameId":"7","review":"a","review":null}',
    '{"gameId":"7","review":{"a":1,"a":2}}',
    '{"gameId":"7","review":[{"b":{"a":1,"a":2}}],"review":"a"}',
    '{"gameid":"7","Review":"a"}',
    '{"gameId":" 7","review":"a"}',
    '{"gameId":"2147483648","review":"a"}',
    '{"gameId":"-2147483648","review":"\\u3000"}',
    '{"gameId":"7","review":" \\t\\n\\u0000"}',
    '{"gameId":"7","review":"a"} trailing',
    '{"gameId":"7","review":"a"}]',
    '{"gameId":"7","review":"a"},{}',
    '{"gameId":"7","review":"a","x":NaN}',
    '{"gameId":"7","review":"raw\ttab"}',
    "{'gameId':'7','review':'a'}",
    '[{"gameId":"7","review":"a"}]',
    '"{\\"gameId\\":\\"7\\",\\"review\\":\\"a\\"}"',
    *["{}", "[]", "null", "7", "", " ", None],
]
PERSON = '{"username":"ann","attribute":{"age":30,"weight":70}}'
PERSON_LINES = [
    PERSON,
    f" [ {PERSON} , {PERSON} ] ",
    f"{PERSON},{PERSON}",
    f"[{PERSON}],[{PERSON}]",
    f"[[{PERSON}]]",
    f"[{PERSON},null]",
    f"[{PERSON},]",
    json.dumps([PERSON]),
    *[
        PERSON.replace("30", age)
        for age in (
            "30.0",
            "3e1",
            '"30"',
            "null",
            "true",
            "2147483648",
            "-0",
            '"x","age":5',
        )
    ],
    PERSON.replace('"attribute"', '"attribute":5,"attribute"'),
    PERSON.replace("}}", '},"attribute":5}'),
    PERSON.replace("}}", '},"attribute":"{}"}'),
    json.dumps({"username": "ann", "attribute": '{"age":30,"weight":70}'}),
    PERSON.replace('"ann"', "77"),
    *["[]", "[ ]", "[", "", None],
]


def generate_corrupted_texts(text: str, count: int) -> list[str]:
    """Return every truncation of ``text``, plus ``count`` copies with up to two characters replaced or deleted."""
    rng = random.Random(0)
    variants = [text[:end] for end in range(len(text))]
    for _ in range(count):
        characters = list(text)
        for _ in range(rng.randint(1, 2)):
            characters[rng.randrange(len(text))] = rng.choice(["", *'"\\{}[],: 1e\t'])
        variants.append("".join(characters))
    return variants


def test_review_validation_matches_strict_json_parser(table):
    payloads = PAYLOADS + generate_corrupted_texts(
        '{"gameId":"7","x":[1,{"y":"z"}],"review":"a\\nb"}', 3000
    )
    validated = reviews.validate_reviews(
        table("payload string", [(payload,) for payload in payloads])
    )
    assert_same_rows(
        validated, [(payload, *models.validate_review(payload)) for payload in payloads]
    )


def test_person_decoding_matches_strict_json_parser(table):
    lines = list(
        enumerate(PERSON_LINES + generate_corrupted_texts(f"[{PERSON}]", 1500))
    )
    decoded = profiles.decode_persons(table("line_id bigint, line string", lines))
    expected = [
        (line_id, position, *person)
        for line_id, line in lines
        for position, person in enumerate(models.persons(line), 1)
    ]
    assert_same_rows(profiles.explode_persons(decoded), expected)
    reasons = dict(to_row_tuples(decoded.select("line", "reason")))
    assert [reasons[line] for line in (PERSON, "[ ]", "[", None)] == [
        None,
        None,
        "bad_json",
        "bad_json",
    ]
    assert reasons[f"[{PERSON},null]"] == "bad_person"


def test_message_encoding_round_trips(table):
    texts = [
        None,
        *random_texts(
            ['"', "\\", "\t", "\n", "\r", "\0", " ", "😀", "好", "null"], 200, 6
        ),
    ]
    rows = [
        (msg_id, at(msg_id), -msg_id, text, text, text)
        for msg_id, text in enumerate(texts)
    ]
    original = table("segmented_reviews", rows)
    assert_same_rows(
        reviews.decode_messages(reviews.encode_messages(original)).select(
            *original.columns
        ),
        rows,
    )


def test_duplicate_game_entries_do_not_duplicate_reviews(table, join_strategy):
    games = reviews.build_game_lookup(
        table("monitor_games", [(1, 7, "old", at()), (2, 7, None, at())])
    )
    feed = table(
        "payload string",
        [
            (json.dumps({"gameId": game_id, "review": "a"}),)
            for game_id in ("7", "8", "x")
        ],
    )
    screened = reviews.screen_reviews(feed, games).select(
        "game_id", "game_name", "reason"
    )
    assert_same_rows(
        screened,
        [(7, None, None), (8, None, "unmonitored"), (None, None, "bad_game_id")],
    )


def test_malformed_events_get_first_applicable_reject_reason(table):
    expected_by_payload = {
        "-5\t\t007\textra": (-5, "", 7, None),
        "1\tu\t\t": (None, None, None, "short"),
        None: (None, None, None, "short"),
        " 1\tu\tx": (None, None, None, "bad_time"),
        "1\tu\t\tx": (None, None, None, "bad_item"),
    }
    events = parse_events(
        table("payload string", [(payload,) for payload in expected_by_payload])
    )
    assert_same_rows(
        events, [(payload, *fields) for payload, fields in expected_by_payload.items()]
    )


def test_log_level_filter_requires_exact_match(table):
    lines = ['[error]\t\t"a\\b\textra', "[warn]\tm\tc"]
    lines += ["[ERROR]\tm\tc", " [warn]\tm\tc", "[info]\tm\tc", "[error]\tm\t"]
    parsed = parse_logs(
        table(
            "log_lines",
            [("f", line_no, at(), line) for line_no, line in enumerate(lines, 1)],
        )
    )
    assert_same_rows(
        filter_by_level(parsed),
        [("f", 1, "[error]", "", '"a\\b'), ("f", 2, "[warn]", "m", "c")],
    )


def test_tag_and_postcode_parsing_handles_malformed_lines(table):
    lines = [
        "ann\thome\t-0",
        "\t\t+01\tmore",
        "ann\thome\t2",
        "ann\thome\t 0",
        "ann\thome",
        None,
    ]
    tagged = profiles.parse_tagged(table("line string", [(line,) for line in lines]))
    assert [row.reason for row in tagged.collect()] == [
        None,
        None,
        "bad_tag",
        "bad_tag",
        "short",
        "short",
    ]
    lines = [
        "ann town#007#x more",
        " town#007",
        "bob town#",
        "bob town",
        "bob  town#1",
        None,
    ]
    assert_same_rows(
        profiles.count_postcodes(table("line string", [(line,) for line in lines])),
        [("007", 2), (None, 4)],
    )


def test_extract_paragraphs_handles_malformed_html(table):
    expected_by_html = {
        "<ARTICLE id=1><h1>t</h1><P class=x> a <b>b<br><p></p></article><p>out": [
            " a b",
            "",
        ],
        "<article><p>&amp;lt;&#39;</p></article>": ["&lt;'"],
        '<article><p>a<script>var t="</p>";</script><!-- <p>no --><style>p{}</style>b': [
            "ab"
        ],
        "<article><div><p>nested</p></div><img src=x><p>a<i>b</article>c": ["ab"],
        "<article><p>one</p></span><p>1 < 2<![x]></p></article><article><p>one": [
            "one",
            "1 < 2",
            "one",
        ],
        "<article><p>fish &chips": ["fish &chips"],
        "<article><p>"
        + "<i>" * 20_000
        + "</u>" * 20_000
        + "<a " * 20_000: ["<a " * 20_000],
        "<b><article><p>a</b>b</p><p>c</p></article>": ["ab", "c"],
        "<p>x<article><p>a</p></p><p>b</p></article>": ["a", "b"],
        "<article><p>a<!-- hidden": ["a"],
        "<article><p>a<!-- <p>hidden</p> too": ["a"],
        "<articles><p>no</p></articles>": [],
        None: [],
    }
    actual = extract_paragraphs(
        table("page_id bigint, html string", enumerate(expected_by_html))
    )
    assert_same_rows(
        actual,
        [
            (page_id, *paragraph)
            for page_id, texts in enumerate(expected_by_html.values())
            for paragraph in enumerate(texts, 1)
        ],
    )


def test_extract_paragraphs_selects_container_by_css_class(table):
    html = '<div class="wide text"><p>yes</p></div><div class="texts"><p>no</p></div><div class><p>no</p></div>'
    pages = table("page_id bigint, html string", [(1, html)])
    assert to_row_tuples(extract_paragraphs(pages, "DIV", "text")) == [(1, 1, "yes")]
