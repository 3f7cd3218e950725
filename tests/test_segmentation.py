import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import models
from tests.support import (
    assert_same_rows,
    at,
    data_folder,
    get_executed_plan,
    random_texts,
    to_row_tuples,
)
from tidewatch.operators.boundaries import BoundaryModel, segment_with_unknown_words
from tidewatch.operators.lattice import Lattice, build_trie
from tidewatch.operators.learning import SpamModel, area_under_curve
from tidewatch.operators.reviews import encode_raw_messages
from tidewatch.operators.rules import (
    get_current_rules,
    count_reviews_per_keyword,
    search_keywords,
)
from tidewatch.operators.segmentation import (
    Lexicon,
    build_lexicon_entries,
    reestimate_lexicon,
)
from tidewatch.plans.reviews.queries import pretrained_segmentation
from tidewatch.sources.tables import read_table, table_path

LETTERS = "aZ1 好玩😀\0"
TEXTS = st.lists(st.none() | st.text(LETTERS, max_size=10), max_size=5)
WEIGHTS = st.dictionaries(
    st.text(LETTERS, min_size=1, max_size=3), st.integers(1, 50), max_size=25
)
property_test_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def build_lattice(texts, weights) -> tuple[Lattice, np.ndarray]:
    scores = np.log(np.array([*weights.values(), 1]) / max(sum(weights.values()), 2))
    return Lattice(pa.array(texts, pa.string()), build_trie(list(weights))), scores


def enumerate_segmentations(text: str, model: models.UnigramModel) -> list[list[str]]:
    if not text:
        return [[]]
    return [
        [token, *rest]
        for token in model.tokens_at(text, 0)
        for rest in enumerate_segmentations(text[len(token) :], model)
    ]


@property_test_settings
@given(TEXTS, WEIGHTS)
def test_longest_match_equals_left_to_right_scan(texts, weights):
    actual = build_lattice(texts, weights)[0].longest_cut().to_pylist()
    assert actual == [models.longest_cut(text or "", weights) for text in texts]


@property_test_settings
@given(TEXTS, WEIGHTS)
def test_best_cut_returns_highest_scoring_segmentation(texts, weights):
    lattice, scores = build_lattice(texts, weights)
    model = models.UnigramModel(weights)
    for text, actual in zip(texts, lattice.best_cut(scores).to_pylist(), strict=True):
        segmentations = enumerate_segmentations(text or "", model)
        assert actual["tokens"] in segmentations
        assert actual["best_score"] == pytest.approx(
            sum(map(model.score, actual["tokens"]))
        )
        assert actual["best_score"] == pytest.approx(
            max(sum(map(model.score, tokens)) for tokens in segmentations)
        )


@property_test_settings
@given(
    st.lists(st.text("好玩", max_size=7), max_size=4),
    st.dictionaries(st.text("好玩", min_size=1, max_size=3), st.integers(1, 50)),
)
def test_expected_word_counts_match_sum_over_all_segmentations(texts, weights):
    weights = {"好": 1, "玩": 1} | weights
    model = models.UnigramModel(weights)
    expected = Counter()
    for freq, text in enumerate(texts, 1):
        segmentations = [
            (tokens, math.exp(sum(map(model.score, tokens))))
            for tokens in enumerate_segmentations(text, model)
        ]
        for tokens, prob in segmentations:
            for word in tokens:
                expected[word] += freq * prob / sum(prob for _, prob in segmentations)
    lattice, scores = build_lattice(texts, weights)
    word_counts = dict(
        zip(weights, lattice.expected_uses(scores, np.arange(1, len(texts) + 1)))
    )
    assert {
        word: count for word, count in word_counts.items() if count
    } == pytest.approx(expected)


def test_segmentation_matches_reference_with_and_without_broadcast(
    table, join_strategy
):
    weights = {"好玩": 5, "好玩吗": 2, "玩吗": 40, "c++": 1, " 好": 1, "ab": 3}
    word_rows = [
        (word, "lexicon", freq, None)
        for word, freq in [*weights.items(), ("ab", None), ("", 9), (None, 9)]
    ]
    lexicon = Lexicon.from_word_lists(
        table("word_lists", [*word_rows, ("吗好", "watch", None, None)])
    )
    texts = [
        None,
        *random_texts(["好", "玩", "吗", "c++", "ab", "x", "\t", "😀"], 100, 8),
    ]
    df = table("body string", [(text,) for text in texts * 2])
    expected = [(text, models.longest_cut(text or "", weights)) for text in texts * 2]
    assert_same_rows(lexicon.cut_longest(df, "body"), expected)
    model = models.UnigramModel(weights)
    expected = [
        (text, model.best_score((text or "").replace("\t", " "))) for text in texts * 2
    ]
    assert_same_rows(lexicon.cut_most_probable(df, "body").drop("tokens"), expected)


def test_long_texts_are_segmented_without_truncation(table):
    lexicon = Lexicon(table("word string, weight double", [("好玩", 9.0)]))
    df = table(
        "body string", [("好玩。" * 70_000,), ("",), ("玩" * 300_000,)]
    ).coalesce(1)
    assert to_row_tuples(
        lexicon.cut_longest(df, "body").selectExpr("size(tokens)")
    ) == [(140_000,), (0,), (300_000,)]


def test_truncated_utf8_does_not_fail_job(table):
    # The truncated byte sequence is synthetic test data.
    df = table("body binary", [("好玩好".encode()[:-1],)]).selectExpr(
        "cast(body as string)"
    )
    segmented_df = Lexicon(
        table("word string, weight double", [("好玩", 9.0)])
    ).cut_longest(df, "body")
    assert_same_rows(segmented_df.select("tokens"), [(["好玩", "\ufffd"],)])


def test_reestimation_matches_reference(table, join_strategy):
    word_rows = [
        (word, "lexicon", freq, None)
        for word, freq in {"好玩": 5, "好": 0, "未用": 7, "a好": 9}.items()
    ]
    texts = [None, "好玩好玩吗，好玩", "好玩好玩吗", "a好" * 3, "好玩" * 400]
    entries_df = build_lexicon_entries(table("word_lists", word_rows))
    fitted_df = reestimate_lexicon(
        table("body string", [(text,) for text in texts]),
        "body",
        entries_df,
        iterations=2,
    )
    assert_same_rows(
        fitted_df,
        models.reestimate_weights(
            texts, {"好玩": 5, "好": 1, "未用": 7}, iterations=2
        ).items(),
    )


def test_boundary_model_generalizes_to_unseen_text(table):
    train_texts = [
        "游戏\t很\t好玩",
        "好玩\t的\t\t游戏",
        "\t很\t卡顿\t",
        "卡顿\t的\t游戏",
        "",
        None,
    ]
    model = BoundaryModel.train(
        table("seg string", [(text,) for text in train_texts]), "seg"
    )
    df = table("id int, text string", [(1, "游戏卡顿很好玩"), (2, ""), (3, "😀")])
    assert_same_rows(
        model.cut(df, "id", "text"),
        [(1, ["游戏", "卡顿", "很", "好玩"]), (2, []), (3, ["😀"])],
    )
    assert model.accuracy(
        table("seg string", [("游\t戏\t卡顿",)]), "seg"
    ) == pytest.approx(2 / 3)
    lexicon = Lexicon(
        table("word string, weight double", [("游戏", 9.0), ("很好", 9.0)])
    )
    segmented_df = segment_with_unknown_words(
        df.filter("id = 1"), "id", "text", lexicon, model
    )
    assert_same_rows(segmented_df, [(1, ["游戏", "卡顿", "很好", "玩"])])


def test_segmentation_avoids_join_and_shuffle_for_any_lexicon_or_model_size(
    table, join_strategy
):
    df = table("id int, text string", [(1, "游戏卡顿")])
    model = BoundaryModel.train(table("seg string", [("游戏\t卡顿",)]), "seg")
    segmented_df = segment_with_unknown_words(
        df,
        "id",
        "text",
        Lexicon(table("word string, weight double", [("游戏", 9.0)])),
        model,
    )
    assert to_row_tuples(segmented_df) == [(1, ("游戏", "卡顿"))]
    assert "Join" not in get_executed_plan(
        segmented_df
    ) and "Exchange" not in get_executed_plan(segmented_df)


def test_saved_dictionary_and_model_segment_unseen_reviews_accurately(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    dictionary_path = str(tmp_path / "dictionary")
    model_path = str(tmp_path / "model")
    entries_df = build_lexicon_entries(
        read_table(spark, data_dir, "word_lists")
    ).filter(~F.col("word").rlike(r"\s"))
    entries_df.select(
        F.concat_ws(" ", "word", F.col("weight").cast("long"))
    ).write.text(dictionary_path)
    segmented_df = read_table(spark, data_dir, "segmented_reviews")
    BoundaryModel.train(
        segmented_df.filter("msg_id % 5 != 0"), "review_seg", model_path
    )
    holdout_df = segmented_df.filter("msg_id % 5 = 0").withColumn(
        "review", F.replace("review_seg", F.lit("\t"))
    )
    encode_raw_messages(holdout_df).write.parquet(
        table_path(str(tmp_path), "review_feed")
    )

    ground_truth = dict(to_row_tuples(holdout_df.select("msg_id", "review_seg")))
    num_positions = 0
    num_errors = 0
    for msg_id, tokens in to_row_tuples(
        pretrained_segmentation(spark, str(tmp_path), dictionary_path, model_path)
    ):
        num_positions += len("".join(tokens)) - 1
        num_errors += len(
            set(accumulate(map(len, tokens)))
            ^ set(accumulate(map(len, ground_truth[msg_id].split("\t"))))
        )
    assert num_errors < 0.05 * num_positions


def test_search_mode_finds_keyword_inside_compound_word(table):
    lexicon = Lexicon(
        table(
            "word string, weight double",
            [(word, 1.0) for word in ("ab", "bc", "abc", "cd", "b")],
        )
    )
    reviews_df = table(
        "msg_id int, game_id bigint, review string",
        [(1, 7, "😀abcd"), (2, 7, "xab"), (3, 8, "ab")],
    )
    rules_df = get_current_rules(
        table("alarm_rules", [(1, at(), 1, None, 7, None, 1, "cd bc abcd ab b", 1, 0)])
    )
    matches_df = search_keywords(lexicon.cut_for_search(reviews_df, "review"), rules_df)
    first_review_tokens = [
        ("😀", 0, False),
        ("ab", 1, True),
        ("abc", 1, False),
        ("bc", 2, True),
        ("d", 4, False),
    ]
    expected = [
        (1, first_review_tokens, ["ab", "abcd", "bc"]),
        (2, [("xab", 0, False)], []),
        (3, [("ab", 0, False)], []),
    ]
    assert_same_rows(matches_df.select("msg_id", "tokens", "keywords"), expected)
    assert_same_rows(
        count_reviews_per_keyword(matches_df),
        [(7, word, 1) for word in ("ab", "abcd", "bc")],
    )


def test_single_spam_token_raises_score_and_duplicate_spam_does_not_bias_other_tokens(
    table,
):
    # The spam reviews are synthetic test data.
    schema = "msg_id int, review string, is_spam boolean"
    train_rows = [(0, "游戏好玩加群123", True)] * 500 + [
        (0, "游戏好玩" + "啊" * repeats, False) for repeats in range(9)
    ]
    holdout_df = table(
        schema,
        [
            (1, "游戏" * 50 + "987", True),
            (2, "游戏好玩", False),
            (3, "", False),
            (4, None, False),
        ],
    )
    scores = dict(
        to_row_tuples(SpamModel.train(table(schema, train_rows)).score(holdout_df))
    )
    assert 1 > scores[1] > scores[2] == scores[3] == scores[4] > 0


def test_auc_counts_ties_as_half(table):
    df = table(
        "spam boolean, score double",
        [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)],
    )
    assert area_under_curve(df, "spam", "score") == 3.5 / 4
    assert area_under_curve(df.filter("spam"), "spam", "score") is None
