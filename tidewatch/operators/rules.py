"""Keyword rules: versioning, term extraction, and matching against reviews."""

from __future__ import annotations

import logging
from datetime import timedelta
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import format_counts, sliding
from tidewatch.operators.aggregates import latest
from tidewatch.operators.joins import prepare_lookup_table
from tidewatch.operators.timeline import is_valid_at, add_validity_intervals
from tidewatch.session import materialize

log = logging.getLogger(__name__)

RULE_RELOAD_INTERVAL = timedelta(minutes=30)
MAX_PHRASE_TOKENS = 4
# The rule_state of an enabled rule, and the rule_type that scores by mean rather than sum.
STATE_ON = 0
TYPE_MEAN = 0

_COUNTER_KEY = ["game_id", "rule_id", "word"]
_RULES_PER_WARNING = 100


def _add_status_and_terms(versions: DataFrame) -> DataFrame:
    """Add ``status`` and the sorted ``terms``, which are empty unless the version is active."""
    terms = F.sort_array(
        F.array_remove(
            F.array_distinct(F.split(F.coalesce("words", F.lit("")), " ")), ""
        )
    )
    status = (
        F.when(F.col("rule_state") != STATE_ON, "off")
        .when(F.col("threshold") < 1, "bad_threshold")
        .when(F.size(terms) == 0, "no_words")
        .otherwise("active")
    )
    return versions.withColumns(
        {
            "status": status,
            "terms": F.when(status == "active", terms).otherwise(F.array()),
        }
    )


def _build_static_rule_set(versions: DataFrame) -> DataFrame:
    unbounded = F.lit(None).cast("timestamp")
    return materialize(
        _add_status_and_terms(versions).withColumns(
            {"valid_from": unbounded, "valid_to": unbounded}
        )
    )


def get_current_rules(edits: DataFrame) -> DataFrame:
    """Return the latest version of each rule by ``edit_id``, with an unbounded validity interval."""
    return _build_static_rule_set(latest(edits, ["rule_id"], ["edit_id"]))


def get_previous_rules(edits: DataFrame) -> DataFrame:
    """Return the version of each rule before its latest edit, or its only version if it was never edited."""
    latest_edit_ids = edits.groupBy("rule_id").agg(F.max("edit_id").alias("_newest"))
    flagged = edits.join(latest_edit_ids, "rule_id").withColumn(
        "_older", F.col("edit_id") < F.col("_newest")
    )
    return _build_static_rule_set(
        latest(flagged, ["rule_id"], ["_older", "edit_id"]).drop("_newest", "_older")
    )


def build_rule_timeline(
    edits: DataFrame, reload_interval: timedelta = RULE_RELOAD_INTERVAL
) -> DataFrame:
    """Build a versioned rule set where each edit takes effect at the first reload at or after its ``edited_at``."""
    return materialize(
        _add_status_and_terms(
            add_validity_intervals(
                edits, "rule_id", "edit_id", "edited_at", reload_interval
            )
        )
    )


def explode_rule_terms(rules: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return one row per active rule version and ``word``, with ``game_id``, ``rule_id`` and any ``extra_cols``."""
    return rules.select(
        "game_id", "rule_id", F.explode("terms").alias("word"), *extra_cols
    )


def faulty_rules(rules: DataFrame) -> DataFrame:
    """Return the currently enabled rules that are invalid because they have no terms or a threshold below 1."""
    is_faulty = (
        F.col("status").isin("bad_threshold", "no_words") & F.col("valid_to").isNull()
    )
    return rules.filter(is_faulty).select("rule_id", "edit_id", "status")


def report_faulty_rules(rules: DataFrame, path: str | None = None) -> None:
    """Log all :func:`faulty_rules` in batched warnings, and write them to ``path`` as Parquet if it is given."""
    faulty = faulty_rules(rules).orderBy("rule_id")
    if path:
        faulty.write.parquet(path)
    labels = (f"{rule.rule_id} ({rule.status})" for rule in faulty.toLocalIterator())
    while batch := list(islice(labels, _RULES_PER_WARNING)):
        log.warning("Ignoring faulty rules: %s", ", ".join(batch))


def match_terms(
    reviews: DataFrame, rules: DataFrame, max_tokens: int = MAX_PHRASE_TOKENS
) -> DataFrame:
    """Return one row per review and matching rule term for its game.

    A term matches if it equals the concatenation of 1 to ``max_tokens`` adjacent tokens.
    """
    return match_indexed(reviews, index_terms(rules), max_tokens)


def index_terms(rules: DataFrame) -> DataFrame:
    """Index rule terms by their one- and two-character prefixes."""
    prefixes = F.array_distinct(
        F.array(F.substring("word", 1, 1), F.substring("word", 1, 2))
    )
    return prepare_lookup_table(
        explode_rule_terms(rules, "valid_from", "valid_to").withColumn(
            "_opening", F.explode(prefixes)
        )
    )


def match_indexed(
    reviews: DataFrame, index: DataFrame, max_tokens: int = MAX_PHRASE_TOKENS
) -> DataFrame:
    """Match terms like :func:`match_terms`, using a prebuilt index that can be reused across batches.

    Each token is looked up once, by game and two-character prefix, and n-grams are built only for terms
    with that prefix. As long as the rules are small enough to broadcast, only matches are shuffled.
    """
    token_cols = [f"_token{offset}" for offset in range(max_tokens)]
    tokenized = reviews.select(
        "msg_id", "arrived_at", "game_id", F.split("review_seg", "\t").alias("_tokens")
    )
    token_windows = tokenized.select(
        "msg_id", "arrived_at", "game_id", F.inline(sliding("_tokens", token_cols))
    )
    ngrams = [F.concat(*token_cols[:length]) for length in range(1, max_tokens + 1)]
    return (
        token_windows.withColumn("_opening", F.substring(token_cols[0], 1, 2))
        .join(index, ["game_id", "_opening"])
        .filter(F.col("word").isin(*ngrams) & is_valid_at(F.col("arrived_at")))
        .select("msg_id", "arrived_at", *_COUNTER_KEY)
        .distinct()
    )


def collect_words_by_game(rules: DataFrame) -> DataFrame:
    """Build a static lookup table of the distinct ``rule_words`` for each game."""
    return prepare_lookup_table(
        explode_rule_terms(rules)
        .groupBy("game_id")
        .agg(F.collect_set("word").alias("rule_words"))
    )


def build_ngrams(tokens_col: str, max_tokens: int = MAX_PHRASE_TOKENS) -> Column:
    """Build concatenated n-grams of 1 to ``max_tokens`` tokens from an array column. The result may contain nulls."""
    field_names = [f"token{offset}" for offset in range(max_tokens)]

    def concat_prefixes(window: Column) -> Column:
        return F.array(
            *[
                F.concat(*[window[name] for name in field_names[:length]])
                for length in range(1, max_tokens + 1)
            ]
        )

    return F.flatten(F.transform(sliding(tokens_col, field_names), concat_prefixes))


def search_keywords(reviews: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``keywords`` to reviews tokenized for search: the game's rule terms that match an n-gram or a subword."""
    subwords, base_tokens = (
        F.filter("tokens", lambda token: token.is_inner == flag)["word"]
        for flag in (True, False)
    )
    joined = reviews.join(collect_words_by_game(rules), "game_id", "left").withColumn(
        "_base", base_tokens
    )
    matched_terms = F.array_intersect(
        "rule_words", F.concat(subwords, build_ngrams("_base"))
    )
    return joined.select(
        *reviews.columns,
        F.sort_array(F.coalesce(matched_terms, F.array())).alias("keywords"),
    )


def count_reviews_per_keyword(search_results: DataFrame) -> DataFrame:
    """Count ``reviews`` per game and ``keyword`` in the output of :func:`search_keywords`."""
    exploded = search_results.select("game_id", F.explode("keywords").alias("keyword"))
    return exploded.groupBy("game_id", "keyword").agg(F.count("*").alias("reviews"))


def carry_over_counters(counters: DataFrame, rules: DataFrame) -> DataFrame:
    """Migrate hit counters to a new rule set.

    Retained terms keep their ``hits`` and are flagged ``carried``, new terms start at 0, and removed terms are dropped.
    """
    joined = explode_rule_terms(rules).join(counters, _COUNTER_KEY, "left")
    return joined.select(
        *_COUNTER_KEY,
        F.coalesce("hits", F.lit(0)).alias("hits"),
        F.col("hits").isNotNull().alias("carried"),
    )


def count_term_hits(reviews: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the reviews matching each term of each active rule as ``hits``, including terms with no matches."""
    hit_counts = (
        match_terms(reviews, rules)
        .groupBy(*_COUNTER_KEY)
        .agg(F.count("*").alias("hits"))
    )
    return carry_over_counters(hit_counts, rules).drop("carried")


def _score_divisor() -> Column:
    return F.when(F.col("rule_type") == TYPE_MEAN, F.size("terms")).otherwise(1)


def min_hits_to_fire() -> Column:
    """Return the total hits needed for a rule version's score to reach its threshold, as an exact integer."""
    return F.col("threshold").cast("bigint") * _score_divisor()


def score_rules(hit_counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each active rule's ``score`` (the mean or sum of its hit counts) and whether it ``fires``."""
    totals = hit_counts.groupBy("rule_id").agg(
        F.sum("hits").alias("total_hits"),
        format_counts(
            F.map_from_entries(F.collect_list(F.struct("word", "hits")))
        ).alias("words_freq"),
    )
    return totals.join(rules, "rule_id").select(
        "rule_id",
        "game_id",
        "threshold",
        "total_hits",
        (F.col("total_hits") / _score_divisor()).alias("score"),
        (F.col("total_hits") >= min_hits_to_fire()).alias("fires"),
        "words_freq",
    )


def audit_rules(rules: DataFrame, games: DataFrame, hit_counts: DataFrame) -> DataFrame:
    """Report each rule's ``status`` and whether its game is ``monitored``.

    For active rules, ``silent_words`` lists the terms with zero hits.
    """
    unmatched_terms = hit_counts.groupBy("rule_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("hits") == 0, F.col("word")))).alias(
            "silent_words"
        )
    )
    return (
        rules.join(games.select("game_id", "entries"), "game_id", "left")
        .join(unmatched_terms, "rule_id", "left")
        .select(
            "rule_id",
            "game_id",
            "status",
            F.col("entries").isNotNull().alias("monitored"),
            "silent_words",
        )
    )
