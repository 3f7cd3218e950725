"""Corpus-wide line deduplication by exact match or edit distance, implemented entirely in Spark SQL.

If a line is split into k + 1 segments, at least one is unchanged after k edits. Each distinct line is therefore
indexed by its length band and segments, and probes the index with the substrings that could be a segment of an
equally long or slightly longer line (Li, Deng, Wang and Feng, "Pass-Join", 2011). This blocking step shuffles only
hashes. The earliest line with a blocking key is its leader, and the rest are followers. Comparing a line with its
leaders resolves most near duplicates. Only unmatched lines are then compared with the other followers of those
leaders, stopping at the first match. Follower pairs are never materialized or compared twice. Each pass handles the
pairs whose longer line falls in one length range, and leaves only the positions of its matches on disk.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.columns import (
    bind,
    has_word,
    index_range,
    restore_input_columns,
    alias_input_columns,
)
from tidewatch.llm.edit_distance import within_edits
from tidewatch.operators.layout import compute_once
from tidewatch.session import scratch_tables, store

LINES_PER_TILE = 2048
# Edit distance is expensive, so even followers that fit in one tile are salted across a few tasks.
_LINES_PER_PROBE_SALT = 128
_MAX_PROBE_SALTS = 8
# Minimum line length at which a chunked comparison is worth trying first.
_LONG_LINE_THRESHOLD = 4096
# Passes bound the size of intermediate tables and keep the pre-shuffle Bloom filter on lookups from saturating.
CHARACTERS_PER_PASS = 2**28
_MAX_PASSES = 32
_MAX_BITMAP_WORDS = 2**21
_PAGE_SHIFT = 14
# Small Parquet pages of lines sorted by length let a pass skip most lines outside its range.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
_BAND_RATIO = 1.25
# Beyond this many segments from either end, the search windows of adjacent segments overlap.
_END_SEGMENTS = 10
_MIDDLE_ZONE = 2 * _END_SEGMENTS
# Space and lowercase letters, most frequent first, so little of the line is left to scan for the rare ones.
_COUNTED_CHARS = " etaoinshrdlcumwfgypbvkjxqz"
# UTF-8 prefixes (all but the last byte) of Latin, Cyrillic and Greek letters and of typographic punctuation.
_COMMON_PREFIXES = ("c3", "e280", "c2", "c4", "c5", "d0", "d1", "ce", "cf")
_LINES_PER_DOCUMENT = 2**31
_POSITION_COLUMNS = ("doc_id", "line_no")


class _MatchRule(NamedTuple):
    """Edit distance thresholds for treating two lines as near duplicates."""

    max_edits: int
    edit_percent: int
    min_length: int

    def limit(self, length: Column) -> Column:
        return F.greatest(
            F.floor(length.cast("long") * self.edit_percent / 100),
            F.lit(self.max_edits),
        ).cast("int")

    def longest_match(self, length: Column) -> Column:
        return F.greatest(
            F.floor(length.cast("long") * 100 / (100 - self.edit_percent)),
            length + self.max_edits,
        )

    def width(self, band: Column) -> Column:
        """Return a segment width at which every line in the band fits one more segment than its edit limit."""
        shortest = F.greatest(F.floor(F.pow(_BAND_RATIO, band)), F.lit(self.min_length))
        scaled_limit = F.greatest(
            shortest * self.edit_percent, F.lit(100 * self.max_edits)
        )
        return F.greatest(
            F.floor(100 * shortest / (scaled_limit + 100)), F.lit(1)
        ).cast("int")


class _IndexPass(NamedTuple):
    """Length range and total character count of the lines indexed in one pass."""

    shortest: int
    longest: int
    characters: int


def _length_band(length: Column) -> Column:
    return F.floor(F.log(_BAND_RATIO, length)).cast("int")


def _get_first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with its ``length`` and the position of its first occurrence."""
    lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    # Encode the position as a number rather than a struct so min() can use hash aggregation, including map-side.
    position = F.col("doc_id").cast("decimal(19, 0)") * _LINES_PER_DOCUMENT + F.col(
        "line_no"
    )
    first_lines = (
        lines.filter(has_word(F.col("line")))
        .groupBy("line")
        .agg(F.min(position).alias("place"))
    )
    line_no = F.pmod("place", _LINES_PER_DOCUMENT)
    doc_id = ((F.col("place") - line_no) / _LINES_PER_DOCUMENT).cast("long")
    line = F.make_valid_utf8("line")
    return first_lines.select(doc_id, line_no.cast("int"), line, F.length(line)).toDF(
        *_POSITION_COLUMNS, "line", "length"
    )


def _plan_passes(first_lines: DataFrame, rule: _MatchRule) -> list[_IndexPass]:
    """Split line lengths into ranges with similar character counts, using a histogram with 1% buckets."""
    buckets = first_lines.filter(F.col("length") >= rule.min_length).groupBy(
        F.floor(F.log(1.01, "length"))
    )
    buckets = sorted(
        _IndexPass(*row[1:])
        for row in buckets.agg(
            F.min("length"), F.max("length"), F.sum("length")
        ).collect()
    )
    *offsets, total = accumulate((bucket.characters for bucket in buckets), initial=0)
    num_passes = min(total // CHARACTERS_PER_PASS + 1, _MAX_PASSES)
    passes = []
    for _, group in groupby(
        zip(offsets, buckets), lambda item: item[0] * num_passes // total
    ):
        min_lengths, max_lengths, char_counts = zip(*(bucket for _, bucket in group))
        passes.append(_IndexPass(min(min_lengths), max(max_lengths), sum(char_counts)))
    return passes


def _last_utf8_bytes(line: Column, length: Column) -> Column:
    """Encode each character as its last UTF-8 byte, so equal substrings stay equal and can be sliced without a scan.

    The regex is slow, so it is only a fallback for lines where stripping the common prefixes is not enough.
    """

    def strip_prefix(acc: Column, prefix: Column) -> Column:
        return F.when(
            F.octet_length(acc).between(length + 1, 2 * length), F.replace(acc, prefix)
        ).otherwise(acc)

    def finish(acc: Column) -> Column:
        latin1 = F.decode(line.cast("binary"), "ISO-8859-1")
        last_bytes = F.regexp_replace(
            latin1, r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])", ""
        )
        return F.when(F.octet_length(acc) == length, acc.cast("binary")).otherwise(
            F.encode(last_bytes, "ISO-8859-1")
        )

    prefixes = F.array(
        *(F.lit(bytes.fromhex(prefix)).cast("string") for prefix in _COMMON_PREFIXES)
    )
    ascii_bytes = F.when(F.octet_length(line) == length, line.cast("binary"))
    return ascii_bytes.otherwise(F.aggregate(prefixes, line, strip_prefix, finish))


def _build_zones(
    lines: DataFrame, rule: _MatchRule, index_pass: _IndexPass
) -> DataFrame:
    """Build each line's search zones for every band in the pass that could contain a match at least as long.

    Segments are assigned alternately from both ends. Each outer segment has its own zone; the rest share the middle
    zone. At least one segment matches with no more edits on either side than there are segments on that side, so it
    starts between ``first`` and ``last``. The line itself has ``held`` segments in the zone, from offset ``home``.
    """
    length, band, zone, width = map(F.col, ("length", "band", "zone", "width"))
    longest = F.least(rule.longest_match(length), F.lit(index_pass.longest))
    bands = F.explode(
        F.sequence(
            _length_band(F.greatest(length, F.lit(index_pass.shortest))),
            _length_band(longest),
        )
    )
    banded = compute_once(
        lines.withColumn("band", bands),
        codes=_last_utf8_bytes(F.col("line"), length),
        width=rule.width(band),
        segments=F.when(
            (band == _length_band(length)) & (length >= index_pass.shortest),
            rule.limit(length) + 1,
        ).otherwise(0),
    )
    zones = banded.withColumn(
        "zone",
        F.explode(
            F.sequence(F.lit(0), F.least(rule.limit(longest), F.lit(_MIDDLE_ZONE)))
        ),
    )
    depth = F.shiftright(zone, 1)
    remaining = F.col("segments") - zone
    right_offset = length - (depth + 1) * width
    offset = F.when(zone % 2 == 0, depth * width).otherwise(right_offset)
    bounds = {
        "home": offset,
        "held": F.when(zone == _MIDDLE_ZONE, remaining).otherwise(
            F.least(remaining, F.lit(1))
        ),
        "first": F.greatest(offset - depth, F.lit(0)),
        "last": F.least(
            F.when(zone == _MIDDLE_ZONE, right_offset).otherwise(offset) + depth,
            length - width,
        ),
    }
    return compute_once(zones, **bounds)


def _bitmap_word_index(num_words: int) -> Column:
    return F.shiftright("key", 32).bitwiseAND(num_words - 1)


def _prefilter_by_bitmap(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Filter ``probe_df`` with a Bloom filter on the keys of ``build_df``. False positives increase as it fills up."""
    num_words = min(2 ** (build_df.count() // 4).bit_length(), _MAX_BITMAP_WORDS)
    slot = _bitmap_word_index(num_words)
    # Each key sets three bits in the same word, so a membership check needs one memory read.
    bit_positions = (
        F.shiftright("key", 6 * i).bitwiseAND(63).cast("int") for i in range(3)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )
    zero_words = probe_df.sparkSession.range(num_words).select("id", F.lit(0))
    masks = build_df.select(slot.alias("slot"), mask.alias("bits")).union(zero_words)
    bitmap_words = masks.groupBy("slot").agg(F.bit_or("bits").alias("bits"))
    pages = bitmap_words.groupBy(F.shiftright("slot", _PAGE_SHIFT).alias("page"))
    bitmap = pages.agg(
        F.sort_array(F.collect_list(F.struct("slot", "bits")))["bits"].alias("words")
    )
    word = F.get("words", slot.bitwiseAND(2**_PAGE_SHIFT - 1).cast("int"))
    is_set = (F.shiftright(slot, _PAGE_SHIFT) == F.col("page")) & (
        word.bitwiseAND(mask) == mask
    )
    return probe_df.join(F.broadcast(bitmap), is_set, "left_semi")


def _build_blocking_keys(
    zones: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each line's potentially shared keys, with start offsets ``low`` to ``high`` and an ``own`` segment flag."""
    width, offset, num_segments, first, last, start = map(
        F.col, ("width", "home", "held", "first", "last", "start")
    )
    key = F.xxhash64("band", "zone", F.substring("codes", start + 1, width))
    columns = [key.alias("key"), *_POSITION_COLUMNS, start]

    def explode_starts(low: Column, high: Column, step: Column) -> DataFrame:
        # Referencing the text here makes Spark read it once per zone instead of once per start offset.
        is_nonempty = (low <= high) & (F.octet_length("codes") > 0)
        return zones.withColumn(
            "start", F.explode(F.when(is_nonempty, F.sequence(low, high, step)))
        )

    def aggregate_offsets(hits: DataFrame) -> DataFrame:
        return keep(
            hits.groupBy("key", *_POSITION_COLUMNS).agg(
                F.min(start).alias("low"), F.max(start).alias("high")
            )
        )

    segments = explode_starts(
        offset, offset + (num_segments - 1) * width, width
    ).select(columns)
    # Most segments have no match, so the index stores only keys. Keys in the same bitmap word are co-located.
    keys = segments.select(
        "key", _bitmap_word_index(2**_PAGE_SHIFT).alias("slot")
    ).repartition("slot")
    index = keep(
        keys.groupBy("slot", "key").agg((F.count("*") > 1).alias("shared")).drop("slot")
    )
    is_segment = (
        (start >= offset)
        & (start < offset + num_segments * width)
        & ((start - offset) % width == 0)
    )
    lookups = aggregate_offsets(
        _prefilter_by_bitmap(
            explode_starts(first, last, F.lit(1)).filter(~is_segment).select(columns),
            index,
        )
    )
    segment_hits = aggregate_offsets(
        _prefilter_by_bitmap(
            segments, index.filter("shared").select("key").union(lookups.select("key"))
        )
    )
    return segment_hits.withColumn("own", F.lit(True)).union(
        _prefilter_by_bitmap(lookups, segment_hits).withColumn("own", F.lit(False))
    )


def _character_counts(line: Column) -> Column:
    """Return the count of each character in ``_COUNTED_CHARS``, followed by the total count of all others."""

    def count_character(state: Column, character: Column) -> Column:
        def update_state(remaining: Column) -> Column:
            counts = F.array_append(
                state["counts"],
                F.octet_length(state["rest"]) - F.octet_length(remaining),
            )
            return F.struct(remaining.alias("rest"), counts.alias("counts"))

        return bind(F.replace(state["rest"], character), update_state)

    initial = F.struct(line.alias("rest"), F.array().cast("array<int>").alias("counts"))
    characters = F.split(F.lit(_COUNTED_CHARS), "")
    return F.aggregate(
        characters,
        initial,
        count_character,
        lambda state: F.array_append(state["counts"], F.length(state["rest"])),
    )


def _pair_columns(name: str) -> tuple[Column, Column]:
    return F.col(f"earlier.{name}"), F.col(f"later.{name}")


def _may_match(rule: _MatchRule) -> Column:
    """Check whether the ``earlier`` and ``later`` lines pass the length and character count filters."""
    (earlier_length, later_length), (earlier_counts, later_counts) = map(
        _pair_columns, ("length", "counts")
    )
    limit = rule.limit(F.greatest(earlier_length, later_length))
    length_diff = F.abs(earlier_length - later_length)
    # An edit changes two counts by one, or one count and the length.
    total_diff = sum(
        (
            F.abs(F.get(earlier_counts, i) - F.get(later_counts, i))
            for i in range(len(_COUNTED_CHARS) + 1)
        ),
        length_diff,
    )
    return (length_diff <= limit) & (total_diff <= 2 * limit)


def _pair_edit_limit(rule: _MatchRule) -> Column:
    return rule.limit(F.greatest(*_pair_columns("length")))


def _join_pair_lines(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each leader-follower ``pair`` to its two lines, aliased ``earlier`` and ``later``."""
    joined = pairs.alias("pair")
    for side, prefix in (("earlier", "pair.leader"), ("later", "pair")):
        join_condition = [
            F.col(f"{prefix}.{name}") == F.col(f"{side}.{name}")
            for name in _POSITION_COLUMNS
        ]
        joined = joined.join(lines.hint("shuffle_hash").alias(side), join_condition)
    return joined


def _find_followers(
    blocking_keys: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per line and ``leader``. ``crowded`` is true if any key they share has more than two lines.

    The ``tie`` struct summarizes the shared keys: ``own`` is true if any is one of the line's own segments, and
    ``low`` and ``high`` bound their start offsets relative to the offsets in the leader.
    """
    position = F.struct(*_POSITION_COLUMNS)
    earliest = F.min(
        F.struct(position.alias("leader"), F.col("low").alias("origin"))
    ).alias("earliest")
    keys = blocking_keys.groupBy("key").agg(F.count("*").alias("size"), earliest)
    # Materialize one row per key so that adaptive query execution can split skewed partitions in the join.
    keys = keep(keys.filter(F.col("size") > 1).select("key", "size", "earliest.*"))
    followers = blocking_keys.join(keys.hint("shuffle_hash"), "key").filter(
        position != F.col("leader")
    )
    low, high = (F.col(name) - F.col("origin") for name in ("low", "high"))
    link = F.struct(
        "leader",
        F.max("own").alias("own"),
        F.min(low).alias("low"),
        F.max(high).alias("high"),
    )
    return followers.groupBy(*_POSITION_COLUMNS, "leader").agg(
        link.alias("tie"), (F.max("size") > 2).alias("crowded")
    )


def _may_share_segment(first: Column, second: Column, rule: _MatchRule) -> Column:
    """Check from two ``tie`` structs if one line may contain a segment of the other, shifted within the edit limit."""
    min_shift = F.greatest(first["low"] - second["high"], second["low"] - first["high"])
    return (
        (first["own"] | second["own"])
        & (min_shift <= _pair_edit_limit(rule))
        & (first["leader"] == second["leader"])
    )


def _salt_followers(
    followers: DataFrame, lines: DataFrame, lines_per_tile: int
) -> DataFrame:
    """Salt the followers that may match each other, adding character counts and the total ``characters`` per leader.

    ``hand`` is the row's probe-side salt, and ``stripes`` is the number of salt buckets on the lookup side.
    """
    members = followers.filter("crowded").join(
        lines.drop("line").hint("shuffle_hash"), list(_POSITION_COLUMNS)
    )
    groups = members.groupBy("leader").agg(
        F.count("*").alias("size"), F.sum("length").alias("characters")
    )
    num_lookup_salts = F.ceil(F.col("size") / lines_per_tile).cast("int")
    num_probe_salts = F.greatest(
        num_lookup_salts,
        F.least(F.ceil(F.col("size") / _LINES_PER_PROBE_SALT), F.lit(_MAX_PROBE_SALTS)),
    )
    members = members.join(
        groups.filter(F.col("size") > 1).hint("shuffle_hash"), "leader"
    )
    return members.withColumns(
        {
            "stripes": num_lookup_salts,
            "hand": F.pmod(F.xxhash64(*_POSITION_COLUMNS), num_probe_salts),
        }
    ).drop("size", "crowded")


def _filter_with_earlier_match(
    probes: DataFrame,
    members: DataFrame,
    rule: _MatchRule,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Return the ``probes`` that may match earlier ``members`` with the same leader, verified if ``texts`` is given.

    Each tile (``leader``, ``hand``, ``stripe``) is a separate join key, within which a probe stops at its first match.
    """
    probe_salts = probes.groupBy("leader").agg(F.collect_set("hand").alias("hand"))
    members = members.drop("hand").join(probe_salts.hint("shuffle_hash"), "leader")
    (earlier_doc, later_doc), (earlier_line_no, later_line_no) = map(
        _pair_columns, _POSITION_COLUMNS
    )
    in_order = (earlier_doc < later_doc) | (
        (earlier_doc == later_doc) & (earlier_line_no < later_line_no)
    )
    predicates = [
        in_order,
        _may_share_segment(*_pair_columns("tie"), rule),
        _may_match(rule),
    ]
    if texts is not None:
        probes, members = (
            df.join(texts.hint("shuffle_hash"), list(_POSITION_COLUMNS))
            for df in (probes, members)
        )
        # Compute a pair's edit distance only under the first leader that makes it a candidate.
        prior_links = F.filter(
            "later.ties", lambda link: link["leader"] < F.col("later.leader")
        )
        already_compared = F.exists(
            prior_links,
            lambda link: F.exists(
                "earlier.ties", lambda other: _may_share_segment(other, link, rule)
            ),
        )
        predicates += [
            ~already_compared,
            within_edits(
                *_pair_columns("line"), _pair_edit_limit(rule), _LONG_LINE_THRESHOLD
            ),
        ]
    later = probes.withColumn("stripe", F.explode(index_range(F.col("stripes"))))
    earlier = members.withColumn(
        "stripe", F.pmod(F.hash(*_POSITION_COLUMNS), "stripes")
    ).withColumn("hand", F.explode("hand"))
    same_tile = [
        left == right
        for left, right in map(_pair_columns, ("leader", "hand", "stripe"))
    ]
    # Nest the predicates to short-circuit, so nothing more is evaluated once a cheaper one rejects the pair.
    is_match = reduce(
        lambda acc, predicate: F.when(predicate, acc), reversed(predicates)
    )
    # Force a sort-merge join: near duplicates compress so well that Spark would mistakenly broadcast a large side.
    return later.alias("later").join(
        earlier.hint("merge").alias("earlier"), [*same_tile, is_match], "left_semi"
    )


def _confirmed(
    suspects: DataFrame,
    matching: Callable[[DataFrame], DataFrame],
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the positions of the candidates in ``suspects`` that pass the ``matching`` filter.

    Each ``lot`` shuffles text of total length ``characters``, so large inputs are verified in batches.
    """
    suspects = keep(suspects)
    total_chars = (
        suspects.select("lot", "characters")
        .distinct()
        .select(F.sum("characters"))
        .first()[0]
    )
    if total_chars is None:
        return suspects.select(*_POSITION_COLUMNS)
    num_batches = min(total_chars // CHARACTERS_PER_PASS + 1, _MAX_PASSES)
    batches = (
        suspects.filter(F.pmod("lot", num_batches) == batch_id)
        for batch_id in range(num_batches)
    )
    return _union_all(
        [keep(matching(batch).select(*_POSITION_COLUMNS)) for batch in batches]
    )


def _find_leader_matches(
    followers: DataFrame,
    lines: DataFrame,
    rule: _MatchRule,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the positions of the lines that match one of their leaders."""
    pair_cols = [f"pair.{name}" for name in (*_POSITION_COLUMNS, "leader")]
    candidates = _join_pair_lines(followers, lines).filter(_may_match(rule))
    candidates = candidates.select(
        *pair_cols,
        F.xxhash64(*pair_cols).alias("lot"),
        F.col("earlier.length").alias("characters"),
    )
    is_match = within_edits(
        *_pair_columns("line"), _pair_edit_limit(rule), _LONG_LINE_THRESHOLD
    )
    return _confirmed(
        candidates,
        lambda batch: _join_pair_lines(batch, lines)
        .filter(is_match)
        .select(*pair_cols),
        keep,
    )


def _find_member_matches(
    probes: DataFrame,
    members: DataFrame,
    lines: DataFrame,
    rule: _MatchRule,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the positions of the ``probes`` that match earlier ``members``, prefiltering on character counts."""
    candidates = (
        _filter_with_earlier_match(probes, members, rule)
        .distinct()
        .withColumn("lot", F.xxhash64("leader", "hand"))
    )
    links = members.groupBy(*_POSITION_COLUMNS).agg(F.collect_list("tie").alias("ties"))
    texts = lines.select(*_POSITION_COLUMNS, "line").join(
        links.hint("shuffle_hash"), list(_POSITION_COLUMNS)
    )
    return _confirmed(
        candidates,
        lambda batch: _filter_with_earlier_match(batch, members, rule, texts),
        keep,
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def _find_near_duplicates(
    first_lines: DataFrame,
    rule: _MatchRule,
    index_pass: _IndexPass,
    lines_per_tile: int,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run one pass and return the positions of lines within the edit limit of an earlier line. Positions may repeat."""
    shortest = index_pass.shortest - max(
        index_pass.shortest * rule.edit_percent // 100, rule.max_edits
    )
    first_lines = first_lines.filter(
        F.col("length").between(max(shortest, rule.min_length), index_pass.longest)
    )
    followers = keep(
        _find_followers(
            _build_blocking_keys(_build_zones(first_lines, rule, index_pass), keep),
            keep,
        )
    )
    positions = followers.select(
        F.inline(F.array(F.struct(*_POSITION_COLUMNS), "leader"))
    ).distinct()
    candidate_lines = first_lines.join(
        positions.hint("shuffle_hash"), list(_POSITION_COLUMNS)
    )
    lines = keep(candidate_lines.withColumn("counts", _character_counts(F.col("line"))))
    leader_matches = _find_leader_matches(followers, lines, rule, keep)
    members = keep(_salt_followers(followers, lines, lines_per_tile))
    unmatched = members.join(leader_matches, list(_POSITION_COLUMNS), "left_anti")
    return leader_matches.union(
        _find_member_matches(unmatched, members, lines, rule, keep)
    )


def classify_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    lines_per_tile: int = LINES_PER_TILE,
    edit_percent: int = 0,
) -> DataFrame:
    """Return each ``doc_id``'s first occurrences (``first_lines``) and the near duplicates among them (``near_lines``).

    Both are sets of zero-based line numbers. Documents with no first occurrence are omitted. See
    :func:`dedup_lines` for the matching rules.
    """
    if not 0 <= max_edits < min_length or not 0 <= edit_percent < 100:
        raise ValueError(
            "max_edits must lie below min_length and edit_percent below 100, and neither below 0"
        )
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    spark = docs.sparkSession
    rule = _MatchRule(max_edits, edit_percent, min_length)
    with scratch_tables(spark) as keep:
        first_lines = keep(
            _get_first_occurrences(texts).sortWithinPartitions("length"),
            _SMALL_PAGE_OPTIONS,
        )
        matches = [first_lines.select(*_POSITION_COLUMNS).limit(0)]
        for index_pass in _plan_passes(first_lines, rule):
            with scratch_tables(spark) as keep_for_pass:
                matches.append(
                    keep(
                        _find_near_duplicates(
                            first_lines, rule, index_pass, lines_per_tile, keep_for_pass
                        )
                    )
                )
        near_lines = _union_all(matches).toDF("doc_id", "near_no")
        positions = first_lines.select(*_POSITION_COLUMNS).unionByName(
            near_lines, allowMissingColumns=True
        )
        aggregations = [
            F.collect_list("line_no").alias("first_lines"),
            F.collect_set("near_no").alias("near_lines"),
        ]
        return store(positions.groupBy("doc_id").agg(*aggregations))


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    lines_per_tile: int = LINES_PER_TILE,
    edit_percent: int = 0,
) -> DataFrame:
    """Remove every line from ``text`` that duplicates an earlier line, ordered by ``doc_id`` and line number.

    Two lines are duplicates if they are equal, or if both have at least ``min_length`` code points and their
    Levenshtein distance is at most ``max_edits`` or at most ``edit_percent`` percent of the longer line's length
    in code points. An earlier line counts as a match even if it is itself removed.
    Lines are split on line feeds, and whitespace-only lines are always kept. Adds ``n_lines`` (non-blank lines before
    removal), ``n_exact_removed`` and ``n_near_removed``. ``lines_per_tile`` only bounds the work per task.

    Returns one row per input row. Null texts stay null, and rows with a null ``doc_id`` are unchanged. Rows that
    share a ``doc_id`` are treated as copies of one document and retain the same line numbers. Other columns are
    preserved unless an added column has the same name.
    """
    classified = classify_lines(
        docs, max_edits, min_length, lines_per_tile, edit_percent
    )
    first_lines, near_lines = (
        F.coalesce(name, F.array().cast("array<int>"))
        for name in ("first_lines", "near_lines")
    )

    def rebuild_document(lines: Column) -> Column:
        def remove_duplicates(blank_indices: Column) -> Column:
            retained_indices = F.when(
                F.col("doc_id").isNull(), index_range(F.size(lines))
            ).otherwise(
                F.sort_array(
                    F.array_union(
                        F.array_except(first_lines, near_lines), blank_indices
                    )
                )
            )
            return F.struct(
                F.array_join(
                    F.transform(retained_indices, lambda i: F.get(lines, i)), "\n"
                ).alias("text"),
                (F.size(lines) - F.size(blank_indices)).alias("n_lines"),
                F.greatest(
                    F.size(lines) - F.size(retained_indices) - F.size(near_lines),
                    F.lit(0),
                ).alias("n_exact_removed"),
                F.size(near_lines).alias("n_near_removed"),
            )

        return bind(
            F.filter(index_range(F.size(lines)), lambda i: ~has_word(lines[i])),
            remove_duplicates,
        )

    joined = docs.select(*alias_input_columns(docs), "doc_id", "text").join(
        classified.hint("shuffle_hash"), "doc_id", "left"
    )
    outcome = F.when(
        F.col("text").isNotNull(), bind(F.split("text", "\n"), rebuild_document)
    )
    count_names = ("n_lines", "n_exact_removed", "n_near_removed")
    count_cols = {
        name: F.coalesce(f"outcome.{name}", F.lit(0)).cast("long")
        for name in count_names
    }
    return compute_once(joined, outcome=outcome).select(
        *restore_input_columns(docs, text=F.col("outcome.text"), **count_cols)
    )
