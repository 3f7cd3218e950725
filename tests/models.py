"""Unoptimized, record-at-a-time reference implementations of the Spark jobs. They share no code with the jobs."""

from __future__ import annotations

import html
import json
import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import groupby

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HORIZON = timedelta(hours=72)
TTL = timedelta(days=3)
ASCII_RUN = re.compile("[A-Za-z0-9]+")
HAN_RUN = re.compile("[一-龿]+")


def floor_time(time: datetime, seconds: int) -> datetime:
    return time - (time - EPOCH) % timedelta(seconds=seconds)


def epoch_ms(time: datetime) -> int:
    return (time - EPOCH) // timedelta(milliseconds=1)


def horizon_start_micros(now: datetime) -> int:
    return (now - HORIZON - EPOCH) // timedelta(microseconds=1)


def longest_cut(text: str, words) -> list[str]:
    text, tokens = text.replace("\t", " "), []
    while text:
        run = ASCII_RUN.match(text)
        token = max(
            (word for word in words if text.startswith(word)),
            key=len,
            default=run[0] if run else text[0],
        )
        tokens.append(token)
        text = text[len(token) :]
    return tokens


class UnigramModel:
    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.total = max(sum(weights.values()), 2)
        self.longest = max(map(len, weights), default=1)

    def score(self, token: str) -> float:
        return math.log(self.weights.get(token, 1) / self.total)

    def tokens_at(self, text: str, start: int) -> set[str]:
        run = ASCII_RUN.match(text, start)
        words = {
            text[start : start + length] for length in range(1, self.longest + 1)
        } & self.weights.keys()
        return words | {text[start], run[0] if run else text[start]}

    def best_score(self, text: str) -> float:
        best = [0.0] * (len(text) + 1)
        for start in reversed(range(len(text))):
            best[start] = max(
                self.score(token) + best[start + len(token)]
                for token in self.tokens_at(text, start)
            )
        return best[0]

    def expected_uses(self, run: str) -> Counter:
        edges = [
            (start, start + len(word), word)
            for start in range(len(run))
            for word in self.tokens_at(run, start)
        ]
        forward, backward = {0: 0.0}, {len(run): 0.0}
        for start, end, word in edges:
            forward[end] = _log_add(forward.get(end), forward[start] + self.score(word))
        for start, end, word in reversed(edges):
            backward[start] = _log_add(
                backward.get(start), backward[end] + self.score(word)
            )
        expected_counts = Counter()
        for start, end, word in edges:
            expected_counts[word] += math.exp(
                forward[start] + self.score(word) + backward[end] - backward[0]
            )
        return expected_counts


def _log_add(a: float | None, b: float) -> float:
    return b if a is None else max(a, b) + math.log1p(math.exp(-abs(a - b)))


def reestimate_weights(
    texts, lexicon: dict[str, float], iterations: int = 3
) -> dict[str, float]:
    run_counts = Counter(run for text in texts for run in HAN_RUN.findall(text or ""))
    weights = {character: 1.0 for run in run_counts for character in run}
    weights |= {
        word: weight for word, weight in lexicon.items() if HAN_RUN.fullmatch(word)
    }
    for _ in range(iterations):
        model = UnigramModel(weights)
        weights = dict.fromkeys(weights, 1.0)
        for run, run_count in run_counts.items():
            for word, expected_count in model.expected_uses(run).items():
                weights[word] += run_count * expected_count
    return weights


def _parse_strict_json(text: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def validate_review(payload: str | None) -> tuple:
    document = _parse_strict_json(payload)
    if not isinstance(document, dict):
        return None, None, "bad_json"
    game_id = document.get("gameId")
    review = document.get("review")
    if not isinstance(game_id, str) or not isinstance(review, str):
        return None, None, "bad_fields"
    if not re.fullmatch("[+-]?[0-9]+", game_id) or not -(2**31) <= int(game_id) < 2**31:
        return None, None, "bad_game_id"
    if all(character <= " " for character in review):
        return None, None, "blank_review"
    return int(game_id), review, None


def persons(line: str | None) -> list[tuple]:
    document, records = _parse_strict_json(line), []
    for person in document if isinstance(document, list) else [document]:
        match person:
            case {
                "username": str(name),
                "attribute": {"age": age, "weight": weight},
            } if all(
                type(number) is int and -(2**31) <= number < 2**31
                for number in (age, weight)
            ):
                records.append((name, age, weight))
            case _:
                return []
    return records


def extract_paragraphs(
    page: str | None, container: str = "article", css_class: str | None = None
) -> list[str]:
    skip_pattern = r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1>|\Z)"
    tag_pattern = r"""<(/?)([a-z][a-z0-9]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)>"""
    block_tags = (
        "article",
        "blockquote",
        "body",
        "div",
        "footer",
        "html",
        "li",
        "main",
        "nav",
        "section",
        "ul",
    )
    paragraphs, stack = [], []
    for _, closing, name, attributes, text in re.findall(
        f"(?is){skip_pattern}|{tag_pattern}|([^<]+|<)", page or ""
    ):
        name = name.lower()
        open_tags = [element[0] for element in stack]
        roles = [element[1] for element in stack]
        if name == "p" and "paragraph" in roles:
            del stack[roles.index("paragraph") :]
        elif closing and name in open_tags:
            depth = len(open_tags) - 1 - open_tags[::-1].index(name)
            if name in block_tags or not {"p", *block_tags} & set(
                open_tags[depth + 1 :]
            ):
                del stack[depth:]
        if text and "paragraph" in roles:
            paragraphs[-1] += html.unescape(text)
        elif name == "p" and not closing and stack[-1:] == [(container, "container")]:
            stack.append((name, "paragraph"))
            paragraphs.append("")
        elif name and not closing and name not in ("br", "hr", "img", "meta"):
            parsed_attributes = re.findall(
                r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))""", attributes
            )
            classes = [
                "".join(value)
                for key, *value in parsed_attributes
                if key.lower() == "class"
            ]
            stack.append(
                (
                    name,
                    (
                        "container"
                        if css_class is None or classes == [css_class]
                        else "other"
                    ),
                )
            )
    return paragraphs


def user_histories(events, now: datetime, cap: int = 25) -> list[tuple]:
    """Return the per-user event histories that have not expired as of ``now``.

    Here and in the functions below, ``events`` are ``(arrived_at, msg_id, user, item, event_ms)`` tuples.
    """
    state = {}
    for arrived_at, _, user, item, event_ms in sorted(events):
        entries, expires_at = state.pop(user, ([], arrived_at))
        entries = [*(entries if arrived_at <= expires_at else []), (item, event_ms)]
        cutoff_micros = horizon_start_micros(arrived_at)
        recent = sorted(entry for entry in entries if entry[1] * 1000 >= cutoff_micros)
        retained = [
            entry
            for _, group in groupby(recent, key=lambda entry: entry[0])
            for entry in list(group)[-cap:]
        ]
        if retained:
            state[user] = retained, arrived_at + TTL
    return [
        (user, f"{user}_freq", entries, expiry)
        for user, (entries, expiry) in state.items()
        if now <= expiry
    ]


def frequency_buffers(events, cap: int = 25) -> list[tuple]:
    buffers = defaultdict(list)
    for batch_start, batch in groupby(
        sorted(events), key=lambda event: floor_time(event[0], 3)
    ):
        batch_timestamps = defaultdict(list)
        for _, _, user, item, event_ms in batch:
            batch_timestamps[user, item].append(event_ms)
        for key, timestamps in batch_timestamps.items():
            while buffers[key] and buffers[key][0] * 1000 < horizon_start_micros(
                batch_start
            ):
                del buffers[key][0]
            buffers[key] = (buffers[key] + timestamps)[-cap:]
    return [(*key, timestamps) for key, timestamps in buffers.items()]


def build_user_snapshot(events, now: datetime) -> list[tuple]:
    state = {}
    for arrived_at, _, user, item, event_ms in sorted(events):
        is_unexpired = user in state and arrived_at <= state[user][4]
        created_at, write_count = (
            (state[user][3], state[user][5]) if is_unexpired else (arrived_at, 0)
        )
        state[user] = (
            user,
            item,
            event_ms,
            created_at,
            arrived_at + TTL,
            write_count + 1,
        )
    return [row for row in state.values() if now <= row[4]]


def simulate_alarms_with_reloads(
    edits: list[dict], reviews, end: datetime
) -> list[tuple]:
    """Return the alarms raised up to ``end``, reloading the rules every 30 minutes.

    ``reviews`` are ``(arrived_at, game_id, phrases)`` tuples.
    """
    batches = defaultdict(list)
    for arrived_at, game_id, phrases in reviews:
        batches[floor_time(arrived_at, 3)].append((game_id, set(phrases)))
    reloads = defaultdict(list)
    for edit in edits:
        reloads[
            floor_time(edit["edited_at"] + timedelta(minutes=30, microseconds=-1), 1800)
        ].append(edit)

    current_rules, counters, alarms = {}, {}, []
    for time in sorted(
        timestamp for timestamp in {*batches, *reloads} if timestamp <= end
    ):
        previous_rules = dict(current_rules)
        for edit in reloads[time]:
            current_rules[edit["rule_id"]] = max(
                edit,
                current_rules.get(edit["rule_id"], edit),
                key=lambda e: e["edit_id"],
            )
        game_ids = {game_id for game_id, _ in batches[time]}
        for rule_id, rule in current_rules.items():
            if rule is previous_rules.get(rule_id) and rule["game_id"] not in game_ids:
                continue
            previous_counts = (
                counters[rule_id]
                if previous_rules.get(rule_id, {}).get("game_id") == rule["game_id"]
                else {}
            )
            is_active = rule["rule_state"] == 0 and rule["threshold"] >= 1
            review_phrases = [
                phrases
                for game_id, phrases in batches[time]
                if game_id == rule["game_id"]
            ]
            counts = counters[rule_id] = {
                word: previous_counts.get(word, 0)
                + sum(word in phrases for phrases in review_phrases)
                for word in sorted(
                    set((rule["words"] or "").split(" ")) - {""} if is_active else []
                )
            }
            if (
                counts
                and sum(counts.values())
                / (len(counts) if rule["rule_type"] == 0 else 1)
                >= rule["threshold"]
            ):
                formatted_counts = " ".join(
                    f"{word}:{count}" for word, count in counts.items()
                )
                alarms.append(
                    (rule_id, time, rule["edit_id"], rule["game_id"], formatted_counts)
                )
                counters[rule_id] = dict.fromkeys(counts, 0)
    return alarms
