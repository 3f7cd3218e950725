"""Generate small random input tables of edge-case values that still satisfy key and required-column constraints.

All text, names and numbers are synthetic test data.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.models import epoch_ms
from tests.support import at
from tidewatch.sources.tables import SCHEMAS, table_path

WORDS = ["好", "玩", "好玩", "卡顿", "加群", "龿", "a", "B7", "😀", "～", "c++"]
NOISE = [" ", "\t", "\n", "\r", "　", "<b>", "<", '"', "\\", "#", ":", "%s", "${x}"]
NAMES = ["", "ann", "Ann", "bob", "é", "😀", "～", "a/b=c", "null"]
NUMBERS = [
    "0",
    "7",
    "007",
    "-3",
    "+7",
    " 7",
    "7.0",
    "",
    "x",
    "2147483648",
    "9223372036854775807",
    "9" * 20,
]
GAMES = [7, 7, 8, -3, 0, 2**40]


class EdgeCaseRowGenerator:
    """Random row generator with one method per table, each returning a row for the given key."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def pick(self, *values):
        return self.draw.choice(values)

    def maybe(self, value):
        return None if self.draw.random() < 0.08 else value

    def text(
        self, fragments: Sequence[str], max_fragments: int = 8, separator: str = ""
    ) -> str:
        return separator.join(
            self.draw.choices(fragments, k=self.draw.randint(0, max_fragments))
        )

    def time(self):
        """Return a timestamp on, or one microsecond either side of, a batch, reload, day or horizon boundary."""
        seconds = self.pick(0, 0, 0, 1, 2, 3, 10, 300, 1200, 1800)
        return at(
            seconds,
            days=self.pick(-3, 0, 1, 4, 4, 6, 7),
            microseconds=self.pick(0, 0, -1, 1),
        )

    def review_feed(self, key):
        game_id = self.pick(*NUMBERS, *["7", "8"] * 8, 7, None)
        review = {"gameId": game_id, "review": self.maybe(self.text(WORDS * 2 + NOISE))}
        payload = json.dumps(review, ensure_ascii=self.pick(True, False))
        return (
            key,
            self.time(),
            self.maybe("7"),
            self.maybe(payload[: self.pick(*[None] * 9, 20)]),
        )

    def segmented_reviews(self, key):
        review = self.text(WORDS + NOISE)
        segmented = self.text(WORDS + NOISE + [""], separator="\t")
        return (
            key,
            self.time(),
            self.pick(*GAMES),
            self.maybe(""),
            self.maybe(review),
            self.maybe(segmented),
        )

    def monitor_games(self, key):
        return key, self.pick(7, 8, 2**40), self.maybe(self.text(WORDS, 2)), self.time()

    def alarm_rules(self, key):
        name = self.maybe(self.text(WORDS + NOISE, 2))
        words = self.maybe(self.text([*WORDS, "", "好好玩", '"'], 4, " "))
        rule_fields = (
            self.pick(-1, 1, 2, 3, 9, 2**31 - 1),
            words,
            self.pick(0, 1, -5),
            self.pick(0, 0, 0, 2),
        )
        return (
            key,
            self.time(),
            self.draw.randrange(-5, 60),
            name,
            self.pick(*GAMES),
            name,
            *rule_fields,
        )

    def spam_patterns(self, key):
        if self.pick(True, False):
            return (
                key,
                self.pick("macro", "Macro"),
                self.maybe("<m>"),
                self.maybe(self.pick("", "加群|B7", "<m>")),
                None,
            )
        body = self.pick("", "(<m>)龿", "加群.*a", "(", "<x>", r"卡顿\\", "^😀")
        return key, "pattern", self.maybe("<m>"), self.maybe(body), self.maybe("ads")

    def word_lists(self, key):
        word = self.maybe(self.text(WORDS + [" ", "\t"], 2))
        freq = self.maybe(self.pick(-1, 0, 5, 900, 2**62))
        return (
            word,
            self.pick("lexicon", "watch", "other"),
            freq,
            self.maybe(self.time()),
        )

    def comment_feed(self, key):
        body = self.maybe(self.text(WORDS + NOISE))
        return (
            key,
            self.time(),
            self.maybe(self.time()),
            self.maybe(self.pick(*NAMES, "silent")),
            body,
        )

    def behavior_feed(self, key):
        arrived_at = self.time()
        timestamps = [
            str(epoch_ms(time)) for time in (arrived_at, self.time(), self.time())
        ]
        fields = [
            self.pick(*timestamps * 9, *NUMBERS),
            self.pick(*NAMES, *["ann"] * 9),
            self.pick(*NUMBERS, *["7"] * 9),
            "",
        ]
        return (
            key,
            arrived_at,
            None,
            self.maybe("\t".join(fields[: self.pick(2, 3, 3, 3, 3, 4)])),
        )

    def log_lines(self, key):
        line = self.pick("[error]", "[warn]", "[ERROR]", "") + self.text(
            ["\t", "\t", "\tm", *NOISE], 6
        )
        return f"a/{key}", self.pick(0, 1), self.time(), line

    def text_lines(self, key):
        offset = self.pick(
            0, 5, 2**40 + self.draw.randrange(99), self.draw.randrange(99)
        )
        line = self.text([*NAMES, " ", " ", " ", "\n", "\t"], 5)
        return key, self.time(), self.pick(0, 1, 9), offset, self.maybe(line)

    def profile_lines(self, key):
        origin = self.pick(
            "address_file", "phone_file", "topic", "person_json", "Topic"
        )
        name, value = self.text(NAMES, 2), self.text(
            ["1", "02", "#", "é", '"', "\n"], 3
        )
        person = {
            "username": self.maybe(name),
            "attribute": {"age": self.pick(3, 3, 3.0, "3"), "weight": -1},
        }
        lines_by_origin = {
            "topic": "\t".join(
                [
                    self.pick(*NAMES[:3]),
                    value,
                    self.pick("0", "1", "0", "1", "-0", "+01", "2", ""),
                ]
            ),
            "person_json": json.dumps(self.pick(person, [person, person], [])),
        }
        return (
            key,
            self.time(),
            origin,
            self.maybe(
                lines_by_origin.get(origin, f"{name} {value}{self.pick('', ' ', ' x')}")
            ),
        )

    def cell_requests(self, key):
        cell = (
            self.pick(*NAMES),
            self.pick("info", "statistics", "Info"),
            self.pick("name", "Name", "city", ""),
        )
        value = self.maybe(self.pick(*NUMBERS[1:]))
        return (
            key,
            self.pick("put", "put", "delete", "get", "PUT"),
            *cell,
            self.pick(-1, 0, 2**62),
            value,
        )

    def pages(self, key):
        fragments = [
            "<article>",
            "</article>",
            "<p>",
            "<P a=b>",
            "</p>",
            "<b>",
            "</b>",
            "<br>",
            "&amp;",
            " x ",
            "\n",
        ]
        return (
            key,
            None,
            self.maybe(
                self.text([*fragments, "<script><p></script>", "<!-- <p> -->"], 14)
            ),
        )

    def review_pages(self, key):
        containers = [
            '<div class="item-text-body">',
            "<DIV CLASS=item-text-body>",
            '<div class="item-text-body x">',
        ]
        fragments = [
            *containers,
            "<div>",
            "</div>",
            "<p>",
            "<p>",
            "</p>",
            "<b>",
            "</b>",
            "&lt;",
            '"好\\',
            "\n",
            "<!--",
        ]
        return (
            key,
            self.time(),
            self.maybe(self.pick(*GAMES)),
            1,
            self.maybe(self.text(fragments, 14)),
        )

    def stored_alarms(self, key):
        name = self.maybe(self.text(WORDS + NOISE, 2))
        flags = (self.pick(0, 0, 1, 5), self.pick(-1, -1, 0, 1, 9))
        return (
            key,
            self.time(),
            self.draw.randrange(-2, 30),
            name,
            self.pick(*GAMES),
            name,
            None,
            None,
            *flags,
        )

    def alarm_verdicts(self, key):
        alarm_id = self.maybe(self.pick(0, key, self.draw.randrange(-99, 99) * 2**50))
        return key, self.time(), alarm_id, self.maybe(self.pick(-1, 0, 1, 1, 2))


def write_edge_case_tables(data_dir: str, n_rows: int, seed: int = 0) -> None:
    """Write every input table with about ``n_rows`` rows, adding duplicate rows to the feeds that allow them."""
    generator = EdgeCaseRowGenerator(seed)
    for name, ddl in SCHEMAS.items():
        generate_row: Callable[[int], tuple] = getattr(generator, name)
        row_count = (
            n_rows // 10 if name in ("spam_patterns", "monitor_games") else n_rows
        )
        rows = [
            generate_row(key * 2**50)
            for key in generator.draw.sample(range(-n_rows, n_rows), row_count)
        ]
        if name in (
            "comment_feed",
            "behavior_feed",
            "log_lines",
            "cell_requests",
            "word_lists",
            "alarm_verdicts",
        ):
            rows += rows[::5]
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, table_path(data_dir, name))
