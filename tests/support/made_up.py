"""Generate small disk fleet datasets covering edge cases. All data, including corrupted text, is synthetic.

The 'awkward' fleet has many ties, duplicates, nulls and values on window and range
boundaries. The 'extreme' fleet adds the minimum and maximum values of each type.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.rows import make_arrow_table, timestamp_at
from vaultpulse.schema import (
    HOURS,
    RAW_COLUMNS,
    READING_COLUMNS,
    REQUIRED_COLUMNS,
    SMART_ATTRIBUTES,
    TEMPERATURE,
)
from vaultpulse.sources.tables import TABLE_SCHEMAS, table_path

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " A ",
    "a",
    "A-1",
    "x,y",
    'say "hi"',
    '""',
    "it's",
    "a;b|c",
    "back\\",
    "\\N",
    "null",
    "#1",
)
PATHOLOGICAL_TEXTS = (
    "é澜",
    "\U0001f4be",
    "\uff5e",
    "\ufeffA",
    "a\nb",
    "a\r\nb",
    "a\r",
    "\tA",
    "a\x00b",
    "\u2028",
    "L" * 5000,
)
VAULT_IDS = (
    999,
    1000,
    1000,
    1010,
    1020,
    1021,
    1089,
    1090,
    1104,
    1104,
    1120,
    1121,
    *range(2000, 2006),
)
HOURS_OF_DAY = (0, 0, 0, 0.5, 1, 12, 13, 24 - 1e-6 / 3600)
EDGE_CASE_TIMESTAMPS = (
    "2024-02-30T00:00:00.0",
    "2024-03-01T24:00:00.0",
    "2024-03-01T00:00:60.0",
    "2024-03-01T00:00:00",
    "2024-03-01 00:00:00.0",
    "2024-03-01T00:00:00.0000000",
    "2024-03-01T00:00:00.0Z",
    "2024-03-01T00:00:00.0\n",
    "0000-01-01T00:00:00.0",
    " 2024-02-29T23:59:59.9999 ",
    "1969-12-31T23:59:59.999999",
    "1582-10-10T12:00:00.5",
    "date",
)
EDGE_CASE_NUMBERS = (
    *"+1 01 -0 +1010 01010 1010.0 31.00 31.5 0.5 -1.25 1. .5 1e3 1_010 999999999 1000000000 1d NaN true - --1".split(),
    *(" 1 ", "1\n", "\t1", "\uff11", "9" * 18, "9" * 19, "0." + "9" * 20),
)
EDGE_CASE_HOURS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, 0.5, -1, 1e6, 8760)


class SyntheticFleet:
    def __init__(self, seed: int, extreme: bool = False):
        self._random = random.Random(seed)
        self._extreme = extreme

    def tables(self) -> dict[str, list[dict]]:
        return {
            "disk_readings": self.deliveries(900),
            "smart_archive": self._repeating([self._archived() for _ in range(500)]),
            "smart_raw": self._repeating([self._raw() for _ in range(400)]),
            "export_lines": self._export_lines(),
            "listener_posts": [self._post(post_id) for post_id in range(-20, 280)],
            "topic_messages": [self._message(index) for index in range(300)],
        }

    def deliveries(self, count: int) -> list[dict]:
        readings = self._repeating([self._reading() for _ in range(count)])
        reading_ids = self._random.sample(
            range(-len(readings), len(readings)), len(readings)
        )
        return [
            row | {"reading_id": reading_id, "ingest_ts": self._arrival(row)}
            for reading_id, row in zip(reading_ids, readings)
        ]

    def _pick(
        self,
        typical: Sequence,
        edge_cases: Sequence = (None,),
        extreme: Sequence = (),
        share: float = 0.08,
    ):
        if self._random.random() >= share:
            return self._random.choice(typical)
        return self._random.choice([*edge_cases, *(extreme if self._extreme else ())])

    def _repeating(self, rows: list[dict]) -> list[dict]:
        return rows + self._random.choices(rows, k=len(rows) // 10)

    def _time(self, days: int = 9) -> datetime:
        day = self._random.choice([day for day in range(days) if day != 5])
        return timestamp_at(day, hours=self._random.choice(HOURS_OF_DAY))

    def _arrival(self, reading: dict) -> datetime:
        base_ts = (
            reading["date"]
            if reading["date"] and reading["date"].year == timestamp_at().year
            else self._time() + timedelta(6)
        )
        return base_ts + timedelta(
            hours=self._pick((0, 0, 0.5, 1, 1 / 3600), (-1, 12, 24, 72), share=0.2)
        )

    def _reading(self, days: int = 9) -> dict:
        extreme_timestamps = (
            datetime(1, 1, 5),
            datetime(1582, 10, 10),
            datetime(1969, 12, 31, 23, 59),
            datetime(9999, 12, 20),
        )
        int_limits = (-(2**31), 2**31 - 1)
        disk_id = int(self._random.triangular(0, 60, 0))
        return {
            "date": self._pick(
                [self._time(days)], extreme=extreme_timestamps, share=0.03
            ),
            "serial_number": self._pick(
                [f"D{disk_id}"], EDGE_CASE_TEXTS + PATHOLOGICAL_TEXTS, share=0.15
            ),
            "model": self._pick(
                [f"M{disk_id % 3}"], EDGE_CASE_TEXTS + PATHOLOGICAL_TEXTS, share=0.15
            ),
            "failure": self._pick(
                (0, 1) if disk_id % 2 else (0,), (None, 2, -1), int_limits
            ),
            "vault_id": self._pick(VAULT_IDS, (None, 0, -1), int_limits),
            HOURS: self._pick(
                range(100, 140), EDGE_CASE_HOURS, (3e38, -3e38, 1e-45), 0.2
            ),
            TEMPERATURE: self._pick(
                range(46, 53), (None, None, -40, -1, 0, 127, 255), int_limits, 0.15
            ),
        }

    def _archived(self) -> dict:
        reading = self._reading(days=45)
        attributes = {
            name: self._pick(range(4), (None, -1, 2**40), (-(2**63), 2**63 - 1))
            for name in SMART_ATTRIBUTES
        }
        nearly_constant = 10**15 + self._random.randrange(9)
        overrides = {
            "s1_read_error_rate": None,
            "s3_spin_up_time": 7,
            "s7_seek_error_rate": nearly_constant,
        }
        return (
            attributes
            | overrides
            | reading
            | {"date": reading["date"] and reading["date"].date()}
        )

    def _raw(self) -> dict:
        if self._random.random() < 0.02:
            return {name: name for name in RAW_COLUMNS}
        blanks = (None, "", "  ")
        attributes = {
            name: self._pick(("0", "31", "47.0"), blanks + EDGE_CASE_NUMBERS, share=0.1)
            for name in SMART_ATTRIBUTES
        }
        timestamp = self._time().isoformat(timespec="microseconds")[
            : self._random.choice((21, 23, 26))
        ]
        return attributes | {
            "date": self._pick([timestamp], blanks + EDGE_CASE_TIMESTAMPS, share=0.12),
            "serial_number": self._pick(
                [f"D{disk_id}" for disk_id in range(30)],
                EDGE_CASE_TEXTS + PATHOLOGICAL_TEXTS,
                share=0.15,
            ),
            "model": self._pick(
                ("M0", "M1"), EDGE_CASE_TEXTS + PATHOLOGICAL_TEXTS, share=0.15
            ),
            "failure": self._pick(("0", "1"), blanks + EDGE_CASE_NUMBERS),
            "vault_id": self._pick(
                [str(vault_id) for vault_id in VAULT_IDS], blanks + EDGE_CASE_NUMBERS
            ),
            "s1_read_error_rate": self._random.choice(blanks),
            "s3_spin_up_time": self._pick(("1", " -2"), blanks),
            "s4_start_stop_count": self._pick(("1", "2.50"), blanks),
        }

    def _line(
        self, columns: Sequence[str], separator: str = ",", quoting: bool = True
    ) -> str:
        def format_field(text: str) -> str:
            needs_quotes = "," in text or '"' in text or self._random.random() < 0.02
            return (
                '"' + text.replace('"', '""') + '"'
                if quoting and needs_quotes
                else text
            )

        row = self._raw()
        line = separator.join(format_field(row.get(column) or "") for column in columns)
        return self._pick(
            [line],
            (
                "",
                ",",
                line[:30],
                f"{line},x",
                f'{line}"',
                f'"{line}',
                f'"a"b,{line}',
                line * 40,
            ),
        )

    def _export_lines(self) -> list[dict]:
        spaced_columns = [
            name.replace("flying_hours", "flying hours") for name in RAW_COLUMNS
        ]
        columns_by_file = {
            "full.csv": RAW_COLUMNS,
            "spaced.csv": spaced_columns,
            "reversed.csv": RAW_COLUMNS[::-1],
            "six.csv": REQUIRED_COLUMNS,
            "twice.csv": (*REQUIRED_COLUMNS, "rack", "model", "rack", ""),
            "five.csv": ("date", "serial number", "Model", "failure", "vault_id"),
            "quoted.csv": ('"date"', *REQUIRED_COLUMNS[1:]),
            "broken.csv": (*REQUIRED_COLUMNS, '"rack'),
            "": ("",),
        }
        lines = [
            {
                "file_name": "only_header.csv",
                "line_no": 7,
                "line_text": ",".join(RAW_COLUMNS),
            }
        ]
        for file_name, columns in columns_by_file.items():
            header = ",".join(columns)
            texts = [
                header,
                *(
                    self._pick([self._line(columns)], [header], share=0.03)
                    for _ in range(50)
                ),
            ]
            line_no_bound = 2**62 - 1 if self._extreme else 50_000
            line_numbers = sorted(
                self._random.sample(range(-line_no_bound, line_no_bound), len(texts))
            )
            lines += [
                {"file_name": file_name, "line_no": line_no, "line_text": text}
                for line_no, text in zip(line_numbers, texts)
            ]
        return self._random.sample(lines, len(lines))

    def _post(self, post_id: int) -> dict:
        body = self._pick([self._line(RAW_COLUMNS, ", ", quoting=False)], share=0.02)
        return {"post_id": post_id, "received_ts": self._time(), "body": body}

    def _message(self, index: int) -> dict:
        partition = self._random.choice((0, 0, 1, 7))
        return {
            "partition_no": partition,
            "offset_no": (2**63 - 1000 if self._extreme else 2**32) + 3 * index,
            "ingest_ts": (
                timestamp_at(8)
                if partition == 7
                else timestamp_at(hours=index * 0.6 + self._random.randrange(9))
            ),
            "payload": self._pick(
                [self._line(READING_COLUMNS, self._pick([","], [", "]))], share=0.02
            ),
        }


def write_tables(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write every table as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, ())), table_path(str(folder), name)
        )
    return str(folder)
