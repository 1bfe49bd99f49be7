"""Generate small, deliberately corrupted test feeds. All people and values are synthetic.

IDs, timestamps and costs have low cardinality, so duplicates, ties, overlaps and orphans are common.
Arrival times are independent of the source order.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clinicstar.schema import (
    APPOINTMENTS,
    DIM_APPOINTMENT,
    DIM_DOCTOR,
    DIM_PATIENT,
    FACT_TREATMENT,
    FEEDS,
    PATIENTS,
    TREATMENTS,
)

INVALID_VALUES = [
    None,
    "",
    "NULL",
    "None",
    "N/A",
    "nan",
    " ",
    "\t",
    "12d",
    "inf",
    "$5",
    "5,00",
    "١٢",
]
NAMES = [
    "ann lee",
    "ANN LEE ",
    "ann lea",
    "anna lee",
    "an lea",
    "nna lee",
    "o'vand-KREL 3rd",
    "\xa0józef  łoś　",
    "józef łoś",
    'lee, "ann"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rreturn",
    " none ",
    "#hash",
    "ユラ 𠮷",
    "ユラ 𠮸",
    "x",
    "y",
    "note " * 40 + "a",
    "note " * 40 + "b",
    "note " * 9 + "not " + "note " * 30 + "a",
]
BOUNDARY_DATES = ["0001-01-01", "9999-12-31"]
BIRTH_DATES = [
    *["1900-01-01"] * 8,
    *["1984-02-29", "1984-02-29T23:30", " 1995-03-01 ", "2025-03-01", *BOUNDARY_DATES]
    * 2,
    "1985-02-29",
    "0000-01-01",
    "1990",
    "03/04/1990",
    "04/04/1990",
    "13/04/1990",
    "04/13/1990",
    " 03.04.1990",
    "3/4/1990",
]
GENDERS = ["M", "f", " male ", "FEMALE", "other", " null ", None, " "]
DAYS = [
    "2024-12-31",
    "2025-01-01",
    "2025-01-30",
    "2025-02-28",
    "2025-03-01",
    "2025-03-09",
    "2025-04-30",
    "2025-05-01",
    "2025-06-30",
    "2025-07-01",
    "2025-11-02",
    "2025-12-02",
]
TIMES_OF_DAY = [
    "00:00",
    "01:30",
    "02:30",
    "03:15",
    "09:00",
    "09:30",
    "09:30:00.000001",
    "23:30",
]
DURATIONS_SECONDS = [
    -1800,
    0,
    1e-6,
    0.3,
    30,
    1800,
    1800,
    2700,
    3600,
    3600,
    10_800,
    86_400,
    3_456_000,
]
TYPES = [
    "Scan",
    "Scan",
    "Scan",
    "scan",
    "Scan ",
    " ",
    "Röntgen",
    'a,"b"',
    "line\nbreak",
    "Dose",
]
MINUTES = [
    "10",
    "10.0",
    "7.125",
    ".5",
    "0.004",
    "2e1",
    "45.",
    "0",
    "-1",
    "99999999.995",
]
COSTS = [
    *["62.50"] * 8,
    "0",
    "0.005",
    "10.015",
    "100.01",
    "+33.333333333",
    "1.2e3",
    " 7 ",
    "-0.001",
    "-62.50",
    "9999999999.995",
]


# First in source order, so one placeholder appointment reaches the star schema and one does not.
FIXED_ROWS = {
    PATIENTS.name: [("7", "walk in", "1900-01-01", None)],
    APPOINTMENTS.name: [
        ("7", "7", "7", "2025-01-30 01:30", "2025-01-30 02:00"),
        ("1000", "1000", "7", "2025-01-30 01:30", "2025-01-30 02:00"),
    ],
    TREATMENTS.name: [
        (str(1000 + n), "1000", "Dose", "10", "62.50") for n in range(40)
    ],
}


class _Sampler(random.Random):
    def dirty(self, text: str | None) -> str | None:
        return self.choice(INVALID_VALUES) if self.random() < 0.03 else text

    def some_id(self, upper_bound: int, hot_key_fraction: float = 0.0) -> str:
        id_value = (
            7 if self.random() < hot_key_fraction else self.randrange(-1, upper_bound)
        )
        if id_value == 3:
            id_value = 2**63 - 1
        return self.choice(["{}", "{}", "{}", "{}.0", " {} ", "{}.7", "{}e0"]).format(
            id_value
        )

    def patient(self) -> list:
        return [
            self.some_id(60),
            self.choice(NAMES),
            self.choice(BIRTH_DATES),
            self.choice(GENDERS),
        ]

    def appointment(self) -> list:
        start = datetime.fromisoformat(
            f"{self.choice(DAYS)} {self.choice(TIMES_OF_DAY)}"
        )
        end = start + timedelta(seconds=self.choice(DURATIONS_SECONDS))
        ids = [self.some_id(350, 0.05), self.some_id(66, 0.3), self.some_id(12, 0.3)]
        return [*ids, start.isoformat(self.choice(" T")), str(end)]

    def treatment(self) -> list:
        cost = (
            self.choice(COSTS)
            if self.random() < 0.6
            else f"{self.lognormvariate(4, 1):.2f}"
        )
        ids = [self.some_id(900, 0.05), self.some_id(360, 0.3)]
        return [*ids, self.choice(TYPES), self.choice(MINUTES), cost]

    def fields(self, feed: str) -> list:
        row_factories = {
            PATIENTS.name: self.patient,
            APPOINTMENTS.name: self.appointment,
            TREATMENTS.name: self.treatment,
        }
        return [self.dirty(text) for text in row_factories[feed]()]

    def feed_rows(self, feed: str, count: int) -> list[tuple]:
        rows = [self.fields(feed) for _ in range(count)]
        rows += self.sample(rows, count // 20)
        arrival_times = [
            datetime.fromisoformat(day).replace(hour=h) for day in DAYS for h in (0, 9)
        ]
        row_seqs = self.sample(range(-(10**15), 10**15), len(rows))
        return [
            (seq, *row, self.choice(arrival_times))
            for seq, row in zip(row_seqs, rows, strict=True)
        ]

    def csv_line(self, values: list) -> str:
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        single_line_values = [" ".join((value or "").splitlines()) for value in values]
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            single_line_values
        )
        return buffer.getvalue()

    def csv_file(
        self, feed: str, columns: list[str], extra_columns: list[str]
    ) -> list[str]:
        header = self.sample(columns + self.sample(extra_columns, 2), len(columns) + 2)
        if self.random() < 0.3:
            header[0] = header[0].upper()
        lines = [*self.choice([[], ["", " \t"]]), self.csv_line(header)]
        for _ in range(self.choice([0, 30, 60, 90])):
            values = dict(zip(columns, self.fields(feed), strict=False))
            row = [
                values.get(name) or self.choice(["", "", "TRUE", "1.005"])
                for name in header
            ]
            malformed_rows = [row[:-2], [*row, ""], [*row, "x"], header, [" "]]
            lines.append(
                self.csv_line(
                    self.choice(malformed_rows) if self.random() < 0.15 else row
                )
            )
        return lines


FILE_NAMES = ["a.csv", "a b+c%20.csv", "_b.csv", "B.csv", "007", "é/ü:1.csv.gz"]
EXTRA_COLUMNS = [
    "desk",
    "",
    "patient_id",
    "dob",
    "cost",
    "has_overlap",
    "total_treatment_cost",
]


def _write(
    output_dir: Path, name: str, schema: dict[str, pa.DataType], rows: list[tuple]
) -> None:
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(schema)), output_dir / f"{name}.parquet"
    )


def _write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for feed in FEEDS:
        fields = dict.fromkeys(feed.columns, pa.string())
        schema = {"row_seq": pa.int64(), **fields, "received_at": pa.timestamp("us")}
        _write(output_dir, feed.name, schema, rows_by_table.get(feed.name, []))
    for name, dataset_column in (("feed_lines", "feed"), ("stage_lines", "gold_table")):
        string_type = pa.string()
        schema = {
            "file_name": string_type,
            dataset_column: string_type,
            "line_no": pa.int64(),
            "line_text": string_type,
        }
        _write(output_dir, name, schema, rows_by_table.get(name, []))
    return str(output_dir)


def write_empty_feeds(output_dir: Path) -> str:
    """Write all five input tables with no rows."""
    return _write_tables(output_dir, {})


def write_edge_case_feeds(output_dir: Path, seed: int = 1) -> str:
    """Write all five input tables with malformed and edge-case rows."""
    sampler = _Sampler(seed)
    row_counts = {PATIENTS.name: 200, APPOINTMENTS.name: 700, TREATMENTS.name: 1000}
    rows_by_table = {
        feed: sampler.feed_rows(feed, count) for feed, count in row_counts.items()
    }
    for feed, fixed_rows in FIXED_ROWS.items():
        sequenced_rows = enumerate(fixed_rows, -2 * 10**15)
        rows_by_table[feed] += [
            (seq, *row, datetime(2025, 2, 28)) for seq, row in sequenced_rows
        ]

    def generate_line_rows(dataset: str, feed: str, columns: list[str]) -> list[tuple]:
        files = {
            name: sampler.csv_file(feed, columns, EXTRA_COLUMNS) for name in FILE_NAMES
        }
        files["blank.csv"] = ["", " "]
        lines = [
            (name, dataset, 3 * index - 5, line)
            for name, content in files.items()
            for index, line in enumerate(content)
        ]
        return sampler.sample(lines, len(lines))

    feed_specs = [(feed.name, feed.name, feed.columns) for feed in FEEDS]
    staging_specs = [
        (DIM_PATIENT.name, PATIENTS.name, PATIENTS.columns),
        (DIM_DOCTOR.name, PATIENTS.name, DIM_DOCTOR.columns),
        (DIM_APPOINTMENT.name, APPOINTMENTS.name, APPOINTMENTS.columns),
        (FACT_TREATMENT.name, TREATMENTS.name, TREATMENTS.columns),
    ]
    unknown_spec = ("invoices", PATIENTS.name, PATIENTS.columns)
    for name, specs in (("feed_lines", feed_specs), ("stage_lines", staging_specs)):
        rows_by_table[name] = [
            line
            for spec in [*specs, unknown_spec]
            for line in generate_line_rows(*spec)
        ]
    return _write_tables(output_dir, rows_by_table)
