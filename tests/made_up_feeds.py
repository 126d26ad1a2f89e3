"""Small test feeds. All names, IDs and corrupted lines are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.feeds import (
    EXTRACT_LINES_TABLE,
    FEED_SCHEMAS,
    LINES_SCHEMA,
    LINES_TABLE,
    STAGING_SCHEMAS,
)
from tallyhouse.star.schema import FACTS

Feeds = Mapping[str, Sequence[tuple]]

SCHEMAS = {
    **STAGING_SCHEMAS,
    LINES_TABLE: LINES_SCHEMA,
    EXTRACT_LINES_TABLE: LINES_SCHEMA,
}
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def write(output_dir: Path, feeds: Feeds, part: str = "part-0") -> str:
    """Write one Parquet part file per table. Tables missing from ``feeds`` get an empty file."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in feeds.get(name, ())]
        (output_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)


def write_csv(output_dir: Path, feeds: Feeds) -> str:
    """Write one CSV file per feed."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for feed, schema in FEED_SCHEMAS.items():
        header = [name.removeprefix("full_") for name in schema.names]
        lines = map(_line, [header, *feeds.get(f"stg_{feed}", ())])
        (output_dir / f"{feed}.csv").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    return str(output_dir)


def by_hand() -> dict[str, list[tuple]]:
    """Return feeds small enough to calculate every KPI by hand."""
    return {
        "stg_calendar": _make_calendar(date(2023, 1, 1), 365),
        "stg_suppliers": [
            ("S1", "Alder", "North", 4.5),
            ("S2", "Birch", "South", 3.0),
            ("S2", "Birch", "South", 3.0),
            (None, "Nobody", "East", 1.0),
        ],
        "stg_inventory": [
            ("A", "W1", "S1", 10, 20),
            ("A", "W1", "S1", 10, 20),
            ("A", "W2", "S1", 31, 20),
            ("B", "W1", "S2", 20, 20),
            ("B", "W2", "S9", 5, 10),
            ("C", "W1", "S2", None, 10),
            (None, "W1", "S1", 1, 1),
        ],
        "stg_purchase_orders": [
            ("PO1", "02-01-2023", "A", "S1", 10, "09-01-2023", "09-01-2023"),
            ("PO2", "02-01-2023", "B", "S2", 30, "10-01-2023", "14-01-2023"),
            ("PO3", "13-01-2023", "A", "S1", 20, "20-01-2023", "17-01-2023"),
            ("PO4", "15-01-2023", "A", "S1", 5, "25-01-2023", None),
            ("PO5", "31-02-2023", "B", "S2", 5, "05-03-2023", "06-03-2023"),
            ("PO6", "28-12-2023", "B", "S2", 5, "31-12-2023", "02-01-2024"),
        ],
        "stg_logistics": [
            ("SH1", "PO1", "Air", Decimal("100.00"), 0),
            ("SH2", "PO2", "Sea", Decimal("50.00"), 3),
            ("SH3", "PO3", "Rail", Decimal("30.00"), 1),
            ("SH4", "PO3", "Road", None, 0),
        ],
        "stg_production": [
            ("PR1", "13-01-2023", "A", 100, Decimal("1.50"), "Maintenance"),
            ("PR2", "05-01-2023", "D", 100, Decimal("0.50"), None),
            ("PR3", "06-01-2023", "A", None, Decimal("9.00"), "Machine Failure"),
        ],
        "stg_sales_forecast": [
            ("01-01-2023", "A", 10, 12),
            ("01-02-2023", "A", 20, 18),
            ("01-03-2023", "A", 30, 33),
            ("01-04-2023", "A", 40, 41),
            ("01-05-2023", "A", 50, 47),
            ("01-01-2023", "B", 5, 6),
        ],
    }


def make_edge_case_feeds(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate random feeds with nulls, duplicates, skewed keys, extreme values and edge-case text."""
    rng = random.Random(seed)

    def sample_value(common_values: Sequence, edge_cases: Sequence = ()):
        return rng.choice([None, *edge_cases] if rng.random() < 0.08 else common_values)

    def random_sku():
        other_skus = ["a", "A ", "", "B", "C", "D", "E", "é", "é", "Ａ", "\U0001f600"]
        return sample_value(["A"] * 5 + other_skus)

    def random_supplier_id():
        return sample_value(["S1", "S1", "S2", "S3", "S4", ""], ["s1", "S9"])

    def random_order_id():
        return sample_value(
            ["PO0"] * 20 + [f"PO{i}" for i in range(150)], ["", "007", "NA"]
        )

    def random_date():
        dt = date(2023, 12, 20) + timedelta(rng.randrange(80))
        invalid = [
            "",
            "TBD",
            "31-02-2024",
            "2024-01-05",
            "5/1/2024",
            "05-01-24",
            " 05-01-2024",
        ]
        edge_cases = [
            *invalid,
            "05-01-2024\n",
            "05-01-2024 08:00",
            "01-01-0000",
            "31-12-9999",
        ]
        return sample_value(
            [f"{dt:%d-%m-%Y}", f"{dt.day}-{dt.month}-{dt.year}"], edge_cases
        )

    def random_int():
        return sample_value(
            range(0, 60, 3), [-5, 65_535, 65_536, 200_000, -70_000, INT_MAX, INT_MIN]
        )

    def random_decimal(common_values: Sequence[int], edge_cases: Sequence[int]):
        hundredths = sample_value(common_values, edge_cases)
        return None if hundredths is None else Decimal(hundredths) / 100

    def random_hours():
        return random_decimal(range(0, 600, 25), [583, 99_999, -2_500])

    def random_cost():
        return random_decimal(range(5_000, 9_000), [0, -101, 10**10 - 1])

    def random_reason():
        notes = [
            'belt "B", again\\',
            "one\ntwo\r\nthree\rfour",
            " padded ",
            "停機",
            '"',
        ]
        return sample_value(
            ["Maintenance", "Labor Issue", "Unknown", "None", "NA", "NULL", "", *notes]
        )

    def random_mode():
        return sample_value(["Air", "Rail", "Road", "Sea"], ["air", "Road ", ""])

    def make_rows_with_duplicates(size: int, make_row) -> list[tuple]:
        records = [make_row() for _ in range(size)]
        records += rng.choices(records, k=size // 10) + records[:1] * (size // 5)
        return rng.sample(records, len(records))

    calendar = _make_calendar(date(2023, 12, 20), 80)
    del calendar[30]
    calendar += [
        calendar[12],
        ("2-1-2024", None, 1, 1, 7, 2, None),
        ("TBD", *[1] * 5, "Monday"),
    ]
    feeds = {
        "stg_calendar": [*calendar, (None,) * 7],
        "stg_suppliers": [
            ("S1", 'Alder, "the" & Sons', "North", 4.5),
            ("S1", 'Alder, "the" & Sons', "North", 4.5),
            ("S2", "Børk", None, 3.0),
            ("S2", "Børk", "South", 3.5),
            ("S3", None, "West", None),
            ("S4", "Dogwood", "West", 2.0),
            ("", "Blank", "East", 1.0),
            (None, "Nobody", "East", 1.0),
        ],
        "stg_inventory": make_rows_with_duplicates(
            150,
            lambda: (
                random_sku(),
                sample_value(["W1", "W2", "w2", ""]),
                random_supplier_id(),
                random_int(),
                random_int(),
            ),
        ),
        "stg_purchase_orders": make_rows_with_duplicates(
            300,
            lambda: (
                random_order_id(),
                random_date(),
                random_sku(),
                random_supplier_id(),
                random_int(),
                random_date(),
                random_date(),
            ),
        ),
        "stg_sales_forecast": make_rows_with_duplicates(
            400, lambda: (random_date(), random_sku(), random_int(), random_int())
        ),
        "stg_production": make_rows_with_duplicates(
            200,
            lambda: (
                random_order_id(),
                random_date(),
                random_sku(),
                random_int(),
                random_hours(),
                random_reason(),
            ),
        ),
        "stg_logistics": make_rows_with_duplicates(
            200,
            lambda: (
                random_order_id(),
                random_order_id(),
                random_mode(),
                random_cost(),
                random_int(),
            ),
        ),
    }
    return {
        **feeds,
        LINES_TABLE: _make_feed_lines(feeds, rng),
        EXTRACT_LINES_TABLE: _make_extract_lines(rng),
    }


def _make_feed_lines(feeds: Feeds, rng: random.Random) -> list[tuple]:
    """Render each feed as raw lines of two CSV files, with some fields replaced, added or dropped."""
    replacements = [
        "NEW",
        "new",
        "NULL",
        "12 pcs",
        "1,200",
        "99999999999",
        "+5",
        "1e3",
        " 7",
        "7.",
    ]
    replacements += [
        ".5",
        "-0",
        "007",
        "1.005",
        "-1.005",
        "999.995",
        "999.994",
        "٣",
        '"a,b"',
    ]
    lines = [("notes.csv", 1, "notes", "text"), ("notes.csv", 2, "notes", "not a feed")]
    for feed, schema in FEED_SCHEMAS.items():
        for file_index in (0, 1):
            file_lines = [_line(schema.names), "", " ", _line(schema.names)]
            for row in map(list, feeds[f"stg_{feed}"][file_index::2]):
                if rng.random() < 0.4:
                    row[rng.randrange(len(row))] = rng.choice(replacements)
                file_lines.append(
                    _line(row[: rng.choice([None] * 20 + [-1])]).replace("\n", " ")
                )
            lines += [
                (f"{feed}_{file_index}.csv", line_no, feed, text)
                for line_no, text in enumerate(file_lines, 1)
            ]
    return rng.sample(lines, len(lines))


def _make_extract_lines(rng: random.Random) -> list[tuple]:
    """Generate external database extracts, two files each, with shuffled columns and dirty data."""
    values_by_column = {
        "product_key": [*range(1, 14), 2**40],
        "supplier_key": range(-1, 6),
        "warehouse_key": range(1, 4),
        "transport_mode_key": range(1, 6),
        "purchase_fact_key": range(320),
        "reorder_level": range(1, 10),
        "shipment_cost": [*range(50, 90), "70.125", "9000.00"],
        "downtime_hours": [0, 0.25, 0.5, 1, 1, 1.5, 2, 2.5, 40, 1000],
        "downtime_reason": ["Maintenance", "None", '"belt ""B"", again"'],
    }
    dirty_values = ["", "NULL", "NA", "#REF!", '"1,200"', "99999999999"]
    days = [date(2024, 1, 1) + timedelta(3 * i) for i in rng.sample(range(55), 55)]
    tables = {
        "suppliers": [
            dict(
                zip(FEED_SCHEMAS["suppliers"].names, (f"S{i}", name, "North", i + 0.5))
            )
            for i, name in enumerate(['"Alder, Sons"', "Birch", "NULL", "Dogwood"])
        ],
        "calendar": [
            {
                "date": day.strftime(
                    rng.choice(["%d-%m-%Y", "%d/%m/%Y"] * 8 + ["%d/%m-%Y"])
                )
            }
            | {
                "year": 2024,
                "quarter": (day.month + 2) // 3,
                "month": day.month,
                "week": 1,
            }
            for day in days
        ],
    }
    for fact, (primary_key, *columns) in FACTS.items():
        fact_records = [
            {primary_key: i}
            | {
                name: rng.choice(
                    dirty_values
                    if rng.random() < 0.04
                    else values_by_column.get(name, range(1, 60))
                )
                for name in columns
            }
            for i in range(300)
        ]
        tables[fact] = fact_records + rng.choices(fact_records, k=15)

    lines = []
    for feed, records in tables.items():
        for file_index in (0, 1):
            header = rng.sample(list(records[0]), len(records[0]))
            file_lines = [_line(header), ""]
            file_lines += [
                _line([record[name] for name in header])
                for record in records[file_index::2]
            ]
            file_lines += [_line(header), "7", f"{file_lines[-1]},surplus"] * (
                feed in FACTS
            )
            lines += [
                (f"{feed}_{file_index}.csv", line_no, feed, text)
                for line_no, text in enumerate(file_lines, 1)
            ]
    return rng.sample(lines, len(lines))


def _make_calendar(start: date, days: int) -> list[tuple]:
    return [
        (
            f"{d:%d-%m-%Y}",
            d.year,
            (d.month + 2) // 3,
            d.month,
            int(f"{d:%W}"),
            d.day,
            f"{d:%A}",
        )
        for d in (start + timedelta(offset) for offset in range(days))
    ]


def _line(values: Sequence) -> str:
    return ",".join("" if value is None else str(value) for value in values)
