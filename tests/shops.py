"""Small shop datasets for the tests. All rows, names and malformed text here are synthetic."""

import csv
import io
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import schema
from tillbook.operators.cleaning import clean_lines

SCHEMAS = {
    "invoice_lines": schema.INVOICE_LINES_SCHEMA,
    "csv_lines": schema.CSV_LINES_SCHEMA,
    "csv_files": schema.CSV_FILES_SCHEMA,
    "frame_lines": schema.FRAME_LINES_SCHEMA,
    "line_feed": schema.LINE_FEED_SCHEMA,
}
HEADER = [schema.CSV_HEADERS[column] for column in schema.LINE_COLUMNS]
START = datetime(2023, 1, 31, 12)
MICROSECOND = timedelta(microseconds=1)
MAX_BIGINT = 2**63 - 1


def timestamp_at(days: float) -> datetime:
    """Return the timestamp the given number of days after START."""
    return START + timedelta(days=days)


def make_line(
    customer_id: int | None = 1, day: float | None = 0, price: object = 1, **overrides
) -> dict:
    """Build an invoice line that defaults to a valid sale."""
    return {
        "invoice_no": f"{customer_id}-{day}",
        "stock_code": "MUG",
        "description": "MUG",
        "quantity": 1,
        "invoice_date": None if day is None else timestamp_at(day),
        "unit_price": None if price is None else Decimal(str(price)),
        "customer_id": customer_id,
        "country": "Norway",
        **overrides,
    }


def make_message(message_id: int, sent_day: float, *args, **kwargs) -> dict:
    """Build a feed message, passing the remaining arguments to make_line for its payload."""
    return {
        "message_id": message_id,
        "sent_at": timestamp_at(sent_day),
        **make_line(*args, **kwargs),
    }


def to_arrow_table(rows: Iterable[dict], table_schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table with the given Spark schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def raw_lines(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of raw invoice lines from the rows."""
    return spark.createDataFrame(
        to_arrow_table(rows, schema.INVOICE_LINES_SCHEMA), schema.INVOICE_LINES_SCHEMA
    )


def create_cleaned_lines_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of cleaned invoice lines from the rows."""
    return clean_lines(raw_lines(spark, rows))


def write_shop_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write each table to data_dir as Parquet. Omitted tables are written with no rows."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, ()), table_schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def to_csv_bytes(records: Iterable[list], line_ending: str = "\n") -> bytes:
    """Serialize records as ISO-8859-1 CSV, the format used by the shop's branches."""

    def format_record(record: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\r\n").writerow(record)
        return buffer.getvalue()[:-2] + line_ending

    return "".join(map(format_record, records)).encode("ISO-8859-1")


def make_large_csv_with_stray_quote(num_records: int) -> bytes:
    """Build a CSV file over 8 MiB whose eleventh record has a quote inside an unquoted field."""
    descriptions = (
        b'FRAME 7" TALL' if index == 10 else b"MUG" for index in range(num_records)
    )
    lines = (
        b"%d,007,%s,1,1/2/2011 9:00,2.5,7,Peru\n" % entry
        for entry in enumerate(descriptions)
    )
    content = to_csv_bytes([HEADER]) + b"".join(lines)
    assert len(content) > 8 * 2**20
    return content


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all five tables with many ties, duplicates, nulls, extremes and boundary values."""
    rng = random.Random(seed)
    history = _make_edge_case_lines(
        rng, 500, [0, 1, 29, 60, 180, 240, 300, 360, 394, 540, 634]
    )
    return {
        "invoice_lines": history,
        "line_feed": _make_edge_case_feed(rng),
        "csv_lines": [
            {"line_no": 3 * n, **_make_edge_case_record(rng)} for n in range(400)
        ],
        "csv_files": [
            _make_edge_case_file(rng, n)
            for n in (-5, 0, *range(1015, 1045), MAX_BIGINT)
        ],
        "frame_lines": [_make_edge_case_frame_row(rng, row) for row in history],
    }


def _sample_usual_or_rare(rng: random.Random, usual: object, rare: list) -> object:
    return usual if rng.random() < 0.85 else rng.choice(rare)


def _make_edge_case_lines(
    rng: random.Random, min_rows: int, days: list[int]
) -> list[dict]:
    # The last two codes sort in opposite orders by code point and by UTF-16 code unit.
    codes = [
        "",
        "a",
        "A",
        "A ",
        "é",
        "é",
        "b",
        "c",
        "d",
        "e",
        "f",
        "g",
        "Ａ",
        "\U0001f381",
    ]
    descriptions = [
        None,
        "",
        " \t",
        "mug",
        "MUG\r\n",
        'café, 7"',
        'café,  7"',
        "in\\out\\",
        "NA",
    ]
    rare_prices = ["0", "-3", "0.0001", "99999999.9999"]
    rows = []
    while len(rows) < min_rows:
        customer_id = _sample_usual_or_rare(
            rng, rng.randrange(45), [None, 7, 7, -MAX_BIGINT - 1, MAX_BIGINT]
        )
        invoice_no = _sample_usual_or_rare(
            rng, str(rng.randrange(400)), [None, "", "c1", "C1"]
        )
        jitter = _sample_usual_or_rare(
            rng, timedelta(), [MICROSECOND, -MICROSECOND, timedelta(hours=12)]
        )
        timestamp = timestamp_at(rng.choice(days)) + jitter
        country = _sample_usual_or_rare(
            rng, rng.choice(["Norway", "Peru"]), [None, "", "norway", "a/b=c"]
        )
        start = rng.randrange(len(codes))
        for code in codes[start : start + rng.randint(1, 4)]:
            price = _sample_usual_or_rare(rng, rng.choice(["1", "2.5"]), rare_prices)
            row = {
                "invoice_no": invoice_no,
                "stock_code": _sample_usual_or_rare(rng, code, [None, *codes]),
                "description": rng.choice(descriptions),
                "quantity": _sample_usual_or_rare(
                    rng, rng.randint(1, 2), [None, 0, -1, -3, 40, 10**13]
                ),
                "invoice_date": _sample_usual_or_rare(
                    rng, timestamp, [None, timestamp, timestamp]
                ),
                "unit_price": _sample_usual_or_rare(
                    rng, Decimal(price), [None, Decimal(price)]
                ),
                "customer_id": customer_id,
                "country": country,
            }
            rows += [row] * _sample_usual_or_rare(rng, 1, [2, 3])
    return [
        *rows,
        make_line(101, None),
        make_line(102, days[1], invoice_no=None),
        make_line(103, days[2], None),
    ]


def _make_edge_case_feed(rng: random.Random) -> list[dict]:
    day = timedelta(days=1)
    rows = _make_edge_case_lines(
        rng, 300, [633, 634, 635, 636, 700, 720, 814, 815, 900]
    )
    rows += [
        {
            **row,
            "quantity": rng.choice([-1, -9]),
            "invoice_date": row["invoice_date"] + return_delay,
        }
        for row in rng.sample(rows, 40)
        if row["invoice_date"]
        for return_delay in [
            rng.choice([timedelta(), day / 2, day, day + MICROSECOND, -MICROSECOND])
        ]
    ]
    feed = []
    for message_id, row in enumerate(rng.sample(rows, len(rows))):
        delay = rng.choice(
            [timedelta(), day / 24, day, day, day + MICROSECOND, -day, 40 * day]
        )
        message = {
            "message_id": message_id,
            "sent_at": (row["invoice_date"] or timestamp_at(700)) + delay,
            **row,
        }
        feed += [message] * _sample_usual_or_rare(rng, 1, [2, 3])
    return feed


def _make_edge_case_record(rng: random.Random) -> dict:
    null_values = [None, "", "NA", "N/A", "NULL", "NaN"]
    texts = [
        *null_values,
        " NA",
        "na",
        " ",
        '"',
        'a "b", c',
        "a\nb",
        "a\r\n\r\nb",
        "a\rb",
        "\\",
        "#é£",
    ]
    numbers = [
        *null_values,
        " ",
        " NA",
        "1e3",
        "1.",
        ".5",
        "2,5",
        "12 pcs",
        "\t1",
        "1\n",
        "0",
        "-2",
    ]
    integers = [*numbers, " +07 ", "3.00", "1.5", str(MAX_BIGINT + 1), "0" * 40 + "4"]
    prices = [
        *numbers,
        " 1.00005 ",
        "0.00004",
        "-0.00005",
        "99999999.99995",
        "99999999.9999",
        "£3",
    ]
    dates = [
        *null_values,
        *(
            "2/29/2012 10:30",
            " 01/31/2012 09:05:07 ",
            "1/30/2012 23:00",
            "2/30/2012 9:15",
        ),
        *(
            "13/1/2011 9:00",
            "1/1/2012 24:00",
            "1/1/2012 9:5",
            "1/1/2012 9:00:60",
            "1/1/12 9:00",
        ),
        *("1/1/0000 0:00", "1/1/2012", "2012-01-01 09:00", "1/1/2012  9:00"),
    ]
    date = f"{rng.randint(1, 9)}/{rng.choice([2, 28])}/2011 9:00"
    customer_id = f"{rng.randrange(120)}{rng.choice(['', '.0'])}"
    return {
        "invoice_no": _sample_usual_or_rare(rng, str(rng.randrange(60)), texts),
        "stock_code": _sample_usual_or_rare(rng, f"00{rng.randrange(9)}", texts),
        "description": rng.choice(texts),
        "quantity": _sample_usual_or_rare(rng, str(rng.randint(1, 3)), integers),
        "invoice_date": _sample_usual_or_rare(rng, date, dates),
        "unit_price": _sample_usual_or_rare(rng, rng.choice(["1", "2.5"]), prices),
        "customer_id": _sample_usual_or_rare(rng, customer_id, integers),
        "country": _sample_usual_or_rare(rng, "Norway", texts),
    }


def _make_edge_case_file(rng: random.Random, file_id: int) -> dict:
    header = rng.choice(
        [HEADER, HEADER[::-1], [*HEADER, "Channel"], HEADER[:7], HEADER[:6]]
    )
    records = [header]
    for _ in range(rng.choice([0, 3, 25])):
        fields = {
            schema.CSV_HEADERS[name]: text
            for name, text in _make_edge_case_record(rng).items()
        }
        record = [fields.get(name, "web") for name in header]
        records.append(
            _sample_usual_or_rare(
                rng, record, [[], header, record[:-1], [*record, ""], [" "]]
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    content = to_csv_bytes(records, line_ending)
    return {
        "file_id": file_id,
        "file_name": rng.choice(
            ["", "a.csv", "A.csv", "../b", "_c", "é" * 300, *"defghi"]
        ),
        "received_at": timestamp_at(rng.randrange(6)),
        "content": _sample_usual_or_rare(
            rng, content, [b"", b"\n", content.removesuffix(line_ending.encode())]
        ),
    }


def _make_edge_case_frame_row(rng: random.Random, row: dict) -> dict:
    invalid_values = [None, float("nan"), float("inf"), -float("inf"), 1e30]
    return {
        **row,
        "invoice_no": _sample_usual_or_rare(rng, rng.randrange(200), [None]),
        "unit_price": _sample_usual_or_rare(
            rng, 1.7000000000000002, [*invalid_values, 1.00005, -0.03125, -40.0]
        ),
        "customer_id": _sample_usual_or_rare(
            rng, float(rng.randrange(150)), [*invalid_values, 2.5, 2.0**63]
        ),
    }
