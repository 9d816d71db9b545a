"""Tests for POS line parsing against a pure-Python reference parser, and for the CSV exchange round trip."""

import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType

from tests.rows import row_multiset, make_feeds, values
from tillhouse.schemas import STG_SALES
from tillhouse.sources.feeds import read_feeds
from tillhouse.staging import exchange, queries, till

VALID_LINE = "1,2024-03-15,10:00:00,2,3,4,No Promotion,1,100.00,0.00,100.00,75.00,25.00,Cash,Web,0,2024-03-16"
BOM = b"\xef\xbb\xbf"

# Synthetic field values, most of them intentionally malformed.
FIELD_VARIANTS = {
    "sale_date": [
        *(
            "29/02/2024",
            "30/02/2024",
            "07-mAR-2021",
            "31-Apr-2021",
            "07-Mrz-2021",
            "7-Mar-2021",
            "2024-02-30",
        ),
        *(
            "2024-3-5",
            "2024",
            "0000-01-01",
            "0001-01-01",
            "1582-10-10",
            "2024-03-15T00:00",
            " 2024-03-15\t",
        ),
    ],
    "sale_time": ["23:59:59", "24:00:00", "9:00:00", "10:60:00", "n/a", '"10:00:00\r"'],
    "quantity": [
        "-0",
        "+1",
        "1.0",
        "2147483647",
        "2147483648",
        "-2147483648",
        '"1,000"',
        "१",
        "1e3",
        "0" * 60 + "7",
    ],
    "src_customer_id": ["9223372036854775807", "9223372036854775808", "-", '","'],
    "unit_price": [
        "1.5",
        "1.555",
        "1.",
        ".5",
        "9999999999.99",
        "10000000000",
        "9" * 60,
        "0" * 60 + "7.5",
        "NaN",
        '""',
    ],
    "channel": [
        *(
            '"a ""b"", c"',
            '""""',
            'a"b',
            '"a"b',
            '"open',
            ' "a"',
            "Null",
            "N/A ",
            "NULLS",
            "a\\",
            "Café",
            "a,b",
        ),
        *("\N{NO-BREAK SPACE}x\N{NO-BREAK SPACE}", "a\rb", '"' + 'x""' * 30_000 + '"'),
    ],
}


def edge_case_lines():
    valid_sale = dict(zip(STG_SALES.names, VALID_LINE.split(",")))
    overrides = [
        {column: text}
        for column, variants in FIELD_VARIANTS.items()
        for text in variants
    ]
    sales = [
        valid_sale | override | {"src_txn_id": str(txn_id)}
        for txn_id, override in enumerate(overrides, 9)
    ]
    lines = [",".join(sale.values()).encode() for sale in sales]
    line = VALID_LINE.encode()
    header = ",".join(STG_SALES.names).encode()
    latin1_line = line.replace(b"Cash", b"\xa0Caf\xe9")
    return [
        *lines,
        *(
            header,
            BOM + header + b"\r",
            b"",
            b"\r",
            BOM,
            b" ",
            b"," * 16,
            b"\xff" * 9,
            line[:-11],
            line + b",",
        ),
        *(BOM + line + b"\r", line.replace(b"Web", b"App"), b"2" + line[1:] + b"\r\r"),
        *(
            b"3" + latin1_line[1:],
            BOM + b"4" + latin1_line[1:] + b"\r",
            b"5" + line[1:] + b"\n",
        ),
    ]


def split(text):
    """Split an RFC 4180 record into fields. Return None if its quoting or field count is invalid."""
    tokens, in_quotes = [""], False
    for character in text:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            tokens.append("")
        else:
            tokens[-1] += character
    fields = [
        token[1:-1].replace('""', '"') if '"' in token else token for token in tokens
    ]
    requoted = ['"' + field.replace('"', '""') + '"' for field in fields]
    is_well_formed = all(
        '"' not in token or token == expected
        for token, expected in zip(tokens, requoted)
    )
    return fields if is_well_formed and len(fields) == len(STG_SALES) else None


def parse_datetime(text, formats):
    for fmt in formats:
        try:
            parsed = datetime.strptime(text, fmt)
        except ValueError:
            continue
        if (
            parsed.strftime(fmt.replace("%Y", f"{parsed.year:04d}")).lower()
            == text.lower()
        ):
            return parsed
    return None


def parse_field(text, column, date_formats):
    dtype = column.dataType
    if column.name == "sale_time":
        return text if parse_datetime(text, ["%H:%M:%S"]) else None
    if isinstance(dtype, StringType):
        return text or None
    if isinstance(dtype, DateType):
        parsed = parse_datetime(text, date_formats)
        return parsed and parsed.date()
    if isinstance(dtype, DecimalType):
        is_valid = re.fullmatch(r"-?\d+(\.\d\d?)?", text, re.ASCII) and abs(
            Decimal(text)
        ) < 10 ** (dtype.precision - 2)
        return Decimal(text) if is_valid else None
    limit = 2 ** (31 if isinstance(dtype, IntegerType) else 63)
    return (
        int(text)
        if re.fullmatch(r"-?\d+", text, re.ASCII) and -limit <= int(text) < limit
        else None
    )


def decoded(raw_line):
    body = bytes(raw_line).removeprefix(BOM).removesuffix(b"\r")
    try:
        return body.decode(), True
    except UnicodeDecodeError:
        return body.decode("latin-1"), False


def reference_landed_rows(lines):
    for line in lines.collect():
        text, is_utf8 = decoded(line.raw_line)
        if text and not text.startswith("src_txn_id"):
            fields = split(text) or []
            sale = [
                parse_field(field, column, ["%Y-%m-%d"])
                for field, column in zip(fields, STG_SALES)
            ]
            error_flags = {
                "bad_encoding": not is_utf8,
                "bad_shape": not fields,
                "bad_value": any(
                    field and value is None for field, value in zip(fields, sale)
                ),
            }
            status = next(
                (name for name, failed in error_flags.items() if failed), "loaded"
            )
            yield line.line_id, status, *(
                sale if status == "loaded" else [None] * len(STG_SALES)
            )


def reference_cleansed_rows(lines):
    def cleanse_field(field, column):
        text = field.strip(" \t\N{NO-BREAK SPACE}")
        if text.upper() in ("NULL", "N/A"):
            return None
        is_numeric = not isinstance(column.dataType, (StringType, DateType))
        return parse_field(
            text.replace(",", "") if is_numeric else text,
            column,
            ["%Y-%m-%d", "%d/%m/%Y", "%d-%b-%Y"],
        )

    first_row_by_id, id_counts = {}, Counter()
    for line in sorted(lines.collect()):
        sale = list(
            map(cleanse_field, split(decoded(line.raw_line)[0]) or [], STG_SALES)
        )
        if sale and sale[0] is not None:
            first_row_by_id.setdefault(sale[0], (*sale, line.line_id))
            id_counts[sale[0]] += 1
    return [(*row, id_counts[txn_id]) for txn_id, row in first_row_by_id.items()]


@pytest.fixture(scope="module")
def lines(spark):
    return make_feeds(
        spark, pos_export_lines=[{"raw_line": line} for line in edge_case_lines()]
    ).till_lines


def test_landing_matches_python_reference(spark, medium_dir):
    expected = list(reference_landed_rows(read_feeds(spark, medium_dir).till_lines))
    assert row_multiset(queries.pos_feed_landing(spark, medium_dir)) == row_multiset(
        expected
    )


def test_cleansing_matches_python_reference(spark, medium_dir):
    expected = reference_cleansed_rows(read_feeds(spark, medium_dir).till_lines)
    assert row_multiset(queries.staging_cleanse(spark, medium_dir)) == row_multiset(
        expected
    )


def test_landing_quarantines_invalid_lines_with_raw_bytes_and_is_idempotent(
    spark, lines, folder
):
    till.land_lines(lines, folder)
    expected = list(reference_landed_rows(lines))
    assert {row[1] for row in expected} == {
        "loaded",
        "bad_encoding",
        "bad_shape",
        "bad_value",
    }
    assert row_multiset(till.land_lines(lines, folder)) == row_multiset(expected)

    raw_by_id = dict(values(lines, "line_id", "raw_line"))
    rejected = [
        ("till.csv", line_id, raw_by_id[line_id], status)
        for line_id, status, *_ in expected
        if status != "loaded"
    ]
    assert row_multiset(
        spark.read.parquet(f"{folder}/quarantine.parquet")
    ) == row_multiset(rejected)
    assert read_feeds(spark, folder).sales.count() == len(expected) - len(rejected)


def test_cleansing_repairs_malformed_lines_and_reconciles_counts(spark, lines, folder):
    expected = reference_cleansed_rows(lines)
    assert row_multiset(till.stage_cleansed(lines, folder)) == row_multiset(expected)
    input_count = lines.count()
    output_count = len(expected)
    assert values(spark.read.parquet(f"{folder}/line_counts.parquet")) == [
        (input_count, output_count, input_count - output_count, 1)
    ]


def test_csv_exchange_round_trip_preserves_schema_and_rows(spark, odd_dir, folder):
    feeds = read_feeds(spark, odd_dir)
    exchange.export_feeds(feeds, f"{folder}/csv")
    for name, landed in exchange.land_feeds(
        spark, f"{folder}/csv", f"{folder}/staging"
    ).items():
        assert landed.schema == feeds.table(name).schema
        assert row_multiset(landed) == row_multiset(feeds.table(name))


def test_checksums_sum_numbers_string_lengths_and_epoch_days(spark, odd_dir):
    def checksum_term(value):
        if isinstance(value, date):
            return (value - date(1970, 1, 1)).days
        return len(value) if isinstance(value, str) else value or 0

    expected = [
        (
            name,
            column,
            len(column_values),
            column_values.count(None),
            sum(map(checksum_term, column_values)),
        )
        for name, df in read_feeds(spark, odd_dir).staging.items()
        for column, column_values in zip(df.columns, zip(*df.collect()))
    ]
    assert row_multiset(queries.staging_csv_exchange(spark, odd_dir)) == row_multiset(
        expected
    )
