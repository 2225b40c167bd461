"""Tests that compare CSV and JSON line validation with reference parsers in Python.

All lines built by these tests are synthetic, including the deliberately corrupted ones.
"""

import json
import random
import re
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from orderstrata import schemas
from orderstrata.operators.parsing import parse_csv, parse_json
from orderstrata.queries.files import ingest_json_orders
from tests.builders import make_archived_lines, make_dataframe
from tests.comparison import assert_same_rows

FIELDS = schemas.ORDER_COLUMNS
VALID_CSV = "1,2,2024-02-29,-12.5,pending,2025-06-20 14:03:09,2025-06-20 23:59:59"
VALID_JSON = (
    '{"order_id":1,"customer_id":"2","order_date":"2024-02-29","amount":12345678.90,'
    '"status":"a\\"b\\u00e9 7:","created_at":"2025-06-20T14:03:09Z","x":{"y":[1e5,true,null]}}'
)


def parse_field(name, text, time_format):
    """Parse a field into its typed value, raising ValueError if it is invalid."""
    if not isinstance(text, str):
        raise ValueError(name)
    if name == "status":
        return text
    if name.endswith("_id") and re.fullmatch(r"[0-9]{1,18}", text):
        return int(text)
    if name == "amount" and re.fullmatch(r"-?[0-9]{1,8}(\.[0-9]{1,2})?", text):
        return Decimal(text).quantize(Decimal("0.01")) + 0
    if name.endswith(("_date", "_at")):
        fmt = "%Y-%m-%d" if name == "order_date" else time_format
        value = datetime.strptime(text, fmt)
        if value.strftime(fmt.replace("%Y", f"{value.year:04d}")) == text:
            return value.date() if name == "order_date" else value
    raise ValueError(name)


def verdict(raw_fields, time_format):
    """Return the seven parsed values and the reject reason. Pass None for a malformed line."""
    if raw_fields is None:
        return (*[None] * 7, "malformed")
    values = []
    for name, text in zip(FIELDS, raw_fields, strict=True):
        try:
            values.append(
                None if text is None else parse_field(name, text, time_format)
            )
        except ValueError:
            return (*[None] * 7, name)
    return (*values, None)


def read_csv_line(line):
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted":
            fields[-1] += char
        elif char == ",":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return verdict(None, "")
        else:
            state, fields[-1] = "plain", fields[-1] + char
    is_well_formed = state != "quoted" and len(fields) == 7
    return verdict(
        [text or None for text in fields] if is_well_formed else None,
        "%Y-%m-%d %H:%M:%S",
    )


def read_json_line(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(
            line, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        record = None
    raw_fields = (
        [record.get(name) for name in FIELDS] if isinstance(record, dict) else None
    )
    return verdict(raw_fields, "%Y-%m-%dT%H:%M:%SZ")


def generate_corrupted_lines(line, tokens, count):
    """Yield variants of ``line`` with up to three random insertions, replacements or deletions."""
    rng = random.Random(0)
    for _ in range(count):
        text = line
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(tokens)
                + text[start + rng.choice((0, 0, 1, 1, 4)) :]
            )
        yield text


def assert_parser_matches_reference(spark, parser, reference_parser, lines):
    parsed_df = parser(make_dataframe(spark, make_archived_lines(lines), schemas.LINES))
    assert_same_rows(
        parsed_df.select("raw_line", *FIELDS, "reject_reason"),
        [(line, *reference_parser(line)) for line in lines],
    )


def test_csv_edge_cases(spark):
    lines = [
        VALID_CSV,
        ",,,,,,",
        '"","","","","","",""',
        '"1",2,,"5.10","a,""b""\\",,',
        '1,2,,,"""",,',
        '1,2,,,a"b,,',
        '1,2,,,"a"b,,',
        '1,2,,,"a,,',
        "1,2,,,,,,",
        "1;2;;;;;",
        " 1,x,,,,,",
        "1234567890123456789,,,,,,",
        "١,,,,,,",
        "1\n,,,,,,",
        ",,2025-02-29,,,,",
        ",,0000-01-01,,,,",
        ",,,-0,,,",
        ",,,1.234,,,",
        ",,,123456789,,,",
        ",,,,,2025-06-20 24:00:00,",
        ",,,,,,2025-06-20 23:59:60",
        ',,,,"' + 'a"",' * 200_000 + '",,',
    ]
    assert_parser_matches_reference(spark, parse_csv, read_csv_line, lines)


def test_json_edge_cases(spark):
    lines = [
        VALID_JSON,
        *(
            "{}",
            " {}\t",
            " ",
            "null",
            "7",
            '"x"',
            "[{}]",
            "{}{}",
            "{},{}",
            "{} x",
            '{}],"x":[{}',
        ),
        *(
            "{'a':1}",
            "{a:1}",
            "{1:2}",
            '{"a":{1 :2}}',
            '{"a":1,}',
            '{"a":NaN}',
            '{"a":01}',
        ),
        *('{"a":-}', '{"a":1.}', '{"a":"\t"}', '{"a":"\\x"}', '{"a":1}//', "\ufeff{}"),
        *(
            f'{{"amount":{n}}}'
            for n in ("1.50", "1.500", "1e2", "-0", "100000000", '""', "true")
        ),
        *(
            f'{{"status":{v}}}'
            for v in ("1.10", "1E+2", "true", '"true"', '""', '":"', "[]", "{}")
        ),
        '{"order_id":1.0}',
        '{"\\u006frder_id":"\\u0031","Amount":"x","nested":{"amount":"x"}}',
        '{"status":"a","status":"a"}',
        '{"created_at":"2025-06-20T14:03:09ZZ"}',
        '{"status":"' + 'a\\"' * 200_000 + '"}',
        '{"status":"' + 'a\\"' * 200_000,
    ]
    assert_parser_matches_reference(spark, parse_json, read_json_line, lines)


@pytest.mark.parametrize("line", [VALID_CSV, '"1",,"2025-06-20","5","a,""b""",,""'])
def test_corrupted_csv(spark, line):
    tokens = ["", '"', '""', ",", " ", "0", "1", "9", "-", ".", "\\", "é", "\r"]
    assert_parser_matches_reference(
        spark,
        parse_csv,
        read_csv_line,
        list(generate_corrupted_lines(line, tokens, 4000)),
    )


def test_corrupted_json(spark):
    tokens = ["", *"\"\\,:{}[] 019-.eEu'", "null", "\t", "\u00a0", '":"']
    lines = list(generate_corrupted_lines(VALID_JSON, tokens, 20000))
    assert_parser_matches_reference(spark, parse_json, read_json_line, lines)


def test_json_ingestion_matches_reference(spark, data_root):
    lines = pq.read_table(data_root / "sf0.1" / "order_json_lines.parquet").to_pylist()
    raw_lines_by_id = {line["line_id"]: line["raw_line"] for line in lines}
    assert_same_rows(
        ingest_json_orders(spark, str(data_root / "sf0.1")),
        [
            (line_id, *read_json_line(text))
            for line_id, text in raw_lines_by_id.items()
            if text
        ],
    )
