"""Builders for small test inputs. All orders, statuses and malformed lines are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderstrata import schemas
from orderstrata.operators.parsing import CSV_HEADER

RUN_TIME = datetime(2025, 7, 1, 2, tzinfo=timezone.utc)

EDGE_CASE_STATUSES = (
    *("", " ", "NULL", "Completed", " pending\t", "CANCELLED\u00a0", "PENDİNG"),
    *(
        "annulé",
        "annule\u0301",
        "～",
        "\U0001f4e6",
        'held, see "notes"',
        "a\\b",
        "a\r\nb",
    ),
)

_TABLE_SCHEMAS = {
    "orders_raw": schemas.BRONZE,
    "orders_raw_prior": schemas.BRONZE,
    "order_feed": schemas.FEED,
    "order_changes": schemas.CHANGES,
    "order_csv_lines": schemas.LINES,
    "order_json_lines": schemas.LINES,
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def order(
    order_id,
    customer_id=1,
    day="2025-06-15",
    amount="100.00",
    status="completed",
    **overrides,
):
    """Build a bronze row. ``created_at`` and ``updated_at`` default to midnight on ``day``."""
    midnight = day and at(day)
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_date": day and date.fromisoformat(day),
        "amount": amount and Decimal(amount),
        "status": status,
        "created_at": midnight,
        "updated_at": midnight,
    } | overrides


def make_change(change_id, op, order_id, updated_at, arrived_at=None, **fields):
    """Build a CDC record. ``updated_at`` and ``arrived_at`` are ISO 8601 strings."""
    row = (
        dict.fromkeys(schemas.ORDER_COLUMNS)
        if op == "delete"
        else order(order_id, **fields)
    )
    return row | {
        "change_id": change_id,
        "op": op,
        "order_id": order_id,
        "updated_at": at(updated_at),
        "arrived_at": at(arrived_at or updated_at),
    }


def make_archived_lines(texts: Iterable[str], files: int = 1) -> list[dict]:
    """Build line archive rows, numbered from 0 and assigned round-robin to ``files`` files."""
    return [
        {
            "line_id": index,
            "file_name": f"orders {index % files}+é%.txt",
            "landed_at": RUN_TIME - timedelta(hours=index % files),
            "raw_line": text,
        }
        for index, text in enumerate(texts)
    ]


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema=schemas.BRONZE
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given schema."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_snapshot(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the source tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in _TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


class AdversarialDataGenerator:
    """Generate random rows with nulls, ties, boundary values and a hot key on a third of them."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def orders(self, count: int) -> list[dict]:
        """Generate bronze rows with duplicates; about a tenth are copies of a single row."""
        rows = [self._order() for _ in range(count)]
        return (
            rows + self._random.sample(rows, count // 20) + [order(7)] * (count // 10)
        )

    def changes(self, count: int) -> list[dict]:
        """Generate an out-of-order change log with duplicate deliveries."""
        rows = [self._change(change_id) for change_id in range(count)]
        rows += self._random.sample(rows, count // 10) + rows[:1] * (count // 4)
        self._random.shuffle(rows)
        return rows

    def snapshot(self, folder: Path) -> str:
        """Write a full set of source tables."""
        orders = self.orders(1500)
        amounts = (
            2.675,
            -2.675,
            0.004,
            0.005,
            0.1 + 0.2,
            99999999.994,
            99999999.995,
            -1e8,
            1e-9,
        )
        edge_case_amounts = (*amounts, float("nan"), float("inf"), float("-inf"), None)
        csv_lines = [
            CSV_HEADER,
            "",
            '1,2,2025-06-01,5,"a,""b""",,',
            "1,2,2025-02-30,5,x,,",
            '1,"2',
        ]
        json_objects = [
            '{"amount":1.50,"Amount":{"x":1}}',
            '{"amount":"1","t":[],"g":null}',
        ]
        json_lines = ["", "[]", *json_objects]
        return write_snapshot(
            folder,
            orders_raw=orders,
            orders_raw_prior=orders[100:] + self.orders(100),
            order_feed=[
                row | {"amount": self._random.choice(edge_case_amounts)}
                for row in orders[:200]
            ],
            order_changes=self.changes(1200),
            order_csv_lines=make_archived_lines(csv_lines * 4, files=7),
            order_json_lines=make_archived_lines(json_lines * 4, files=3),
        )

    def _pick(self, hot_value, *other_values):
        draw = self._random.random()
        return (
            None
            if draw < 0.04
            else hot_value if draw < 0.4 else self._random.choice(other_values)
        )

    def _order(self) -> dict:
        randrange = self._random.randrange
        day = RUN_TIME.date() - timedelta(days=randrange(-3, 500))
        boundary_day = RUN_TIME.date() - timedelta(
            days=self._random.choice((0, 30, 31, 90, 91))
        )
        created_at = self._pick(
            RUN_TIME
            - timedelta(seconds=300 * randrange(400), microseconds=randrange(2)),
            at(day.isoformat()) - timedelta(microseconds=randrange(2)),
        )
        lag = timedelta(
            hours=self._random.choice((-1, 0, 5, 24)), microseconds=randrange(2)
        )
        amounts = (
            "0",
            "-5",
            "0.01",
            "10",
            "50",
            "500",
            "500.01",
            "1000",
            "5000",
            "99999999.99",
        )
        amount = self._pick(
            "500", self._random.choice(amounts), f"{randrange(1, 90000) / 100:.2f}"
        )
        return {
            "order_id": self._pick(3, randrange(-70, 700)),
            "customer_id": self._pick(1, randrange(150)),
            "order_date": self._pick(
                date(2025, 5, 31), day, day, boundary_day, date(1969, 12, 31)
            ),
            "amount": amount and Decimal(amount),
            "status": self._pick(
                "completed",
                "pending",
                "processing",
                "cancelled",
                self._random.choice(EDGE_CASE_STATUSES),
            ),
            "created_at": created_at,
            "updated_at": self._pick(RUN_TIME, (created_at or RUN_TIME) + lag),
        }

    def _change(self, change_id: int) -> dict:
        choice = self._random.choice
        randrange = self._random.randrange
        updated_at = RUN_TIME + timedelta(
            hours=12 * choice((0, randrange(-4, 6), randrange(-4, 95)))
        )
        delay = timedelta(hours=choice((-1, 0, 1, 24, 200)), microseconds=randrange(2))
        return self._order() | {
            "change_id": change_id,
            "op": choice(("insert", "update", "update", "delete", "DELETE")),
            "order_id": choice((3, randrange(600, 800), randrange(-70, 800))),
            "updated_at": updated_at,
            "arrived_at": updated_at + delay,
        }
