"""Helpers for building small test tables. All test data is synthetic."""

import datetime
import json
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fillflow.schemas import (
    FILLS_SCHEMA,
    MONEY_TYPE,
    MONEY_SUM_TYPE,
    ColumnTypes,
    to_ddl,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(18, 8),
    MONEY_SUM_TYPE: pa.decimal128(28, 8),
}


class Fill(NamedTuple):
    account_id: int
    filled_at: datetime.datetime | None
    contract: str | None
    side: str | None
    volume: int | None
    price: Decimal | None
    pnl: Decimal | None
    fees: Decimal | None
    loaded_at: datetime.datetime


def make_timestamp(time: str | datetime.datetime | None) -> datetime.datetime | None:
    """Parse a timestamp string, defaulting the date to 2024-01-02. Non-strings pass through."""
    if not isinstance(time, str):
        return time
    return datetime.datetime.fromisoformat(
        time if "-" in time else f"2024-01-02 {time}"
    )


def day(iso_date: str) -> datetime.date:
    return datetime.date.fromisoformat(iso_date)


def money(amount: object) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def make_fill(
    time, side, volume, price=100, pnl=0, fees=0, contract="ES", account=1, loaded=None
) -> Fill:
    loaded_at = make_timestamp(loaded or time or "23:00")
    amounts = map(money, (price, pnl, fees))
    return Fill(
        account, make_timestamp(time), contract, side, volume, *amounts, loaded_at
    )


def make_raw_fill(
    fill_id, time="2024-01-02 08:30:00", lots=1, contract="ES", received="12:00"
) -> tuple:
    """Build a ``raw_fills`` row."""
    return (
        1,
        fill_id,
        time,
        contract,
        "Buy",
        lots,
        money(100),
        None,
        money(1),
        None,
        make_timestamp(received),
    )


def make_broker_record(time="2024-01-02 08:30:00", action="Buy", **overrides) -> dict:
    """Build a trade record in the broker's format."""
    defaults = {"contractName": "ES", "lots": 1, "price": 100, "pl": 0, "fees": 1}
    return {"timeStamp": time, "action": action, **defaults, **overrides}


def body(trades: list | None, total_pages: int | None = 1) -> str:
    return json.dumps(
        {"account": {"trades": trades, "tradesPagination": {"totalPages": total_pages}}}
    )


def make_page(
    fetch_id: int,
    page_no: int,
    response_body: str | None,
    attempt: int = 1,
    status: int = 200,
) -> tuple:
    """Build a ``trade_pages`` row."""
    return (fetch_id, page_no, attempt, status, response_body, make_timestamp("12:00"))


def make_arrow_table(columns: ColumnTypes, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_dataframe(
    spark: SparkSession, columns: ColumnTypes, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def create_fills_df(spark: SparkSession, rows: Iterable[Fill]) -> DataFrame:
    return create_dataframe(spark, FILLS_SCHEMA, rows)


def list_data_files(folder: Path) -> list[Path]:
    """Recursively list the part files under ``folder``, sorted by path."""
    return sorted(folder.rglob("part-*"))


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **kwargs):
    raise Stopped
