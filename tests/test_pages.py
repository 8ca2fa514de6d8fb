"""Tests for parsing saved responses. All bodies, including the malformed ones, are synthetic."""

import json

from fillflow.jobs.export import unpack_responses
from fillflow.schemas import TRADE_PAGES_SCHEMA
from tests.builders import (
    make_timestamp,
    body,
    make_broker_record,
    make_page,
    create_dataframe,
)
from tests.compare import assert_rows_equal


def test_malformed_responses_are_quarantined_with_raw_body(spark, tmp_path):
    pages = [
        make_page(1, 1, body([make_broker_record()])),
        make_page(1, 2, "<html>"),
        make_page(1, 3, "<html>", status=500),
    ]
    records = unpack_responses(
        create_dataframe(spark, TRADE_PAGES_SCHEMA, pages * 2), str(tmp_path / "aside")
    )
    assert records.count() == 1
    assert_rows_equal(spark.read.parquet(str(tmp_path / "aside")), [pages[1]])
