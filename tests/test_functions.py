import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from fillflow.functions import clock
from fillflow.functions.money import round_money, multiply_by_lots
from fillflow.schemas import MONEY_TYPE
from tests.builders import make_timestamp, day, money, create_dataframe


def assert_column_function_results(spark, function, cases: dict, data_type="string"):
    df = create_dataframe(spark, {"value": data_type}, [(value,) for value in cases])
    assert dict(df.select("value", function(col("value"))).collect()) == cases


def test_parses_broker_times_around_dst_transitions(spark):
    cases = {
        "2024-03-10 00:30:00": make_timestamp("2024-03-10 01:30"),
        "2024-03-10 01:30:00": make_timestamp("2024-03-10 03:30"),
        "2024-03-10 02:30:00": None,
        "2024-03-10 03:30:00": make_timestamp("2024-03-10 04:30"),
        "2024-11-03 00:30:00": make_timestamp("2024-11-03 01:30"),
        "2024-11-03 01:30:00": None,
        "2024-11-03 02:30:00": make_timestamp("2024-11-03 03:30"),
        "2024-03-31T01:30:00.000001": make_timestamp("2024-03-31 02:30:00.000001"),
    }
    assert_column_function_results(spark, clock.read_broker_time, cases)


def test_timestamp_validation_statuses(spark):
    cases = {
        "2024-01-02 08:30:00.5": "ok",
        None: "missing",
        "": "missing",
        "2024-01-02T08:30:00Z": "zoned",
        "2024-01-02 08:30:00.123+05:30": "zoned",
        "2024-02-30 08:30:00Z": "malformed",
        "2024-01-02 08:30:60": "malformed",
        "2024-01-02 08:30:00\n": "malformed",
        "2024-1-2 08:30:00": "malformed",
        "2024-03-10 02:00:00": "gap",
        "2024-03-10 02:59:59.999999": "gap",
        "2024-11-03 01:00:00": "ambiguous",
        "2024-11-03 01:59:59.999999": "ambiguous",
    }
    assert_column_function_results(spark, clock.time_verdict, cases)


def test_strict_parsing_error_includes_timestamp_and_reason(spark):
    with pytest.raises(PySparkException, match=r"\(gap\): 2024-03-10 02:30:00"):
        cases = {"2024-03-10 02:30:00": None}
        assert_column_function_results(
            spark, lambda text: clock.read_broker_time(text, strict=True), cases
        )


def test_parses_custom_timestamp_format(spark):
    cases = {
        "01/02/2024 08:30": make_timestamp("09:30"),
        "02/30/2024 08:30": None,
        "soon": None,
    }
    assert_column_function_results(
        spark,
        lambda text: clock.read_broker_time(text, False, "MM/dd/yyyy HH:mm"),
        cases,
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_gap_timestamp = make_timestamp("2024-03-31 02:34:59.999999")
    for function, expected in [
        (clock.format_time, "03/31/2024 02:34:59"),
        (
            lambda time: clock.floor_to_seconds(time, 300),
            make_timestamp("2024-03-31 02:30"),
        ),
        (
            lambda time: clock.seconds_between(time - clock.minutes_interval(90), time),
            5400,
        ),
    ]:
        assert_column_function_results(
            spark, function, {dst_gap_timestamp: expected}, "timestamp_ntz"
        )


def test_weeks_start_on_monday(spark):
    cases = {day("2025-01-01"): day("2024-12-30"), day("2024-12-29"): day("2024-12-23")}
    assert_column_function_results(
        spark, lambda date: clock.period_start(date, "week"), cases, "date"
    )
    with pytest.raises(ValueError, match="fortnight"):
        clock.period_start(col("value"), "fortnight")


def test_round_money_rounds_scaled_double_half_to_even(spark):
    cases = {5000.125: "5000.12", 5000.375: "5000.38", 1.015: "1.01", -0.001: "0.0"}
    assert_column_function_results(
        spark, lambda amount: round_money(amount).cast("string"), cases, "double"
    )


def test_multiply_by_lots_preserves_eight_decimal_places(spark):
    cases = {money("9999999999.99999999"): money("29999999999.99999997")}
    assert_column_function_results(
        spark,
        lambda price: multiply_by_lots(price, lit(3).cast("bigint")),
        cases,
        MONEY_TYPE,
    )
