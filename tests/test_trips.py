import pytest

from fillflow.operators import (
    average_cost,
    lots,
    market,
    positions,
    quality,
    ranges,
    trips,
)
from fillflow.operators.ledger import merge_fills
from fillflow.schemas import INPUT_TABLE_SCHEMAS
from tests import sequential
from tests.builders import day, make_fill, create_fills_df, money, create_dataframe
from tests.compare import assert_rows_equal
from tests.odd_tables import make_edge_case_fills

# Two days of fills for one account (Chicago time) and their manually calculated summary.
EXAMPLE_RECORDS = [
    ("2024-01-02 08:30:00", "ES", "Sell", 1, 5000.00, 0, 1.40),
    ("2024-01-02 08:30:00", "ES", "Sell", 1, 5000.00, 0, 1.40),
    ("2024-01-02 08:31:00", "ES", "Sell", 1, 5000.25, 0, 1.40),
    ("2024-01-02 08:35:00", "ES", "Buy", 3, 4998.00, 312.50, 4.20),
    ("2024-01-02 09:00:00", "NQ", "Buy", 2, 17000.00, None, 2.80),
    ("2024-01-02 09:10:00", "NQ", "Sell", 2, 17010.00, 400.00, 2.80),
    ("2024-01-02 10:00:00", "ES", "Buy", 1, 5001.00, 0, 1.40),
    ("2024-01-02 23:30:00", "ES", "Sell", 1, 5003.00, 100.00, 1.40),
    ("2024-01-03 08:00:00", "NQ", "Buy", 1, 17020.00, 0, 1.40),
    ("2024-01-03 08:05:00", "NQ", "Sell", 2, 17025.00, 100.00, 2.80),
    ("2024-01-03 08:10:00", "NQ", "Buy", 3, 17021.00, 80.00, 4.20),
    ("2024-01-03 08:15:00", "NQ", "Sell", 1, 17022.00, 20.00, 1.40),
]
EXAMPLE_SUMMARY = [
    (
        "ES",
        "Short",
        "01/02/2024 09:30:00",
        "01/02/2024 09:35:00",
        6,
        5000.12,
        4998.0,
        304.1,
    ),
    (
        "NQ",
        "Long",
        "01/02/2024 10:00:00",
        "01/02/2024 10:10:00",
        4,
        17010.0,
        17000.0,
        394.4,
    ),
    (
        "NQ",
        "Short",
        "01/03/2024 00:30:00",
        "01/03/2024 09:00:00",
        2,
        5003.0,
        17020.0,
        97.2,
    ),
    (
        "NQ",
        "Short",
        "01/03/2024 09:05:00",
        "01/03/2024 09:15:00",
        6,
        17023.5,
        17021.0,
        191.6,
    ),
]


@pytest.fixture(scope="module")
def fills(spark):
    return create_fills_df(spark, make_edge_case_fills())


@pytest.fixture(scope="module")
def unit_specs(spark):
    """Return contract specs with a point value of 1 for every contract."""
    contracts = {row.contract for row in make_edge_case_fills()} - {None}
    rows = [
        (name, name, None, money(1), money(1), day("2030-01-01")) for name in contracts
    ]
    return create_dataframe(spark, INPUT_TABLE_SCHEMAS["contract_specs"], rows)


def test_round_trip_summary_handles_edge_cases(spark):
    rows = [
        make_fill("10:00", "Buy", 2, account=1),
        make_fill("10:00", "Buy", 0, account=2),
        *(
            make_fill("10:00", "buy", 1, account=3),
            make_fill("10:01", "Buy", 1, account=3),
        ),
        *(
            make_fill("10:00", "Sell", 1, 101, account=4),
            make_fill("10:00", "Buy", 1, account=4),
        ),
        *(
            make_fill("10:00", "Sell", 2, account=5),
            make_fill("10:01", "Buy", 3, account=5),
        ),
    ]
    summary_df = trips.summarize_round_trips(create_fills_df(spark, rows))
    assert_rows_equal(
        summary_df.select(
            "account_id", "trip_type", "trip_size", "entry_price", "exit_price"
        ),
        [
            (2, "Long", 0, None, 100.0),
            (3, "Long", 2, None, 100.0),
            (4, "Long", 2, 101.0, 100.0),
        ],
    )


def test_merge_fills_is_idempotent(fills):
    merged_df = merge_fills(fills).drop("fill_count")
    assert_rows_equal(merge_fills(merged_df).drop("fill_count"), merged_df)


def test_closed_trips_match_sequential_reference(fills, both_routes):
    columns = ("entered_at", "exited_at", "last_contract", "row_count", "net")
    expected = [
        (*key, rows[0].filled_at, rows[-1].filled_at, rows[-1].contract, len(rows), net)
        for key, rows in sequential.compute_daily_trips(make_edge_case_fills()).items()
        for net in [sum(row.pnl - row.fees for row in rows)]
    ]
    assert_rows_equal(
        trips.build_closed_trips(fills.repartition(5)).select(
            *trips.TRIP_KEY, *columns
        ),
        expected,
    )


def test_control_totals_reconcile_with_input(fills):
    for row in quality.compute_control_totals(fills).collect():
        assert row.dropped_rows + row.closed_rows + row.open_rows == row.input_rows
        assert row.dropped_net + row.closed_net + row.open_net == row.input_net


def test_error_lists_missing_required_columns(fills):
    with pytest.raises(ValueError, match="side, price"):
        quality.find_incomplete_fills(fills.drop("price", "side", "fees"))


def test_fifo_lots_match_sequential_reference(fills, unit_specs):
    matches_df = lots.match_lots_fifo(fills, unit_specs)
    columns = ("account_id", "contract", "match_no", "lots", "buy_price", "sell_price")
    assert_rows_equal(
        matches_df.select(*columns),
        sequential.compute_fifo_matches(make_edge_case_fills()),
    )


@pytest.mark.parametrize("block_steps", [2, average_cost.BLOCK_STEPS])
def test_average_cost_matches_sequential_reference(
    fills, unit_specs, both_routes, monkeypatch, block_steps
):
    monkeypatch.setattr(average_cost, "BLOCK_STEPS", block_steps)
    expected = [
        (
            *row,
            (
                realized_pnl
                if abs(realized_pnl) >= average_cost.NEGLIGIBLE_PROFIT
                else 0.0
            ),
        )
        for *row, realized_pnl in sequential.compute_average_costs(
            make_edge_case_fills()
        )
    ]
    assert_rows_equal(
        average_cost.average_cost_pnl(fills, unit_specs).drop("reported_pnl"), expected
    )


def test_average_cost_uses_point_value_of_listed_contracts(spark):
    specs = [("ES", "ES", None, money(1), money(50), day("2030-01-01"))]
    rows = [
        make_fill("10:00", "Buy", 1, 100),
        make_fill("10:01", "Buy", 3, 104),
        make_fill("10:02", "Sell", 5, 105, 7),
    ]
    rows += [row._replace(contract="unlisted") for row in rows]
    result_df = average_cost.average_cost_pnl(
        create_fills_df(spark, rows),
        create_dataframe(spark, INPUT_TABLE_SCHEMAS["contract_specs"], specs),
    )
    expected = [("ES", -1, 105.0, 400.0, 7), ("unlisted", -1, 105.0, None, 7)]
    assert_rows_equal(result_df.drop("account_id", "trade_date"), expected)


def test_contract_exposure_matches_sequential_reference(fills):
    assert_rows_equal(
        positions.contract_exposure(fills),
        sequential.compute_exposures(make_edge_case_fills()),
    )


@pytest.mark.parametrize("block_bits", [2, ranges.BLOCK_BITS])
def test_trip_excursions_match_full_price_scan(fills, monkeypatch, block_bits):
    monkeypatch.setattr(ranges, "BLOCK_BITS", block_bits)
    ledger_by_contract = sequential.group_by(
        sequential.build_ledger(make_edge_case_fills()), lambda row: row.contract
    )
    expected = []
    for key, rows in sequential.compute_daily_trips(make_edge_case_fills()).items():
        if len({row.contract for row in rows}) == 1:
            start, end = rows[0].filled_at, rows[-1].filled_at
            prices = [
                row.price
                for row in ledger_by_contract[rows[0].contract]
                if start <= row.filled_at <= end
            ]
            expected.append((*key, len(prices), max(prices), min(prices)))
    result_df = market.trip_excursions(fills)
    assert_rows_equal(
        result_df.select(*trips.TRIP_KEY, "market_fills", "high_price", "low_price"),
        expected,
    )


def test_open_position_carries_forward_until_offset(spark, both_routes):
    round_trip = [("10:00", "Buy", 1), ("10:01", "Sell", 1)]
    fills_by_date = {
        "2024-01-01": [*round_trip, ("15:00", "Buy", 3)],
        "2024-01-02": [("15:00", "Sell", 1)],
        "2024-01-04": [*round_trip, ("11:00", "Buy", None), ("15:00", "Sell", 2)],
        "2024-01-05": [*round_trip, ("15:00", "Buy", 7, None)],
        "2024-01-08": round_trip,
    }
    rows = [
        make_fill(f"{date} {time}", *values, account=account)
        for account in (1, 2, None)
        for date, daily_fills in fills_by_date.items()
        for time, *values in daily_fills
    ]
    expected = [
        (account, day("2024-01-04"), trip_no, False, False, True, money(0))
        for account in (1, 2)
        for trip_no in (1, 2)
    ]
    assert_rows_equal(
        quality.find_misleading_trips(create_fills_df(spark, rows)), expected
    )
