"""Sequential reference implementations for validating order-dependent window computations."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from fractions import Fraction
from itertools import groupby

from tests.builders import Fill


def build_ledger(fills: Iterable[Fill]) -> list[Fill]:
    """Aggregate valid fills by account, time, contract, side and price, sorted by that key."""
    groups = defaultdict(list)
    for row in fills:
        if row.filled_at and row.contract and row.side and row.price is not None:
            groups[
                row.account_id, row.filled_at, row.contract, row.side, row.price
            ].append(row)
    sum_fields = ("volume", "pnl", "fees")
    return [
        rows[0]._replace(
            **{
                name: sum(getattr(row, name) or 0 for row in rows)
                for name in sum_fields
            }
        )
        for _, rows in sorted(groups.items())
    ]


def group_by(
    rows: Iterable[Fill], key: Callable[[Fill], object]
) -> dict[object, list[Fill]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def signed(row: Fill) -> int:
    return row.volume * (1 if row.side == "Buy" else -1)


def compute_daily_trips(fills: Iterable[Fill]) -> dict[tuple, list[Fill]]:
    """Return the fills of each closed trip, keyed by account, date and trip number."""
    trips = {}
    for key, rows in group_by(
        build_ledger(fills), lambda r: (r.account_id, r.filled_at.date())
    ).items():
        boundaries = [
            end for end in range(len(rows) + 1) if sum(map(signed, rows[:end])) == 0
        ]
        for trip_no in range(1, len(boundaries)):
            trips[(*key, trip_no)] = rows[boundaries[trip_no - 1] : boundaries[trip_no]]
    return trips


def _group_by_position(fills: Iterable[Fill]) -> dict[object, list[Fill]]:
    return group_by(build_ledger(fills), lambda row: (row.account_id, row.contract))


def compute_fifo_matches(fills: Iterable[Fill]) -> Iterable[tuple]:
    """Match individual lots in FIFO order.

    Yields (account, contract, match number, lots, buy price, sell price).
    """
    for key, rows in _group_by_position(fills).items():
        buy_lots, sell_lots = (
            [row for row in rows if row.side == side for _ in range(row.volume)]
            for side in ("Buy", "Sell")
        )
        for match_no, ((buy, sell), lots) in enumerate(
            groupby(zip(buy_lots, sell_lots, strict=False)), 1
        ):
            yield (*key, match_no, len(list(lots)), buy.price, sell.price)


def compute_average_costs(fills: Iterable[Fill]) -> Iterable[tuple]:
    """Compute the average cost one lot at a time using exact fractions.

    Yields (account, contract, date, position, average cost, realized points).
    """
    for key, rows in _group_by_position(fills).items():
        position, avg_cost = 0, Fraction(0)
        for date, day_rows in group_by(rows, lambda row: row.filled_at.date()).items():
            realized = Fraction(0)
            for row in day_rows:
                sign = 1 if signed(row) > 0 else -1
                price = Fraction(row.price)
                for _ in range(abs(row.volume)):
                    if position * sign < 0:
                        realized += (avg_cost - price) * sign
                    else:
                        avg_cost = (avg_cost * abs(position) + price) / (
                            abs(position) + 1
                        )
                    position += sign
            yield (
                *key,
                date,
                position,
                float(avg_cost) if position else None,
                float(realized),
            )


def compute_exposures(fills: Iterable[Fill]) -> Iterable[tuple]:
    """Compute daily exposure per contract by tracking every account's position.

    Yields (contract, date, long lots, short lots, holder count, peak gross lots, peak time).
    """
    for contract, rows in group_by(
        build_ledger(fills), lambda row: row.contract
    ).items():
        positions = defaultdict(int)
        timestamp_groups = sorted(group_by(rows, lambda row: row.filled_at).items())
        for date, day_groups in groupby(
            timestamp_groups, lambda group: group[0].date()
        ):
            gross_by_time = {}
            for time, simultaneous_fills in day_groups:
                for row in simultaneous_fills:
                    positions[row.account_id] += signed(row)
                gross_by_time[time] = sum(map(abs, positions.values()))
            longs = [lots for lots in positions.values() if lots > 0]
            shorts = [-lots for lots in positions.values() if lots < 0]
            peak_at = max(gross_by_time, key=gross_by_time.get)
            holder_count = len(longs + shorts)
            yield contract, date, sum(longs), sum(shorts), holder_count, gross_by_time[
                peak_at
            ], peak_at
