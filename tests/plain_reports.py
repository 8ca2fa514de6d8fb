"""The reports as plain loops over all rows, written from their rules and not from their plans."""

import csv
import datetime
import json
import re
from collections import Counter
from decimal import Decimal
from itertools import accumulate, groupby, pairwise
from statistics import mean, median, stdev
from types import SimpleNamespace
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from fillflow.schemas import INPUT_TABLE_SCHEMAS
from tests.builders import Fill
from tests.sequential import compute_daily_trips, group_by, build_ledger, signed

REQUIRED_HEADERS = ("Timestamp", "Contract", "Side", "Volume", "Price")
TIMESTAMP_PATTERN = (
    r"(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?"
)
REPORTS = {}


def report(function):
    REPORTS[function.__name__] = function
    return function


def load(folder):
    """All tables as lists, and the usable fills, closed trips and listed contracts."""
    rows = {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in INPUT_TABLE_SCHEMAS
    }
    tables = SimpleNamespace(
        **{n: [SimpleNamespace(**row) for row in rows[n]] for n in rows}
    )
    tables.fills = [Fill(**row) for row in rows["fills"]]
    tables.refetched_fills = [
        Fill(**row, loaded_at=None) for row in rows["refetched_fills"]
    ]
    tables.used = sorted(one for row in tables.fills for one in build_ledger([row]))
    tables.trips = compute_daily_trips(tables.fills)
    tables.specs = {spec.contract: spec for spec in tables.contract_specs}
    return tables


def date_of(row):
    return row.filled_at.date()


def month_of(row):
    return date_of(row).replace(day=1)


def account_day(row):
    return row.account_id, date_of(row)


def lots(rows):
    return sum(row.volume for row in rows)


def net(rows):
    return sum(row.pnl - row.fees for row in rows)


def compute_totals(rows):
    return lots(rows), sum(row.pnl for row in rows), sum(row.fees for row in rows)


def compute_vwap(rows):
    return float(sum(row.price * row.volume for row in rows) / lots(rows))


def last_price(rows):
    return max((row.filled_at, row.price) for row in rows)[1]


def outcome(trip):
    return "win" if net(trip) > 0 else "loss" if net(trip) < 0 else "even"


def group_trips_by_account(tables):
    return group_by(tables.trips.values(), lambda trip: trip[0].account_id).items()


def compute_daily_net_pnl(rows):
    return {date: net(day) for date, day in group_by(rows, date_of).items()}


@report
def reversal_split_trips(tables):
    moves = [
        r
        for r in build_ledger(tables.fills)
        if r.side in ("Buy", "Sell") and r.volume > 0
    ]
    for key, rows in group_by(
        moves, lambda row: (row.account_id, row.contract)
    ).items():
        trip, number = [], 0
        for row in rows:
            for lot in range(row.volume):
                share = Decimal(row.fees) / row.volume
                trip.append(
                    row._replace(volume=1, pnl=0 if lot else row.pnl, fees=share)
                )
                if sum(map(signed, trip)) == 0:
                    opening, closing = group_by(trip, lambda piece: piece.side).values()
                    kind = "Long" if trip[0].side == "Buy" else "Short"
                    number = number + 1
                    times, (_, pnl, fees) = (
                        trip[0].filled_at,
                        row.filled_at,
                    ), compute_totals(trip)
                    prices = compute_vwap(opening), compute_vwap(closing)
                    yield *key, number, kind, *times, len(opening), *prices, pnl, float(
                        fees
                    )
                    trip = []


@report
def open_trips(tables):
    in_closed_trips = {row for trip in tables.trips.values() for row in trip}
    leftovers = [
        row for row in build_ledger(tables.fills) if row not in in_closed_trips
    ]
    for key, rows in group_by(leftovers, account_day).items():
        first = rows[0]
        last = rows[-1]
        position = sum(map(signed, rows))
        kind = "Short" if first.side == "Sell" else "Long"
        ends = kind, last.contract, first.filled_at, last.filled_at
        yield *key, position, *ends, len(rows), lots(rows), net(rows)


@report
def overnight_positions(tables):
    for contract, rows in group_by(tables.used, lambda row: row.contract).items():
        for date, that_day in group_by(rows, date_of).items():
            so_far = group_by(
                (r for r in rows if date_of(r) <= date), lambda row: row.account_id
            )
            for account, own in so_far.items():
                held = sum(map(signed, own))
                mark = last_price(that_day)
                spec = tables.specs.get(contract)
                value = spec and float(held * mark * spec.point_value)
                if held:
                    yield account, contract, date, held, max(
                        map(date_of, own)
                    ), mark, value


@report
def mark_to_market_statement(tables):
    listed = [row for row in tables.used if row.contract in tables.specs]

    def worth(rows, price_of):
        return sum(
            signed(r) * price_of(r) * tables.specs[r.contract].point_value for r in rows
        )

    def value(account, market):
        marks = {
            c: last_price(rows)
            for c, rows in group_by(market, lambda r: r.contract).items()
        }
        return worth(
            [r for r in market if r.account_id == account], lambda r: marks[r.contract]
        )

    for month, market in group_by(listed, month_of).items():
        before = [row for row in listed if month_of(row) < month]
        positions = group_by(before, lambda row: (row.account_id, row.contract))
        for account in {row.account_id for row in listed}:
            own = [row for row in market if row.account_id == account]
            if own or any(
                sum(map(signed, positions[account, row.contract])) for row in market
            ):
                opening = value(account, before)
                closing = value(account, before + market)
                cash, (_, pnl, fees) = -worth(
                    own, lambda row: row.price
                ), compute_totals(own)
                gain = float(closing - opening + cash - fees)
                yield account, month, *map(
                    float, (opening, closing, cash)
                ), fees, pnl, gain


@report
def contract_price_bars(tables):
    def bar(row):
        time = row.filled_at
        return row.contract, time.replace(
            minute=time.minute // 5 * 5, second=0, microsecond=0
        )

    for key, rows in group_by(
        (r for r in tables.used if r.volume > 0 < r.price), bar
    ).items():
        prices = [
            price for _, price in sorted((row.filled_at, row.price) for row in rows)
        ]
        volumes = lots(rows), lots(row for row in rows if row.side == "Buy")
        candle = prices[0], max(prices), min(prices), prices[-1]
        yield *key, *candle, *volumes, len(rows), compute_vwap(rows)


@report
def execution_vs_vwap(tables):
    def hour(row):
        return row.contract, date_of(row), row.filled_at.hour

    kept = [
        r for r in tables.used if r.side in ("Buy", "Sell") and r.volume > 0 < r.price
    ]
    hours = group_by(kept, hour)
    for key, rows in group_by(
        kept, lambda row: (row.account_id, row.contract, row.side)
    ).items():
        own, market = [], []
        for row in rows:
            if others := [
                other for other in hours[hour(row)] if other.account_id != key[0]
            ]:
                own.append(row)
                market.append(row._replace(price=compute_vwap(others)))
        prices = (compute_vwap(part) if own else None for part in (own, market))
        yield *key, lots(rows), lots(own), *prices


@report
def price_outliers(tables):
    for rows in group_by(
        build_ledger(tables.fills), lambda row: (row.contract, date_of(row))
    ).values():
        middle = sorted(row.price for row in rows)[(len(rows) - 1) // 2]
        for row in rows:
            if len(rows) >= 5 and abs(row.price - middle) * 10 > abs(middle):
                yield *account_day(row), *row[1:4], row.price, row.volume, middle, len(
                    rows
                )


@report
def equity_curve(tables):
    starts = {account.account_id: account.start_balance for account in tables.accounts}
    for account, rows in group_by(tables.used, lambda row: row.account_id).items():
        total = peak = 0
        for date, day in group_by(rows, date_of).items():
            total += net(day)
            peak = max(peak, total)
            balance = None if starts.get(account) is None else starts[account] + total
            yield account, date, len(day), *compute_totals(day), net(
                day
            ), total, balance, peak - total


@report
def rolling_performance(tables):
    for account, rows in group_by(tables.used, lambda row: row.account_id).items():
        for date in (by_date := compute_daily_net_pnl(rows)):
            nets = [
                amount
                for other, amount in by_date.items()
                if 0 <= (date - other).days <= 29
            ]
            spread = float(stdev(nets)) if len(nets) > 1 else None
            share = float(max(nets) / sum(nets)) if sum(nets) > 0 else None
            wins = sum(amount > 0 for amount in nets)
            yield account, date, len(nets), wins, sum(nets), float(
                mean(nets)
            ), spread, share


@report
def monthly_leaderboard(tables):
    places = {}
    for month, rows in sorted(group_by(tables.used, month_of).items()):
        accounts = group_by(rows, lambda row: row.account_id)
        nets, previous = list(map(net, accounts.values())), month - datetime.timedelta(
            days=1
        )
        for account, own in accounts.items():
            place = places[month, account] = 1 + sum(other > net(own) for other in nets)
            beaten, days = sum(other < net(own) for other in nets) / len(
                nets
            ), compute_daily_net_pnl(own)
            counts = len(days), sum(amount > 0 for amount in days.values())
            before = places.get((previous.replace(day=1), account))
            yield month, account, net(own), *counts, place, beaten, before


@report
def pnl_rollup(tables):
    def levels(row):
        spec = tables.specs.get(row.contract)
        names = (
            getattr(spec, name, None) or "unknown"
            for name in ("asset_class", "product")
        )
        return f"{row.filled_at:%Y-%m}", *names

    for depth, grain in enumerate(["total", "month", "asset_class", "product"]):
        for key, rows in group_by(
            tables.used, lambda row, depth=depth: levels(row)[:depth]
        ).items():
            counts = len(rows), len({row.account_id for row in rows})
            yield grain, *key, *["all"] * (3 - depth), *counts, *compute_totals(
                rows
            ), net(rows)


@report
def trip_scorecard(tables):
    for account, trips in group_trips_by_account(tables):
        nets = list(map(net, trips))
        won = [n for n in nets if n > 0]
        lost = [n for n in nets if n < 0]
        factor = float(sum(won) / -sum(lost)) if lost else None
        held = median(
            (trip[-1].filled_at - trip[0].filled_at).total_seconds() for trip in trips
        )
        amounts = sum(nets), float(mean(nets)), max(nets), min(nets)
        yield account, len(nets), len(won), len(lost), len(won) / len(
            nets
        ), *amounts, factor, held


@report
def trip_streaks(tables):
    for account, trips in group_trips_by_account(tables):
        runs = [list(run) for kind, run in groupby(trips, outcome) if kind != "even"]
        for number, run in enumerate((run for run in runs if len(run) >= 3), 1):
            times = run[0][0].filled_at, run[-1][-1].filled_at
            yield account, number, outcome(run[0]), len(run), sum(map(net, run)), *times


@report
def drawdown_episodes(tables):
    for account, trips in group_trips_by_account(tables):
        shortfalls = accumulate(
            map(net, trips), lambda gap, gain: max(0, gap - gain), initial=0
        )
        closings = [None, *(trip[-1].filled_at for trip in trips)]
        run, number = [], 0
        for shortfall, closed_at in [*zip(shortfalls, closings), (0, None)]:
            if shortfall:
                run.append((shortfall, closed_at))
            elif run:
                depth, trough_at = max(run, key=lambda step: step[0])
                number += 1
                yield account, number, len(run), depth, run[0][1], trough_at, closed_at
                run = []


@report
def pnl_by_entry_hour(tables):
    def entry(trip):
        return (
            trip[0].account_id,
            trip[0].filled_at.isoweekday(),
            trip[0].filled_at.hour,
        )

    for key, trips in group_by(tables.trips.values(), entry).items():
        by_direction = group_by(trips, lambda trip: trip[0].side == "Sell")
        sides = [list(map(net, by_direction[is_short])) for is_short in (False, True)]
        wins = (sum(amount > 0 for amount in nets) for nets in sides)
        yield *key, *map(len, sides), *wins, *map(sum, sides)


@report
def best_worst_trips(tables):
    for month, keys in group_by(
        tables.trips, lambda key: (key[0], key[1].replace(day=1))
    ).items():
        for name, sign in [("best", -1), ("worst", 1)]:
            ranked = sorted((sign * net(tables.trips[key]), key) for key in keys)
            for place, (amount, key) in enumerate(ranked[:3], 1):
                if amount < 0:
                    trip = tables.trips[key]
                    yield *month, name, place, *key[1:], trip[-1].contract, net(trip)


@report
def reentry_after_loss(tables):
    for account, trips in group_trips_by_account(tables):
        pairs = [(a, b) for a, b in pairwise(trips) if date_of(a[0]) == date_of(b[0])]
        for previous, some in group_by(pairs, lambda pair: outcome(pair[0])).items():
            nets, larger = [net(b) for _, b in some], sum(
                lots(b) > lots(a) for a, b in some
            )
            pause = mean(
                (b[0].filled_at - a[-1].filled_at).total_seconds() for a, b in some
            )
            yield account, previous, len(some), sum(n > 0 for n in nets), sum(
                nets
            ), larger, pause


@report
def late_fill_report(tables):
    timed = [row for row in tables.fills if row.filled_at]
    accounts = group_by(timed, lambda row: row.account_id)

    def is_overtaken(row):
        others = accounts[row.account_id]
        return any(
            o.loaded_at < row.loaded_at and o.filled_at > row.filled_at for o in others
        )

    for date, rows in group_by(timed, date_of).items():
        delays = sorted((row.loaded_at - row.filled_at).total_seconds() for row in rows)
        late = [row.account_id for row in rows if row.loaded_at.date() > date]
        chosen = (
            delays[-(-percent * len(rows) // 100) - 1] for percent in (50, 99, 100)
        )
        yield date, len(rows), len(late), len(set(late)), sum(
            map(is_overtaken, rows)
        ), *chosen


@report
def misleading_trips(tables):
    for (account, date, number), trip in tables.trips.items():
        positions = list(accumulate(map(signed, trip)))
        own = (row for row in tables.used if row.account_id == account)
        carried = sum(signed(row) for row in own if date_of(row) < date)
        mixes = len({row.contract for row in trip}) > 1
        flags = mixes, min(positions) < 0 < max(positions), carried != 0
        if any(flags):
            yield account, date, number, *flags, net(trip)


@report
def fill_rule_violations(tables):
    known = {account.account_id for account in tables.accounts}
    broken = []
    for row in tables.fills:
        spec = tables.specs.get(row.contract)
        rules = {
            "unknown_account": row.account_id not in known,
            "unknown_contract": row.contract and not spec,
            "unknown_side": row.side and row.side not in ("Buy", "Sell"),
            "bad_volume": row.volume is not None and row.volume <= 0,
            "bad_price": row.price is not None and row.price <= 0,
            "off_tick": spec
            and spec.tick_size > 0
            and row.price
            and row.price % spec.tick_size,
            "expired": spec and row.filled_at and date_of(row) > spec.expires_on,
        }
        broken += [
            (row.account_id, rule, row.filled_at) for rule in rules if rules[rule]
        ]
    for key, cases in group_by(broken, lambda case: case[:2]).items():
        times = [case[2] for case in cases if case[2]]
        yield *key, len(cases), min(times, default=None), max(times, default=None)


@report
def ledger_restatements(tables):
    old, new = (
        {
            (*account_day(row), *row[1:4], row.price): compute_totals([row])
            for row in build_ledger(rows)
        }
        for rows in (tables.fills, tables.refetched_fills)
    )
    shared_days = {key[:2] for key in old} & {key[:2] for key in new}
    for key in old.keys() | new.keys():
        if key[:2] in shared_days and old.get(key) != new.get(key):
            kind = "added" if key not in old else "changed" if key in new else "removed"
            pairs = zip(old.get(key, [None] * 3), new.get(key, [None] * 3))
            yield *key, kind, *(amount for pair in pairs for amount in pair)


@report
def daily_manifest(tables):
    days = group_by(tables.used, account_day)
    for (account, date), rows in days.items():
        is_latest = not any(owner == account and other > date for owner, other in days)
        yield account, date, f"trades_merged_{date}.csv", len(build_ledger(rows)), len(
            rows
        ), is_latest


@report
def approx_dominant_accounts(tables):
    traded = (row for row in tables.used if row.volume > 0)
    for contract, rows in group_by(traded, lambda row: row.contract).items():
        for account, own in group_by(rows, lambda row: row.account_id).items():
            if lots(own) * 50 >= lots(rows):
                yield contract, account, lots(own), lots(rows)


def get_latest_page_attempts(tables):
    """The entries and the page total of each page; a failed or unreadable one has neither."""
    pages = {}
    for page in sorted(
        tables.trade_pages, key=lambda p: (p.fetch_id, p.page_no, p.attempt)
    ):
        try:
            body = json.loads(
                page.body if page.http_status < 400 else "", parse_float=Decimal
            )
            account = body["account"]
            content = account["trades"] or [], account["tradesPagination"]["totalPages"]
        except (ValueError, TypeError, KeyError):
            content = [], None
        pages[page.fetch_id, page.page_no] = content
    return pages


@report
def page_overlap_fills(tables):
    pages = get_latest_page_attempts(tables)
    seen = [(*key, entry) for key, (entries, _) in pages.items() for entry in entries]
    for key, copies in group_by(
        seen, lambda copy: (copy[0], copy[2].get("id"))
    ).items():
        extra = {
            n: sum(copy[2].get(n) or 0 for copy in copies[1:])
            for n in ("lots", "pl", "fees")
        }
        first, last = copies[0][1], copies[-1][1]
        if key[1] is not None and first != last:
            yield *key, len(copies), first, last, extra["lots"], extra["pl"] - extra[
                "fees"
            ]


@report
def page_progress(tables):
    pages = get_latest_page_attempts(tables)
    for fetch_id in {fetch_id for fetch_id, _ in pages}:
        page_no, total, total_pages = 1, 0, 1
        while (
            page_no <= (total_pages or 0) and pages.get((fetch_id, page_no), [None])[0]
        ):
            entries, total_pages = pages[fetch_id, page_no]
            total += len(entries)
            yield fetch_id, page_no, len(entries), total, total_pages
            page_no += 1


@report
def export_file_audit(tables):
    originals = {}
    for file in sorted(
        tables.export_files, key=lambda file: (file.modified_at, file.file_id)
    ):
        is_csv = file.file_name.endswith(".csv")
        if not (is_csv and file.file_text):
            yield file.file_id, file.account_id, (
                "empty" if is_csv else "ignored"
            ), None, None, None
            continue
        header, *lines = re.split(r"\r?\n", file.file_text.removeprefix("\ufeff"))
        names = next(csv.reader([header.replace("\r", "?")]), [])
        missing = [name for name in REQUIRED_HEADERS if name not in names]
        count = sum(map(bool, lines))
        status = "missing_columns" if missing else "ok" if count else "header_only"
        copy_of = originals.get((file.account_id, file.file_text))
        originals.setdefault((file.account_id, file.file_text), file.file_id)
        yield file.file_id, file.account_id, status, ",".join(
            missing
        ) or None, count, copy_of


def parse_broker_time(text):
    """The verdict on a broker time, its New York time, and whether that is not one hour later."""
    parts = re.fullmatch(TIMESTAMP_PATTERN, text or "")
    try:
        time = datetime.datetime.fromisoformat(parts[1])
    except (TypeError, ValueError):
        return "malformed" if text else "missing", None, False
    first, second = (
        time.replace(tzinfo=ZoneInfo("America/Chicago"), fold=n) for n in (0, 1)
    )
    change = (first.utcoffset() - second.utcoffset()).total_seconds()
    if parts[2] or change:
        return (
            "zoned" if parts[2] else "gap" if change < 0 else "ambiguous",
            None,
            False,
        )
    converted = first.astimezone(ZoneInfo("America/New_York")).replace(tzinfo=None)
    return "ok", converted, converted - time != datetime.timedelta(hours=1)


@report
def timestamp_audit(tables):
    verdicts = group_by(
        tables.raw_fills, lambda r: (r.account_id, parse_broker_time(r.time_stamp)[0])
    )
    for key, records in verdicts.items():
        arrivals = [record.received_at for record in records]
        shifts = Counter(parse_broker_time(record.time_stamp)[2] for record in records)
        yield *key, len(records), min(arrivals), max(arrivals), shifts[True]


@report
def append_batches(tables):
    for name in ("fills", "refetched_fills"):
        yield from ((name, *row) for row in getattr(tables, name))
    for r in tables.raw_fills:
        values = (
            r.contract_name,
            r.trade_action,
            r.lots,
            r.price,
            r.pl,
            r.fees,
            r.received_at,
        )
        yield "raw_fills", r.account_id, parse_broker_time(r.time_stamp)[1], *values
