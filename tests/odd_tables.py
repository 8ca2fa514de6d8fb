"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted JSON and CSV text.
Values are sampled from short lists so that ties, duplicates and shared keys are common.
"""

import datetime
import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from fillflow.schemas import INPUT_TABLE_SCHEMAS
from tests.builders import (
    Fill,
    make_arrow_table,
    make_timestamp,
    body,
    day,
    make_fill,
    money,
)

# DST transitions in New York and Berlin, the models' cutoff, and a week that spans the new year.
DATES = [
    "2024-03-10",
    "2024-03-31",
    "2024-09-30",
    "2024-10-01",
    "2024-12-31",
    "2025-01-01",
]
TIMES = [
    *(
        "00:00:00",
        "01:59:59.999999",
        "02:15:00",
        "02:45:00",
        "03:15:00.000001",
        "09:30:00",
    ),
    *(
        "09:30:00.000001",
        "09:30:00.5",
        "09:34:59.999",
        "09:35:00",
        "10:05:00",
        "23:59:59.999999",
    ),
]
CONTRACTS = [
    *["ESH25"] * 14,
    *["NQH24"] * 6,
    " esh25",
    'ES, "x"',
    "ＥS",
    "𝐄S",
    "E\nS",
    "",
    None,
]
SIDES = [*["Buy", "Sell"] * 12, "buy", "Buy ", "S", "", None]
VOLUMES = [*[1] * 12, 2, 2, 2, 3, 0, -1, None]
PRICES = [
    *["100.25"] * 6,
    *["100.5"] * 4,
    "101.015",
    "110.275",
    "0.00000001",
    "9999.9",
    0,
    -5,
    None,
]
PROFITS = [0, 0, None, "1.4", "1.4", "25.005", "-25.005", "-80", "60.125", "-0.001"]
FEES = ["1.4", "1.4", "1.4", 0, "2.8", "-1.4", None]
DELAYS = [0, 0, 1, 1, 600, 600.000001, -5, 86_400, 200 * 86_400]

BROKER_TIMES = [
    *["2024-01-02 08:30:00", "2024-01-02T08:30:00", "2024-01-02 08:31:00.5"] * 4,
    *("2024-01-02 22:59:59.999999", "2024-01-01 23:00:00", "2024-02-29 12:00:00"),
    *(
        "2023-03-12 00:59:59",
        "2023-03-12 01:00:00",
        "2023-03-12 02:00:00",
        "2023-03-12 03:00:00",
    ),
    *(
        "2023-11-05 00:59:59",
        "2023-11-05 01:00:00",
        "2023-11-05 01:59:59",
        "2023-11-05 02:00:00",
    ),
    *(
        "2023-03-26 02:30:00",
        "2023-03-26 01:30:00",
        "2023-02-29 12:00:00",
        "2024-01-02 24:00:00",
    ),
    *(
        "2024-01-02 08:30:00Z",
        "2024-01-02 08:30:00-06:00",
        "2023-02-29 12:00:00Z",
        "2024-01-02",
    ),
    *(
        " 2024-01-02 08:30:00",
        "2024-01-02 08:30:00\n",
        "2024-01-02 08:30:00.1234567",
        "",
        None,
    ),
]
ACCOUNT_TEXTS = [
    *"123456",
    "01",
    " 2\t",
    "\u00a03\n",
    "\u20034",
    "１",
    "-1",
    "1 2",
    "7a",
    "",
    None,
]


def _generate_random_fills(rng: Random, count: int) -> list[Fill]:
    rows = []
    for _ in range(count):
        filled_at = make_timestamp(f"{rng.choice(DATES)} {rng.choice(TIMES)}")
        values = map(rng.choice, (SIDES, VOLUMES, PRICES, PROFITS, FEES, CONTRACTS))
        loaded_at = filled_at + datetime.timedelta(seconds=rng.choice(DELAYS))
        account = rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 99])
        row = make_fill(
            filled_at if rng.random() < 0.97 else None, *values, account, loaded_at
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 1, 2])
    return rows


def make_edge_case_fills() -> list[Fill]:
    rng = Random(1)
    rows = _generate_random_fills(rng, 900)
    for source_id, mirror_id, fraction in [
        (2, 20, 1),
        (2, 21, 1),
        (3, 30, 0.7),
        (30, 31, 0.45),
    ]:
        sampled_rows = [
            row
            for row in rows
            if row.account_id == source_id and rng.random() < fraction
        ]
        rows += [row._replace(account_id=mirror_id) for row in sampled_rows]
    for minute in range(90):
        filled_at = make_timestamp(
            f"{DATES[minute % 2 + 2]} 12:00"
        ) + datetime.timedelta(minutes=minute)
        pnl = rng.choice([-3, -3, -3, 0, 3, 3, 3])
        rows += [
            make_fill(filled_at, side, 1, pnl=pnl, contract="ESH25", account=8)
            for side in ("Buy", "Sell")
        ]
    return [*rows, make_fill(None, "Buy", 1, account=9)]


def make_boundary_fills() -> list[Fill]:
    """Return fills at and near the boundaries of report thresholds and tie-breaking rules."""

    def make_trips(account: int, date: str, net_pnls: list[int]) -> list[Fill]:
        times = (f"{date} 10:{minute:02}" for minute in range(len(net_pnls)))
        return [
            make_fill(time, "Buy", 0, pnl=net_pnl, account=account)
            for time, net_pnl in zip(times, net_pnls)
        ]

    def make_fills_at_prices(contract: str, prices: list[object]) -> list[Fill]:
        indexed_prices = enumerate(prices)
        return [
            make_fill(f"10:0{n}", "Buy", 1, p, contract=contract, account=40)
            for n, p in indexed_prices
        ]

    lots_by_account = {41: 200, 42: 149, 43: 9651}
    return [
        *make_fills_at_prices(
            "FIVE", [100, 100, 100, 110, "110.00000001", 90, "89.99999999"]
        ),
        *make_fills_at_prices("EVEN", [50, 50, 50, 100, 100, 100]),
        *make_fills_at_prices("JUST", [100, 100, 100, 100, 500]),
        *make_fills_at_prices("FOUR", [100, 100, 100, 500]),
        *(
            make_fill("10:00", "Buy", n, contract="SHARE", account=a)
            for a, n in lots_by_account.items()
        ),
        *make_trips(
            44, "2024-05-01", [5, 5, 5, 5, 0, 5, 5, -2, -2, -2, -2, 8, -3, 1, -1, 3, -1]
        ),
        *make_trips(44, "2024-05-30", [7]),
        *make_trips(44, "2024-05-31", [-7]),
        *make_trips(44, "2024-07-01", [0]),
        *make_trips(45, "2024-05-02", [29]),
    ]


def _generate_raw_fills(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(250):
        fill_key = rng.randint(1, 2), rng.choice([*range(40), None, None, None])
        raw_fields = map(rng.choice, (BROKER_TIMES, CONTRACTS, SIDES, VOLUMES))
        values = (
            *fill_key,
            *raw_fields,
            *(money(rng.choice(c)) for c in (PRICES, PROFITS, FEES)),
        )
        for _ in range(rng.choice([1, 1, 2, 3])):
            rows.append(
                (
                    *values,
                    rng.choice([None, "a note"]),
                    make_timestamp(f"{rng.choice(DATES)} 12:00"),
                )
            )
    return rows


def _generate_page_body(rng: Random, total_pages: int) -> str | None:
    def generate_entry() -> dict:
        choices = {
            "timeStamp": BROKER_TIMES,
            "contractName": CONTRACTS,
            "action": SIDES,
        }
        choices |= {
            "id": range(12),
            "lots": [1, 1, 1, None],
            "Lots": [7],
            "order": [{"price": 0}],
        }
        choices |= {"price": [100.25, 101, 1e-8], "pl": [-2.5, 4, None], "fees": [1.4]}
        return {
            key: rng.choice(values)
            for key, values in choices.items()
            if rng.random() < 0.97
        }

    text = body([generate_entry() for _ in range(rng.randint(1, 9))], total_pages)
    if rng.random() < 0.85:
        return text
    malformed_bodies = [
        None,
        "",
        "<html></html>",
        "null",
        f"[{text}]",
        text[:-1],
        f"{text}}}",
        f"{text} x",
    ]
    empty_bodies = [
        "{}",
        '{"account":null}',
        body([], total_pages),
        body(None, total_pages),
    ]
    indented_body = json.dumps(json.loads(text), indent=1)
    return rng.choice(
        [
            *malformed_bodies,
            *empty_bodies,
            indented_body,
            body([generate_entry()], None),
        ]
    )


def _generate_trade_pages(rng: Random) -> list[tuple]:
    rows = []
    for fetch_id in range(2, 62):
        total_pages = rng.choice([1, 1, 2, 3, 14])
        for page_no in range(1, total_pages + rng.choice([1, 1, 3])):
            for attempt in range(1, rng.choice([0, *[1] * 20, 2, 2, 3]) + 1):
                status = rng.choice([*[200] * 25, 304, 400, 503])
                saved_at = make_timestamp(f"{rng.choice(DATES)} 12:00")
                row = (
                    fetch_id,
                    page_no,
                    attempt,
                    status,
                    _generate_page_body(rng, total_pages),
                    saved_at,
                )
                rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_file_text(rng: Random) -> str | None:
    valid_times = [
        f"{date}{separator}{time}"
        for date in DATES
        for separator in " T"
        for time in TIMES[1:3]
    ]
    choices = {
        "Timestamp": [*valid_times, "", "2024-02-30 10:00:00", "2024-01-02 10:00:00Z"],
        "Contract": [
            *["ES"] * 9,
            '"ES, ""x"""',
            " ＥS ",
            "#",
            "a\\b",
            "E\rS",
            '""',
            "",
        ],
        "Side": [*["Buy", '"Sell"'] * 8, " ", ""],
        "Volume": [*["1", '"2"', "-3", "007"] * 6, "1.0", "+1", "9" * 19, "１", ""],
        "Price": [
            *["100.25", "-0.00000001", "9999999999.99999999"] * 8,
            '"1,000"',
            "1e3",
            ".5",
            "",
        ],
        "PnL": [*["0", "", '""', "-2.5"] * 5, "n/a", "0.123456789"],
    }
    default_header = ["Timestamp", "Contract", "Side", "Volume", "Price", "PnL", "Fees"]
    variants = [
        default_header[::-1],
        default_header[:5],
        default_header[1:],
        [*default_header, "Price"],
        ["Note", *default_header],
    ]
    header = rng.choice(
        [
            default_header,
            default_header,
            *variants,
            [name.lower() for name in default_header],
        ]
    )
    lines = [",".join(rng.choice([name, f'"{name}"']) for name in header)]
    for _ in range(rng.choice([0, 3, 12, 30])):
        line = ",".join(rng.choice(choices.get(name, ["1.4", ""])) for name in header)
        lines.append(
            rng.choice([*[line] * 15, f"{line},", "x,y", " ", "", lines[0], lines[-1]])
        )
    line_end = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice(["", "\ufeff"])
        + line_end.join(lines)
        + rng.choice(["", line_end, "\r"])
    )
    return rng.choice([*[text] * 14, None, "", "\ufeff", f"\n{text}"])


def _generate_file_rows(rng: Random) -> list[tuple]:
    file_names = [
        "t.csv",
        "t.csv",
        "Ü b+c%20 [1]*.csv",
        "_x:y~1~2.csv",
        ".csv",
        "t.CSV",
        "t.csv.gz",
    ]
    file_names.append("計画/" * 35 + ".csv")
    file_texts = [_generate_file_text(rng) for _ in range(45)]
    return [
        (
            file_id,
            rng.randint(1, 2),
            rng.choice(file_names),
            make_timestamp(rng.choice(TIMES[:2])),
            rng.choice(file_texts),
        )
        for file_id in range(80)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(2)
    predecessors = {
        1: None,
        2: 1,
        3: 2,
        4: 2,
        5: 6,
        6: 5,
        7: 6,
        8: 8,
        9: 404,
        20: 3,
        50: 20,
    }
    return {
        "fills": make_edge_case_fills(),
        "refetched_fills": [
            row[:-1]
            for row in _generate_random_fills(rng, 40) + make_edge_case_fills()[-150:]
        ],
        "raw_fills": _generate_raw_fills(rng),
        "fetch_runs": [
            (
                fetch_id,
                rng.choice(ACCOUNT_TEXTS),
                25,
                make_timestamp(rng.choice(TIMES[:3])),
            )
            for fetch_id in range(60)
        ],
        "trade_pages": _generate_trade_pages(rng),
        "export_files": _generate_file_rows(rng),
        "accounts": [
            (
                account_id,
                None,
                rng.choice(["a", "b", None]),
                money(limit),
                money(limit),
                predecessor_id,
            )
            for account_id, predecessor_id in predecessors.items()
            for limit in [[None, 80, 50, 0, 6][account_id % 5]]
        ],
        "contract_specs": [
            ("ESH25", "ES", "index", money("0.25"), money(50), day("2025-03-21")),
            ("NQH24", "NQ", None, money(0), money("0.5"), day("2024-03-31")),
        ],
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``output_dir``; tables missing from ``rows_by_table`` are empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
