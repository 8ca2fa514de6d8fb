"""Column names, keys and schema definitions shared across the library."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

MONEY_TYPE = "decimal(18,8)"
MONEY_SUM_TYPE = "decimal(28,8)"

ACCOUNT_KEY = ("account_id",)
ACCOUNT_DAY_KEY = ("account_id", "trade_date")
ACCOUNT_CONTRACT_KEY = ("account_id", "contract")
CONTRACT_DAY_KEY = ("contract", "trade_date")

FILL_ORDER = ("filled_at", "contract", "side", "price")
"""Unique key of a merged fill within an account, giving its ledger a deterministic sort order."""

REQUIRED_FIELDS = ("filled_at", "contract", "side", "volume", "price")

FILL_VALUE_COLUMNS = {
    "filled_at": "timestamp_ntz",
    "contract": "string",
    "side": "string",
    "volume": "bigint",
    "price": MONEY_TYPE,
    "pnl": MONEY_TYPE,
    "fees": MONEY_TYPE,
}

MERGED_VALUE_COLUMNS = {
    "filled_at": "timestamp_ntz",
    "contract": "string",
    "side": "string",
    "price": MONEY_TYPE,
    "volume": "bigint",
    "pnl": MONEY_SUM_TYPE,
    "fees": MONEY_SUM_TYPE,
}

RECORD_VALUE_COLUMNS = {
    "time_stamp": "string",
    "contract_name": "string",
    "trade_action": "string",
    "lots": "bigint",
    "price": MONEY_TYPE,
    "pl": MONEY_TYPE,
    "fees": MONEY_TYPE,
}

TRIP_VALUE_COLUMNS = {
    "contract": "string",
    "trip_type": "string",
    "entered_at": "string",
    "exited_at": "string",
    "trip_size": "bigint",
    "entry_price": "double",
    "exit_price": "double",
    "pnl": "double",
}

# Maps record column names to keys in the broker's JSON.
BROKER_JSON_KEYS = {
    "fill_id": "id",
    "time_stamp": "timeStamp",
    "contract_name": "contractName",
    "trade_action": "action",
    "lots": "lots",
    "price": "price",
    "pl": "pl",
    "fees": "fees",
}

# Maps column names to headers in CSV exports, ledgers and summaries.
CSV_HEADERS = {
    "account_id": "account",
    "filled_at": "Timestamp",
    "contract": "Contract",
    "side": "Side",
    "volume": "Volume",
    "price": "Price",
    "pnl": "PnL",
    "fees": "Fees",
    "trip_type": "Type",
    "entered_at": "EnteredAt",
    "exited_at": "ExitedAt",
    "trip_size": "Size",
    "entry_price": "EntryPrice",
    "exit_price": "ExitPrice",
    "file_name": "SourceFile",
}

FILLS_SCHEMA = {
    "account_id": "bigint",
    **FILL_VALUE_COLUMNS,
    "loaded_at": "timestamp_ntz",
}

RAW_FILLS_SCHEMA = {
    "account_id": "bigint",
    "fill_id": "bigint",
    **RECORD_VALUE_COLUMNS,
    "note": "string",
    "received_at": "timestamp_ntz",
}

TRADE_PAGES_SCHEMA = {
    "fetch_id": "bigint",
    "page_no": "int",
    "attempt": "int",
    "http_status": "int",
    "body": "string",
    "saved_at": "timestamp_ntz",
}

INPUT_TABLE_SCHEMAS: Mapping[str, ColumnTypes] = {
    "fills": FILLS_SCHEMA,
    "refetched_fills": {"account_id": "bigint", **FILL_VALUE_COLUMNS},
    "raw_fills": RAW_FILLS_SCHEMA,
    "fetch_runs": {
        "fetch_id": "bigint",
        "account_text": "string",
        "page_limit": "int",
        "started_at": "timestamp_ntz",
    },
    "trade_pages": TRADE_PAGES_SCHEMA,
    "export_files": {
        "file_id": "bigint",
        "account_id": "bigint",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "file_text": "string",
    },
    "accounts": {
        "account_id": "bigint",
        "opened_on": "date",
        "fee_plan": "string",
        "start_balance": MONEY_TYPE,
        "daily_loss_limit": MONEY_TYPE,
        "previous_account_id": "bigint",
    },
    "contract_specs": {
        "contract": "string",
        "product": "string",
        "asset_class": "string",
        "tick_size": MONEY_TYPE,
        "point_value": MONEY_TYPE,
        "expires_on": "date",
    },
}


def to_ddl(columns: ColumnTypes) -> str:
    """Format ``columns`` as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def broker_record_columns() -> ColumnTypes:
    """Return the broker record schema, keyed by JSON field name."""
    column_types = {"fill_id": "bigint", **RECORD_VALUE_COLUMNS}
    return {json_key: column_types[name] for name, json_key in BROKER_JSON_KEYS.items()}
