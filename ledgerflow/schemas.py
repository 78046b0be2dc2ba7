"""Declared schemas of the input tables and of the job outputs.

Inputs are always read with these schemas, so a file whose types drifted
fails at read time instead of producing silently different results.
"""

from __future__ import annotations

from pyspark.sql import types as T

WORD = T.BinaryType()
WORDS = T.ArrayType(T.BinaryType(), containsNull=True)
UINT = T.DecimalType(38, 0)
FIXED18 = T.DecimalType(38, 18)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CHAIN_EVENTS = _struct(
    ("block_time", TS),
    ("block_number", T.LongType()),
    ("transaction_hash", WORD),
    ("event_index", T.IntegerType()),
    ("from_address", WORD),
    ("keys", WORDS),
    ("data", WORDS),
    ("ingested_at", TS),
)

CHAIN_TRANSACTIONS = _struct(
    ("transaction_hash", WORD),
    ("block_number", T.LongType()),
    ("block_time", TS),
    ("tx_type", T.StringType()),
    ("status", T.StringType()),
    ("sender_address", WORD),
    ("contract_address", WORD),
    ("nonce", T.LongType()),
    ("actual_fee", UINT),
    ("value", UINT),
    ("ingested_at", TS),
)

BLOCKS = _struct(
    ("block_number", T.LongType()),
    ("block_time", TS),
    ("block_hash", WORD),
    ("sequencer_address", WORD),
    ("gas_used", T.LongType()),
    ("gas_limit", T.LongType()),
    ("tx_count", T.IntegerType()),
    ("status", T.StringType()),
)

TOKEN_PRICES = _struct(
    ("day", T.DateType()),
    ("contract_address", WORD),
    ("symbol", T.StringType()),
    ("price", T.DoubleType()),
    ("decimals", T.IntegerType()),
)

POOLS = _struct(("contract_address", WORD), ("name", T.StringType()), ("owner", WORD))

TOKENS = _struct(
    ("contract_address", WORD),
    ("symbol", T.StringType()),
    ("name", T.StringType()),
    ("decimals", T.IntegerType()),
)

PROTOCOL_CONTRACTS = _struct(
    ("contract_address", WORD),
    ("protocol", T.StringType()),
    ("contract_name", T.StringType()),
    ("category", T.StringType()),
)

UPLOAD_FILES = _struct(("file_name", T.StringType()), ("content", T.StringType()))

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "chain_events": CHAIN_EVENTS,
    "loan_events": CHAIN_EVENTS,
    "chain_transactions": CHAIN_TRANSACTIONS,
    "blocks": BLOCKS,
    "token_prices": TOKEN_PRICES,
    "pools": POOLS,
    "tokens": TOKENS,
    "protocol_contracts": PROTOCOL_CONTRACTS,
    "upload_files": UPLOAD_FILES,
}

DAILY_USER_BALANCES = _struct(
    ("date", T.DateType()),
    ("user", WORD),
    ("asset", WORD),
    ("asset_symbol", T.StringType()),
    ("asset_decimals", T.IntegerType()),
    ("total_supplied_adjusted", T.DoubleType()),
    ("raw_amount_deposit", UINT),
    ("adjusted_amount_deposit", T.DoubleType()),
    ("latest_accumulator", T.DoubleType()),
    ("debt_asset", WORD),
    ("debt_asset_symbol", T.StringType()),
    ("debt_decimals", T.IntegerType()),
    ("total_borrowed_adjusted", T.DoubleType()),
    ("raw_amount_borrowed", UINT),
    ("adjusted_amount_borrowed", T.DoubleType()),
)
DAILY_USER_BALANCES_KEY = (
    "date", "user", "asset", "asset_symbol", "asset_decimals",
    "debt_asset", "debt_asset_symbol", "debt_decimals",
)

BALANCES_MART = _struct(
    ("date", T.DateType()),
    ("user", WORD),
    ("asset", WORD),
    ("asset_symbol", T.StringType()),
    ("total_supplied", FIXED18),
    ("total_borrowed", FIXED18),
    ("rate_accumulator", FIXED18),
    ("debt_asset", WORD),
    ("debt_asset_symbol", T.StringType()),
    ("amount_deposited", T.DoubleType()),
    ("amount_borrowed", T.DoubleType()),
    ("net_position", FIXED18),
    ("_extracted_at", T.TimestampType()),
)
BALANCES_MART_KEY = ("date", "user", "asset", "asset_symbol", "debt_asset", "debt_asset_symbol")

RESTATED_DAYS = _struct(
    ("run_time", TS),
    ("date", T.DateType()),
    ("inserted", T.LongType()),
    ("changed", T.LongType()),
    ("unchanged", T.LongType()),
)
MART_TESTS = _struct(
    ("run_time", TS),
    ("relation", T.StringType()),
    ("column_name", T.StringType()),
    ("test", T.StringType()),
    ("failures", T.LongType()),
    ("passed", T.BooleanType()),
)
