"""Reference SQL (DuckDB dialect) for the transfer reports and the lookback extracts."""

from __future__ import annotations

from ledgerflow.plans.lending_sql import uint

FIRST = "QUALIFY row_number() OVER (PARTITION BY transaction_hash, event_index ORDER BY ingested_at) = 1"


def _wide(low: str, high: str) -> str:
    return f"(CASE WHEN {uint(high)} = 0 THEN {uint(low)} END)"


def _decoded(cfg, where: str = "TRUE", first: bool = False) -> str:
    return f"""
SELECT block_time, transaction_hash, event_index, ingested_at, from_address,
       CASE WHEN len(keys) = 3 THEN keys[2] WHEN len(keys) = 1 THEN data[1] END AS "from",
       CASE WHEN len(keys) = 3 THEN keys[3] WHEN len(keys) = 1 THEN data[2] END AS "to",
       CASE WHEN len(keys) = 3 THEN {_wide('data[1]', 'data[2]')} WHEN len(keys) = 1 THEN {_wide('data[3]', 'data[4]')} END AS raw_amount
FROM chain_events
WHERE keys[1] = unhex('{cfg.transfer_selector.hex()}') AND {where}
{FIRST if first else ''}
"""


def transfer_daily_volume_sql(cfg) -> str:
    return f"""
WITH t AS ({_decoded(cfg, first=True)})
SELECT CAST(block_time AS DATE) AS date, from_address AS token, COUNT(*) AS transfers, COUNT(raw_amount) AS amount_known,
       CAST(coalesce(SUM(raw_amount), 0) AS DECIMAL(38,0)) AS raw_volume, COUNT(DISTINCT "from") AS senders,
       CAST(coalesce(SUM(raw_amount), 0) AS DOUBLE) / POWER(10, ANY_VALUE(k.decimals)) AS volume_units
FROM t LEFT JOIN tokens k ON k.contract_address = t.from_address
GROUP BY 1, 2
"""


def address_net_token_flows_sql(cfg) -> str:
    return f"""
WITH t AS (SELECT * FROM ({_decoded(cfg, first=True)}) WHERE "from" IS NOT NULL AND "to" IS NOT NULL AND raw_amount IS NOT NULL),
sides AS (SELECT "from" AS address, from_address AS token, transaction_hash, event_index, 0 AS received, raw_amount AS sent FROM t
          UNION ALL
          SELECT "to", from_address, transaction_hash, event_index, raw_amount, 0 FROM t)
SELECT address, token, CAST(SUM(received) AS DECIMAL(38,0)) AS received, CAST(SUM(sent) AS DECIMAL(38,0)) AS sent,
       CAST(SUM(received) - SUM(sent) AS DECIMAL(38,0)) AS net,
       COUNT(DISTINCT (transaction_hash, event_index)) AS transfers
FROM sides GROUP BY 1, 2
"""


def _window(days: int) -> str:
    return f"block_time >= TIMESTAMP '2024-08-10 00:00:00' - INTERVAL {days} DAY AND block_time < TIMESTAMP '2024-08-10 00:00:00'"


def recent_blocks_sql(cfg) -> str:
    return f"""
SELECT block_number, block_time AS block_timestamp, block_hash, gas_used, gas_limit, sequencer_address AS miner
FROM blocks WHERE {_window(7)}
"""


def recent_token_transfers_sql(cfg) -> str:
    return f"""
WITH t AS ({_decoded(cfg, where=_window(1))})
SELECT block_time AS evt_block_time, transaction_hash AS evt_tx_hash, event_index AS evt_index, from_address AS contract_address,
       "from", "to", raw_amount, CAST(raw_amount AS DOUBLE) / POWER(10, k.decimals) AS amount
FROM t LEFT JOIN tokens k ON k.contract_address = t.from_address
"""


def recent_defi_transactions_sql(cfg) -> str:
    return f"""
SELECT t.block_time, t.transaction_hash AS tx_hash, t.sender_address AS user_address, t.contract_address, p.protocol,
       CAST(t.value AS DOUBLE) / 1e18 AS eth_value, CAST(t.actual_fee AS DOUBLE) / 1e18 AS tx_fee_eth
FROM chain_transactions t JOIN protocol_contracts p ON p.contract_address = t.contract_address
WHERE {_window(1).replace('block_time', 't.block_time')}
"""


def extract_column_tests_sql(cfg) -> str:
    def nn(rel: str, src: str, col: str) -> str:
        return f"SELECT '{rel}' AS relation, '{col}' AS column_name, 'not_null' AS test, COUNT(*) FILTER (WHERE {col} IS NULL) AS failures FROM ({src})"

    def uq(rel: str, src: str, col: str) -> str:
        return (
            f"SELECT '{rel}', '{col}', 'unique', (SELECT COUNT(*) FROM (SELECT {col} FROM ({src}) WHERE {col} IS NOT NULL "
            f"GROUP BY 1 HAVING COUNT(*) > 1))"
        )

    b, t, d = recent_blocks_sql(cfg), recent_token_transfers_sql(cfg), recent_defi_transactions_sql(cfg)
    parts = [
        nn("blocks", b, "block_number"), nn("blocks", b, "block_timestamp"), nn("blocks", b, "block_hash"),
        uq("blocks", b, "block_number"), uq("blocks", b, "block_hash"),
        nn("token_transfers", t, "evt_block_time"), nn("token_transfers", t, "evt_tx_hash"), nn("token_transfers", t, "contract_address"),
        nn("defi_transactions", d, "block_time"), nn("defi_transactions", d, "tx_hash"),
    ]
    return "SELECT *, failures = 0 AS passed FROM (" + " UNION ALL ".join(parts) + ")"


def transfer_volume_hourly_sql(cfg) -> str:
    return f"""
WITH t AS ({_decoded(cfg, first=True)})
SELECT CAST(date_trunc('hour', block_time) AS TIMESTAMP) AS window_start, from_address AS token, COUNT(*) AS transfers,
       CAST(coalesce(SUM(raw_amount), 0) AS DECIMAL(38,0)) AS raw_volume, COUNT(DISTINCT "from") AS senders
FROM t GROUP BY 1, 2
"""


def transfer_graph_components_sql(cfg) -> str:
    """Reachability by recursive union; the component is the smallest reachable address."""
    return f"""
WITH RECURSIVE t AS (SELECT "from" AS a, "to" AS b FROM ({_decoded(cfg)}) WHERE "from" IS NOT NULL AND "to" IS NOT NULL),
links AS (SELECT a, b FROM t WHERE a <> b UNION SELECT b, a FROM t WHERE a <> b),
nodes AS (SELECT a AS node FROM t UNION SELECT b FROM t),
walk(node, reach) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT w.node, l.b FROM walk w JOIN links l ON l.a = w.reach
),
comp AS (SELECT node, MIN(reach) AS component FROM walk GROUP BY node)
SELECT node AS address, component, COUNT(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
