"""Reference SQL (DuckDB dialect) for the chain-level reports."""

from __future__ import annotations

from ledgerflow.plans.lending_sql import binlist

TX_FIRST = "QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY ingested_at) = 1"
EV_FIRST = "QUALIFY row_number() OVER (PARTITION BY transaction_hash, event_index ORDER BY ingested_at) = 1"
CANON = "SELECT * FROM blocks QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY block_time) = 1"


def transaction_dedup_sql(cfg) -> str:
    return f"SELECT * FROM chain_transactions {TX_FIRST}"


def tx_fees_daily_sql(cfg) -> str:
    return f"""
WITH tx AS (SELECT * FROM chain_transactions {TX_FIRST})
SELECT CAST(block_time AS DATE) AS date, tx_type, status, COUNT(*) AS transactions,
       CAST(SUM(actual_fee) AS DECIMAL(38,0)) AS total_fee,
       AVG(CAST(actual_fee AS DOUBLE) / 1e18) AS mean_fee_units,
       COUNT(DISTINCT sender_address) AS senders
FROM tx GROUP BY 1, 2, 3
"""


def block_production_daily_sql(cfg) -> str:
    return f"""
WITH b AS ({CANON})
SELECT CAST(block_time AS DATE) AS date, COUNT(*) AS blocks, CAST(SUM(tx_count) AS BIGINT) AS transactions,
       CAST(SUM(gas_used) AS BIGINT) AS gas_used,
       AVG(CAST(gas_used AS DOUBLE) / gas_limit) FILTER (WHERE gas_used IS NOT NULL) AS utilisation,
       COUNT(DISTINCT sequencer_address) AS producers
FROM b GROUP BY 1
"""


def replaced_blocks_sql(cfg) -> str:
    return """
SELECT block_number, COUNT(DISTINCT block_hash) AS hashes, MIN(block_time) AS first_time, MAX(block_time) AS last_time
FROM blocks GROUP BY 1 HAVING COUNT(DISTINCT block_hash) > 1
"""


def block_reference_check_sql(cfg) -> str:
    return f"""
WITH canon AS ({CANON}),
ev AS (SELECT block_number, block_time FROM chain_events {EV_FIRST}),
tx AS (SELECT block_number, block_time FROM chain_transactions {TX_FIRST})
SELECT 'events' AS source, COUNT(*) AS checked,
       COUNT(*) FILTER (WHERE c.block_number IS NULL) AS missing_block,
       COUNT(*) FILTER (WHERE c.block_number IS NOT NULL AND c.block_time <> e.block_time) AS time_mismatch
FROM ev e LEFT JOIN canon c ON c.block_number = e.block_number
UNION ALL
SELECT 'transactions', COUNT(*),
       COUNT(*) FILTER (WHERE c.block_number IS NULL),
       COUNT(*) FILTER (WHERE c.block_number IS NOT NULL AND c.block_time <> t.block_time)
FROM tx t LEFT JOIN canon c ON c.block_number = t.block_number
"""


def transaction_event_consistency_sql(cfg) -> str:
    return f"""
WITH tx AS (SELECT * FROM chain_transactions {TX_FIRST}),
ev AS (SELECT * FROM chain_events {EV_FIRST})
SELECT t.transaction_hash, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE e.block_number <> t.block_number OR e.block_time <> t.block_time) AS block_mismatch,
       ANY_VALUE(t.status) = 'REVERTED' AS reverted
FROM tx t JOIN ev e ON e.transaction_hash = t.transaction_hash
GROUP BY t.transaction_hash
HAVING block_mismatch > 0 OR reverted
"""


def sender_activity_sql(cfg) -> str:
    return f"""
WITH tx AS (SELECT * FROM chain_transactions WHERE sender_address IS NOT NULL {TX_FIRST}),
lending AS (SELECT DISTINCT transaction_hash FROM chain_events
            WHERE from_address IN ({binlist(cfg.lending_contracts)}) AND keys[1] IN ({binlist(cfg.lending_selectors)}))
SELECT sender_address, COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE transaction_hash IN (SELECT transaction_hash FROM lending)) AS lending_transactions,
       CAST(SUM(actual_fee) AS DECIMAL(38,0)) AS total_fee, MIN(block_time) AS first_time, MAX(block_time) AS last_time
FROM tx GROUP BY 1
"""
