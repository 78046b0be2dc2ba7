"""Reference SQL (DuckDB dialect) for the event-log quality reports."""

from __future__ import annotations

from ledgerflow.plans.lending_sql import binlist, uint

FIRST = "QUALIFY row_number() OVER (PARTITION BY transaction_hash, event_index ORDER BY ingested_at) = 1"


def _ab(cfg) -> str:
    return f"from_address IN ({binlist(cfg.lending_contracts)})"


def event_log_dedup_sql(cfg) -> str:
    return f"SELECT * FROM chain_events {FIRST}"


def event_log_repeats_sql(cfg) -> str:
    return """
SELECT CAST(block_time AS DATE) AS date,
       COUNT(*) AS rows,
       COUNT(DISTINCT (transaction_hash, event_index)) AS events,
       COUNT(*) - COUNT(DISTINCT (transaction_hash, event_index, ingested_at)) AS exact_copies,
       COUNT(DISTINCT (transaction_hash, event_index, ingested_at)) - COUNT(DISTINCT (transaction_hash, event_index)) AS redeliveries
FROM chain_events GROUP BY 1
"""


def late_arrival_report_sql(cfg) -> str:
    return f"""
WITH ev AS (SELECT block_time, ingested_at FROM chain_events {FIRST}),
lag AS (SELECT CAST(block_time AS DATE) AS date,
               CAST(floor((epoch_us(ingested_at) - epoch_us(block_time)) / 1000000.0) AS BIGINT) AS lag,
               CAST(ingested_at AS DATE) > CAST(block_time AS DATE) AS after_day
        FROM ev)
SELECT date, COUNT(*) AS events, COUNT(*) FILTER (WHERE lag > 3600) AS late_events,
       MAX(lag) AS max_lag_seconds, COUNT(*) FILTER (WHERE after_day) AS arrived_after_day
FROM lag GROUP BY date
"""


def event_log_validation_sql(cfg) -> str:
    return """
SELECT transaction_hash, event_index, ingested_at,
  CASE WHEN len(keys) = 0 OR keys IS NULL THEN 'empty_keys'
       WHEN data IS NULL THEN 'null_data'
       WHEN len(list_filter(keys, lambda x: x IS NULL OR octet_length(x) <> 32)) > 0
         OR len(list_filter(data, lambda x: x IS NULL OR octet_length(x) <> 32)) > 0 THEN 'bad_word_length'
  END AS reason
FROM chain_events
WHERE reason IS NOT NULL
"""


def selector_contract_counts_sql(cfg) -> str:
    return """
SELECT from_address, keys[1] AS selector, COUNT(*) AS rows,
       COUNT(DISTINCT (transaction_hash, event_index)) AS events,
       COUNT(DISTINCT transaction_hash) AS transactions,
       MIN(block_time) AS first_time, MAX(block_time) AS last_time
FROM chain_events GROUP BY 1, 2
"""


def decode_payload_words_sql(cfg) -> str:
    return f"""
SELECT transaction_hash, event_index, ingested_at, CAST(pos AS INTEGER) AS position,
       CAST(octet_length(w) AS INTEGER) AS byte_length,
       {uint('w')} AS value,
       CASE WHEN octet_length(w) <> 32 THEN 'bad_length'
            WHEN {uint('w')} IS NULL THEN 'overflow' ELSE 'ok' END AS status
FROM (SELECT transaction_hash, event_index, ingested_at,
             unnest(data) AS w, unnest(generate_series(1, len(data))) AS pos
      FROM chain_events WHERE data IS NOT NULL AND len(data) > 0)
"""


def payload_overflow_report_sql(cfg) -> str:
    return f"""
WITH ev AS (SELECT * FROM chain_events {FIRST}),
words AS (SELECT transaction_hash, event_index, from_address, keys[1] AS selector, unnest(data) AS w
          FROM ev WHERE data IS NOT NULL AND len(data) > 0),
flag AS (SELECT *, octet_length(w) = 32 AND {uint('w')} IS NULL AS overflow, octet_length(w) <> 32 AS malformed FROM words)
SELECT from_address, selector,
       COUNT(*) FILTER (WHERE overflow) AS overflow_words,
       COUNT(*) FILTER (WHERE malformed) AS malformed_words,
       COUNT(DISTINCT (transaction_hash, event_index)) FILTER (WHERE overflow OR malformed) AS events_affected
FROM flag GROUP BY 1, 2
HAVING COUNT(*) FILTER (WHERE overflow OR malformed) > 0
"""


def short_payload_report_sql(cfg) -> str:
    pos, liq, acc = cfg.position_selector.hex(), cfg.liquidation_selector.hex(), cfg.accumulator_selector.hex()
    return f"""
WITH ev AS (SELECT * FROM chain_events
            WHERE {_ab(cfg)} AND keys[1] IN (unhex('{pos}'), unhex('{liq}'), unhex('{acc}')) {FIRST}),
need AS (SELECT from_address, keys[1] AS selector,
                coalesce(len(keys), 0) AS nk, coalesce(len(data), 0) AS nd,
                CASE WHEN keys[1] = unhex('{pos}') THEN 5 WHEN keys[1] = unhex('{liq}') THEN 6 ELSE 3 END AS need_k,
                CASE WHEN keys[1] = unhex('{acc}') THEN 15 ELSE 14 END AS need_d
         FROM ev)
SELECT from_address, selector, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE nk < need_k) AS short_keys,
       COUNT(*) FILTER (WHERE nd < need_d) AS short_data,
       COUNT(*) FILTER (WHERE nk < need_k AND nd < need_d) AS both_short
FROM need GROUP BY 1, 2
"""


def foreign_selector_events_sql(cfg) -> str:
    return f"""
WITH ev AS (SELECT * FROM chain_events
            WHERE keys[1] IN ({binlist(cfg.protocol_selectors)}) AND from_address NOT IN ({binlist(cfg.lending_contracts)}) {FIRST})
SELECT e.from_address, e.keys[1] AS selector, COUNT(*) AS events, COUNT(DISTINCT e.transaction_hash) AS transactions,
       ANY_VALUE(p.protocol) AS protocol
FROM ev e LEFT JOIN protocol_contracts p ON p.contract_address = e.from_address
GROUP BY 1, 2
"""


def pool_reference_check_sql(cfg) -> str:
    return f"""
WITH ev AS (SELECT * FROM chain_events WHERE {_ab(cfg)} AND keys[1] IN ({binlist(cfg.protocol_selectors)}) {FIRST}),
used AS (SELECT keys[2] AS pool_address, COUNT(*) AS events FROM ev WHERE keys[2] IS NOT NULL GROUP BY 1),
listing AS (SELECT contract_address, COUNT(*) AS n,
                   MAX(regexp_replace(regexp_replace(name, '^\\s+', ''), '\\s+$', '')) AS name
            FROM pools GROUP BY 1)
SELECT u.pool_address, u.events, CAST(coalesce(l.n, 0) AS BIGINT) AS listing_rows,
       l.name IS NOT NULL AS named, l.name
FROM used u LEFT JOIN listing l ON l.contract_address = u.pool_address
"""


def missing_transaction_report_sql(cfg) -> str:
    return f"""
SELECT transaction_hash, event_index, block_time, keys[1] = unhex('{cfg.liquidation_selector.hex()}') AS is_liquidation
FROM chain_events
WHERE {_ab(cfg)} AND keys[1] IN ({binlist(cfg.lending_selectors)})
  AND transaction_hash NOT IN (SELECT transaction_hash FROM chain_transactions)
{FIRST}
"""


def input_uniqueness_checks_sql(cfg) -> str:
    def one(rel: str, keys: list[str]) -> str:
        k = ", ".join(keys)
        present = " AND ".join(f"{c} IS NOT NULL" for c in keys)
        return f"""
SELECT '{rel}' AS relation, '{",".join(keys)}' AS key_columns, CAST(SUM(n) AS BIGINT) AS rows,
       COUNT(*) FILTER (WHERE n > 1 AND present) AS repeated_keys,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS excess_rows,
       COUNT(*) FILTER (WHERE n > 1 AND present) = 0 AS passed
FROM (SELECT {k}, COUNT(*) AS n, {present} AS present FROM {rel} GROUP BY {k})"""

    return " UNION ALL ".join(
        [
            one("chain_transactions", ["transaction_hash"]),
            one("pools", ["contract_address"]),
            one("token_prices", ["day", "contract_address"]),
            one("chain_events", ["transaction_hash", "event_index"]),
        ]
    )


def price_table_checks_sql(cfg) -> str:
    return """
WITH per_day AS (SELECT contract_address, day, COUNT(*) AS n FROM token_prices GROUP BY 1, 2)
SELECT p.contract_address, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM per_day d WHERE d.contract_address = p.contract_address) AS days,
       (SELECT COUNT(*) FROM per_day d WHERE d.contract_address = p.contract_address AND n > 1) AS repeated_days,
       COUNT(*) FILTER (WHERE price IS NULL) AS null_prices,
       COUNT(DISTINCT symbol) AS symbols,
       COUNT(DISTINCT decimals) AS decimals_values,
       MIN(day) AS first_day, MAX(day) AS last_day,
       CAST(date_diff('day', MIN(day), MAX(day)) + 1
            - (SELECT COUNT(*) FROM per_day d WHERE d.contract_address = p.contract_address) AS BIGINT) AS missing_days
FROM token_prices p GROUP BY p.contract_address
"""


def first_valid_arrivals_sql(cfg) -> str:
    """Deduplicated log restricted to identities whose first copy passes validation."""
    return f"""
SELECT block_time, block_number, transaction_hash, event_index, from_address, keys, data, ingested_at
FROM ({event_log_dedup_sql(cfg)})
WHERE len(keys) > 0 AND data IS NOT NULL
  AND len(list_filter(keys, lambda x: x IS NULL OR octet_length(x) <> 32)) = 0
  AND len(list_filter(data, lambda x: x IS NULL OR octet_length(x) <> 32)) = 0
"""


def late_event_monitor_sql(cfg) -> str:
    return f"""
WITH ev AS ({event_log_dedup_sql(cfg)}),
lag AS (SELECT date_trunc('hour', ingested_at) AS window_start,
               CAST(floor((epoch_us(ingested_at) - epoch_us(block_time)) / 1000000.0) AS BIGINT) AS lag FROM ev)
SELECT CAST(window_start AS TIMESTAMP) AS window_start, COUNT(*) AS arrivals,
       COUNT(*) FILTER (WHERE lag > 3600) AS late_arrivals, MAX(lag) AS max_lag_seconds
FROM lag GROUP BY 1
"""
