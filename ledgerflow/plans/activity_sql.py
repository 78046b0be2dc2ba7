"""Reference SQL (DuckDB dialect) for the lending activity analytics."""

from __future__ import annotations

from ledgerflow.plans.lending_sql import accumulator_events_sql, binlist, position_events_sql, uint

FIRST = "QUALIFY row_number() OVER (PARTITION BY transaction_hash, event_index ORDER BY ingested_at) = 1"


def _lending(cfg, selectors=None) -> str:
    """Distinct lending events of the lending contracts (first arrivals), decoded."""
    sels = binlist(selectors or cfg.lending_selectors)
    return f"""
SELECT transaction_hash, event_index, block_time, from_address, CAST(block_time AS DATE) AS date, keys[1] AS selector,
       keys[2] AS pool_address, keys[3] AS collateral_token, keys[4] AS debt_token, keys[5] AS "user", keys[6] AS liquidator,
       {uint('data[1]')} AS collateral_amount, {uint('data[3]')} AS collateral_sign,
       {uint('data[7]')} AS debt_amount, {uint('data[9]')} AS debt_sign,
       CASE WHEN len(data) >= 14 THEN CASE WHEN {uint('data[14]')} = 1 THEN -{uint('data[13]')} ELSE {uint('data[13]')} END END AS bad_debt
FROM chain_events
WHERE from_address IN ({binlist(cfg.lending_contracts)}) AND keys[1] IN ({sels})
{FIRST}
"""


def _flows(cfg) -> str:
    return f"""
SELECT date, "user", pool_address, collateral_token AS token,
       CASE WHEN collateral_sign = 1 THEN 0 ELSE collateral_amount END AS deposited,
       CASE WHEN collateral_sign = 1 THEN collateral_amount ELSE 0 END AS withdrawn,
       0 AS borrowed, 0 AS repaid
FROM ({_lending(cfg)}) WHERE collateral_token IS NOT NULL
UNION ALL
SELECT date, "user", pool_address, debt_token,
       0, 0,
       CASE WHEN debt_sign = 1 THEN 0 ELSE debt_amount END,
       CASE WHEN debt_sign = 1 THEN debt_amount ELSE 0 END
FROM ({_lending(cfg)}) WHERE debt_token IS NOT NULL
"""


def pool_daily_activity_sql(cfg) -> str:
    return f"""
WITH ev AS ({_lending(cfg)}),
names AS (SELECT contract_address, MAX(name) AS name FROM pools GROUP BY 1)
SELECT e.date, e.pool_address, ANY_VALUE(n.name) AS pool_name,
       COUNT(*) FILTER (WHERE e.selector = unhex('{cfg.position_selector.hex()}')) AS position_changes,
       COUNT(*) FILTER (WHERE e.selector = unhex('{cfg.liquidation_selector.hex()}')) AS liquidations,
       COUNT(DISTINCT e."user") AS users, COUNT(DISTINCT e.transaction_hash) AS transactions
FROM ev e LEFT JOIN names n ON n.contract_address = e.pool_address
WHERE e.pool_address IS NOT NULL
GROUP BY 1, 2
"""


def asset_daily_flows_sql(cfg) -> str:
    return f"""
WITH f AS (SELECT * FROM ({_flows(cfg)})
           WHERE deposited IS NOT NULL AND withdrawn IS NOT NULL AND borrowed IS NOT NULL AND repaid IS NOT NULL),
d AS (SELECT date, token,
             CAST(coalesce(SUM(deposited), 0) AS DECIMAL(38,0)) AS deposited,
             CAST(coalesce(SUM(withdrawn), 0) AS DECIMAL(38,0)) AS withdrawn,
             CAST(coalesce(SUM(borrowed), 0) AS DECIMAL(38,0)) AS borrowed,
             CAST(coalesce(SUM(repaid), 0) AS DECIMAL(38,0)) AS repaid
      FROM f GROUP BY 1, 2)
SELECT d.*, CAST(deposited - withdrawn AS DECIMAL(38,0)) AS net_collateral,
       CAST(borrowed - repaid AS DECIMAL(38,0)) AS net_debt,
       CAST(deposited - withdrawn AS DOUBLE) / POWER(10, t.decimals) AS net_collateral_units
FROM d LEFT JOIN tokens t ON t.contract_address = d.token
"""


def user_running_positions_sql(cfg) -> str:
    return f"""
WITH f AS (SELECT * FROM ({_flows(cfg)}) WHERE "user" IS NOT NULL AND pool_address IS NOT NULL),
d AS (SELECT "user", pool_address, token, date,
             SUM(coalesce(deposited, 0) - coalesce(withdrawn, 0)) AS c,
             SUM(coalesce(borrowed, 0) - coalesce(repaid, 0)) AS dd
      FROM f GROUP BY 1, 2, 3, 4)
SELECT "user", pool_address, token, date,
       CAST(SUM(c) OVER (PARTITION BY "user", pool_address, token ORDER BY date) AS DECIMAL(38,0)) AS collateral_balance,
       CAST(SUM(dd) OVER (PARTITION BY "user", pool_address, token ORDER BY date) AS DECIMAL(38,0)) AS debt_balance
FROM d
"""


def protocol_daily_totals_sql(cfg) -> str:
    return f"""
WITH f AS ({_flows(cfg)}),
deltas AS (SELECT token, date, SUM(coalesce(deposited, 0) - coalesce(withdrawn, 0)) AS dc,
                  SUM(coalesce(borrowed, 0) - coalesce(repaid, 0)) AS dd FROM f GROUP BY 1, 2),
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2024-06-15', DATE '2024-08-14', INTERVAL 1 DAY) t(d)),
toks AS (SELECT DISTINCT token FROM deltas),
grid AS (SELECT token, date FROM toks, days),
tot AS (SELECT g.token, g.date,
               CAST(coalesce((SELECT SUM(dc) FROM deltas x WHERE x.token = g.token AND x.date <= g.date), 0) AS DECIMAL(38,0)) AS collateral_total,
               CAST(coalesce((SELECT SUM(dd) FROM deltas x WHERE x.token = g.token AND x.date <= g.date), 0) AS DECIMAL(38,0)) AS debt_total
        FROM grid g),
dp AS (SELECT contract_address AS token, day, AVG(price) AS price FROM token_prices WHERE price IS NOT NULL GROUP BY 1, 2),
pr AS (SELECT t.token, t.date,
              (SELECT price FROM dp WHERE dp.token = t.token AND dp.day <= t.date ORDER BY dp.day DESC LIMIT 1) AS price
       FROM tot t)
SELECT t.date, t.token, t.collateral_total, t.debt_total, p.price,
       CAST(t.collateral_total AS DOUBLE) / POWER(10, k.decimals) * p.price AS collateral_value,
       CAST(t.debt_total AS DOUBLE) / POWER(10, k.decimals) * p.price AS debt_value
FROM tot t JOIN pr p ON p.token = t.token AND p.date = t.date
LEFT JOIN tokens k ON k.contract_address = t.token
"""


def liquidation_events_sql(cfg) -> str:
    return f"""
WITH ev AS ({_lending(cfg, [cfg.liquidation_selector])}),
names AS (SELECT contract_address, MAX(name) AS name FROM pools GROUP BY 1)
SELECT transaction_hash, event_index, block_time, from_address, pool_address, n.name AS pool_name,
       collateral_token, debt_token, "user", liquidator, collateral_amount, collateral_sign, debt_amount, bad_debt,
       coalesce(collateral_sign IN (0, 1), false) AS valid
FROM ev LEFT JOIN names n ON n.contract_address = ev.pool_address
"""


def liquidation_daily_summary_sql(cfg) -> str:
    return f"""
WITH ev AS ({_lending(cfg, [cfg.liquidation_selector])})
SELECT date, pool_address, collateral_token, COUNT(*) AS liquidations,
       COUNT(DISTINCT "user") AS users, COUNT(DISTINCT liquidator) AS liquidators,
       CAST(coalesce(SUM(collateral_amount), 0) AS DECIMAL(38,0)) AS collateral_seized,
       CAST(coalesce(SUM(debt_amount), 0) AS DECIMAL(38,0)) AS debt_repaid,
       CAST(coalesce(SUM(bad_debt), 0) AS DECIMAL(38,0)) AS bad_debt
FROM ev WHERE collateral_sign IN (0, 1) GROUP BY 1, 2, 3
"""


def top_liquidators_sql(cfg) -> str:
    return f"""
WITH ev AS ({_lending(cfg, [cfg.liquidation_selector])}),
per AS (SELECT liquidator, COUNT(*) AS liquidations, COUNT(DISTINCT transaction_hash) AS transactions,
               COUNT(DISTINCT "user") AS users FROM ev WHERE liquidator IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY liquidations DESC, liquidator ASC) AS INTEGER) AS rank,
         liquidator, liquidations, transactions, users FROM per)
WHERE rank <= 10
"""


def bad_debt_by_pool_sql(cfg) -> str:
    return f"""
WITH ev AS ({_lending(cfg, [cfg.liquidation_selector])}),
names AS (SELECT contract_address, MAX(name) AS name FROM pools GROUP BY 1)
SELECT pool_address, debt_token, ANY_VALUE(n.name) AS pool_name, COUNT(*) AS liquidations,
       COUNT(*) FILTER (WHERE bad_debt IS NOT NULL AND bad_debt <> 0) AS with_bad_debt,
       CAST(coalesce(SUM(bad_debt), 0) AS DECIMAL(38,0)) AS bad_debt_total,
       COUNT(*) FILTER (WHERE bad_debt IS NULL) AS unknown_bad_debt
FROM ev LEFT JOIN names n ON n.contract_address = ev.pool_address
GROUP BY 1, 2
"""


def leverage_daily_activity_sql(cfg) -> str:
    inc, dec = cfg.increase_lever_selector.hex(), cfg.decrease_lever_selector.hex()
    return f"""
WITH lever AS (SELECT transaction_hash, keys[1] AS selector, CAST(block_time AS DATE) AS date FROM chain_events
               WHERE keys[1] IN (unhex('{inc}'), unhex('{dec}')) {FIRST}),
pos AS ({_lending(cfg)})
SELECT l.date, COUNT(DISTINCT l.transaction_hash) AS lever_transactions,
       COUNT(*) FILTER (WHERE l.selector = unhex('{inc}')) AS increase_events,
       COUNT(*) FILTER (WHERE l.selector = unhex('{dec}')) AS decrease_events,
       (SELECT COUNT(*) FROM pos p WHERE p.date = l.date
          AND p.transaction_hash IN (SELECT transaction_hash FROM lever x WHERE x.date = l.date)) AS position_events
FROM lever l GROUP BY l.date
"""


def _updates(cfg) -> str:
    return f"""
SELECT block_time, CAST(block_time AS DATE) AS date, keys[2] AS pool_address, keys[3] AS asset,
       CASE WHEN octet_length(data[15]) = 32 THEN
         (TRY_CAST(('0x' || substr(hex(data[15]), 1, 32))::UHUGEINT AS DOUBLE) * 340282366920938463463374607431768211456.0
          + TRY_CAST(('0x' || substr(hex(data[15]), 33, 32))::UHUGEINT AS DOUBLE)) / 1e18 END AS value
FROM chain_events
WHERE from_address IN ({binlist(cfg.lending_contracts)}) AND keys[1] = unhex('{cfg.accumulator_selector.hex()}')
{FIRST}
"""


def accumulator_daily_close_sql(cfg) -> str:
    return f"""
WITH u AS (SELECT * FROM ({_updates(cfg)}) WHERE value IS NOT NULL)
SELECT date, pool_address, asset, COUNT(*) AS updates, MIN(value) AS min_value, MAX(value) AS max_value,
       arg_max(value, (block_time, value)) AS close_value
FROM u GROUP BY 1, 2, 3
"""


def implied_interest_rates_sql(cfg) -> str:
    return f"""
WITH c AS (SELECT * FROM ({accumulator_daily_close_sql(cfg)}) WHERE pool_address IS NOT NULL AND asset IS NOT NULL),
s AS (SELECT pool_address, asset, date, close_value,
             lag(date) OVER (PARTITION BY pool_address, asset ORDER BY date) AS prev_date,
             lag(close_value) OVER (PARTITION BY pool_address, asset ORDER BY date) AS prev_close FROM c)
SELECT pool_address, asset, date, prev_date, CAST(date_diff('day', prev_date, date) AS INTEGER) AS gap_days,
       close_value / prev_close - 1 AS growth,
       POWER(close_value / prev_close, 365.0 / date_diff('day', prev_date, date)) - 1 AS annual_rate
FROM s WHERE prev_date IS NOT NULL
"""


def accumulator_match_counts_sql(cfg) -> str:
    return f"""
WITH pe AS (SELECT date, pool_address, collateral_token AS asset, COUNT(*) AS n FROM ({position_events_sql(cfg)}) GROUP BY 1, 2, 3),
acc AS (SELECT date, pool_address, asset, COUNT(*) AS n FROM ({accumulator_events_sql(cfg)}) GROUP BY 1, 2, 3)
SELECT pe.date, pe.pool_address, pe.asset, pe.n AS position_events, CAST(coalesce(acc.n, 0) AS BIGINT) AS accumulator_events,
       CAST(pe.n * greatest(coalesce(acc.n, 0), 1) AS BIGINT) AS joined_rows
FROM pe LEFT JOIN acc ON acc.date = pe.date AND acc.pool_address = pe.pool_address AND acc.asset = pe.asset
"""


def _users(cfg) -> str:
    return f"""
SELECT CAST(block_time AS DATE) AS date, block_time, keys[5] AS "user",
       keys[1] = unhex('{cfg.liquidation_selector.hex()}') AS is_liquidation
FROM chain_events
WHERE from_address IN ({binlist(cfg.lending_contracts)}) AND keys[1] IN ({binlist(cfg.lending_selectors)}) AND keys[5] IS NOT NULL
"""


def daily_active_users_sql(cfg) -> str:
    return f"""
SELECT date, COUNT(DISTINCT "user") AS active_users,
       COUNT(DISTINCT "user") FILTER (WHERE is_liquidation) AS liquidated_users
FROM ({_users(cfg)}) GROUP BY 1
"""


def new_users_daily_sql(cfg) -> str:
    return f"""
WITH f AS (SELECT "user", CAST(MIN(block_time) AS DATE) AS date FROM ({_users(cfg)}) GROUP BY 1),
d AS (SELECT date, COUNT(*) AS new_users FROM f GROUP BY 1)
SELECT date, new_users, CAST(SUM(new_users) OVER (ORDER BY date) AS BIGINT) AS cumulative_users FROM d
"""


def user_retention_weekly_sql(cfg) -> str:
    return f"""
WITH a AS (SELECT DISTINCT "user", CAST(date_trunc('week', date) AS DATE) AS week FROM ({_users(cfg)})),
c AS (SELECT "user", MIN(week) AS cohort_week FROM a GROUP BY 1),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, a.week) / 7 AS INTEGER) AS week_offset,
       ANY_VALUE(s.cohort_size) AS cohort_size, COUNT(*) AS active_users,
       COUNT(*) / ANY_VALUE(s.cohort_size) AS retention
FROM a JOIN c USING ("user") JOIN s ON s.cohort_week = c.cohort_week
GROUP BY 1, 2
"""


def unpriced_token_report_sql(cfg) -> str:
    return f"""
WITH ev AS ({_lending(cfg)}),
used AS (SELECT DISTINCT date, transaction_hash, event_index, collateral_token AS token FROM ev WHERE collateral_token IS NOT NULL
         UNION SELECT DISTINCT date, transaction_hash, event_index, debt_token FROM ev WHERE debt_token IS NOT NULL)
SELECT date, token, COUNT(*) AS events,
       token IN (SELECT contract_address FROM token_prices) AS has_any_price
FROM used u
WHERE NOT EXISTS (SELECT 1 FROM token_prices p WHERE p.day = u.date AND p.contract_address = u.token)
GROUP BY 1, 2
"""


def liquidation_feed_sql(cfg) -> str:
    return f"""
WITH liq AS ({liquidation_events_sql(cfg)}),
s AS (SELECT transaction_hash, MIN(sender_address) AS sender_address FROM chain_transactions GROUP BY 1)
SELECT l.transaction_hash, l.event_index, l.block_time, l.pool_address, l.pool_name, l.collateral_token, l.debt_token,
       l."user", l.liquidator, l.collateral_amount, l.debt_amount, l.bad_debt, l.valid, s.sender_address
FROM liq l LEFT JOIN s ON s.transaction_hash = l.transaction_hash
"""


def pool_utilisation_daily_sql(cfg) -> str:
    return f"""
WITH f AS (SELECT * FROM ({_flows(cfg)}) WHERE pool_address IS NOT NULL),
d AS (SELECT pool_address, token, date,
             SUM(coalesce(deposited, 0) - coalesce(withdrawn, 0)) AS c,
             SUM(coalesce(borrowed, 0) - coalesce(repaid, 0)) AS dd
      FROM f GROUP BY 1, 2, 3),
r AS (SELECT pool_address, token, date,
             CAST(SUM(c) OVER (PARTITION BY pool_address, token ORDER BY date) AS DECIMAL(38,0)) AS collateral_balance,
             CAST(SUM(dd) OVER (PARTITION BY pool_address, token ORDER BY date) AS DECIMAL(38,0)) AS debt_balance
      FROM d)
SELECT *, CASE WHEN collateral_balance > 0 THEN CAST(debt_balance AS DOUBLE) / CAST(collateral_balance AS DOUBLE) END AS utilisation
FROM r
"""
