"""Liquidation risk: panel labels on hand-built rows, and held-out ranking quality on the bundled log."""

from __future__ import annotations

import datetime as dt

from ledgerflow.config import DEFAULT_CONFIG as CFG
from ledgerflow.plans import risk
from ledgerflow.sources.tables import read_table
from tests.builders import USER, event, frames, transaction, w
from tests.conftest import data_folder


def test_panel_labels_next_week_liquidations(spark):
    day = lambda d: dt.datetime(2024, 7, d, 12)
    other = w(4242)
    rows = [
        event(1, when=day(2)),
        event(2, when=day(12)),
        event(3, when=day(14), selector=CFG.liquidation_selector, liquidator=w(7)),
        event(4, when=day(2), user=other),
        event(5, when=day(20), user=other, selector=CFG.liquidation_selector, liquidator=w(7)),
    ]
    events, txs, prices, _ = frames(spark, rows, [transaction(i) for i in range(1, 6)])
    panel = {(bytes(r.user), r.date): r for r in risk.user_day_panel(events, txs, prices, CFG).collect()}
    assert panel[(USER, dt.date(2024, 7, 2))].label == 0.0
    assert panel[(USER, dt.date(2024, 7, 12))].label == 1.0
    assert panel[(USER, dt.date(2024, 7, 14))].past_liquidations == 0.0
    assert panel[(other, dt.date(2024, 7, 2))].label == 0.0
    assert panel[(USER, dt.date(2024, 7, 12))].collateral_value > 0


def test_scores_rank_held_out_liquidations(spark):
    f = data_folder("sf0.1")
    panel = risk.user_day_panel(read_table(spark, f, "chain_events"), read_table(spark, f, "chain_transactions"),
                                read_table(spark, f, "token_prices"), CFG).checkpoint(eager=True)
    model = risk.train_risk_model(panel)
    assert model.held_out_auc is not None and model.held_out_auc > 0.55
    scored = risk.score_active_users(panel, model).collect()
    assert scored and all(0.0 <= r.risk_score <= 1.0 for r in scored)
    assert len({bytes(r.user) for r in scored}) == len(scored)
