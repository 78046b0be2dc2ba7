"""Liquidation risk: score each active lending user's chance of liquidation within the next week.

A user-day panel is built from the lending events (one row per day a user
was active, never a user x calendar grid):

* priced running collateral and debt: per-token running balances of the
  user's signed flows, valued at the latest known price in whole tokens;
* leverage (debt value over collateral value), the day's event counts by
  kind, transactions the user sent, days since the first event and earlier
  liquidations of the user.

The label is whether the user is liquidated within the next ``horizon`` days.
A logistic regression (Spark MLlib, trained in a distributed pass) learns
from the days whose label window lies inside the log, and the latest active
day of each user active in the final ``horizon`` days is scored. The fitted
coefficients are applied as a Column expression, so scoring is an ordinary
projection inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_CONFIG, ProtocolConfig
from ledgerflow.functions.words import scale_by_decimals
from ledgerflow.plans.activity import fill_forward, signed_deltas, lending_event_rows

FEATURES = [
    "log_collateral_value", "log_debt_value", "debt_share", "events", "withdrawals", "borrows",
    "sent_transactions", "days_active", "past_liquidations",
]


def _prices_by_day(prices: DataFrame, start, end) -> DataFrame:
    """Latest known mean price and decimals per token for every day in [start, end]."""
    daily = prices.where(F.col("price").isNotNull()).groupBy(
        F.col("contract_address").alias("token"), F.col("day").alias("date")
    ).agg(F.avg("price").alias("price"), F.max("decimals").alias("decimals"))
    return fill_forward(daily, "token", "date", ["price", "decimals"], start, end)


def user_day_panel(events: DataFrame, transactions: DataFrame, prices: DataFrame, cfg: ProtocolConfig = DEFAULT_CONFIG,
                   horizon: int = 7) -> DataFrame:
    """One row per (user, active day) with features and the liquidation label."""
    ev = lending_event_rows(events, cfg).where(F.col("user").isNotNull())
    bounds = ev.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds.lo is None:
        raise ValueError("no lending events")
    is_liq = F.col("selector") == F.lit(cfg.liquidation_selector)
    activity = ev.groupBy("user", "date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("collateral_sign") == 1).alias("withdrawals"),
        F.count_if((F.col("debt_sign") == 0) & (F.col("debt_amount") > 0)).alias("borrows"),
        F.count_if(is_liq).alias("liquidations_today"),
    )
    # Running per-token balances at each active day, valued at the latest price.
    deltas = signed_deltas(ev).groupBy("user", "token", "date").agg(
        F.sum("collateral_delta").alias("dc"), F.sum("debt_delta").alias("dd")
    )
    w_tok = Window.partitionBy("user", "token").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    balances = deltas.select(
        "user", "token", "date",
        F.sum("dc").over(w_tok).alias("collateral"), F.sum("dd").over(w_tok).alias("debt"),
    )
    px = _prices_by_day(prices, bounds.lo, bounds.hi).withColumnRenamed("token", "px_token").withColumnRenamed("date", "px_date")
    valued = balances.join(px, (balances["token"] == px["px_token"]) & (balances["date"] == px["px_date"]), "left")
    value = lambda c: F.greatest(F.coalesce(scale_by_decimals(c, "decimals") * F.col("price"), F.lit(0.0)), F.lit(0.0))
    worth = valued.groupBy("user", "date").agg(
        F.sum(value("collateral")).alias("collateral_value"), F.sum(value("debt")).alias("debt_value")
    )
    sent = transactions.groupBy(F.col("sender_address").alias("s_user"), F.to_date("block_time").alias("s_date")).agg(
        F.count(F.lit(1)).alias("sent_transactions")
    )
    panel = activity.join(worth, ["user", "date"], "left")
    panel = panel.join(sent, (panel["user"] == sent["s_user"]) & (panel["date"] == sent["s_date"]), "left").drop("s_user", "s_date")
    w_user = Window.partitionBy("user").orderBy("date")
    after = w_user.rowsBetween(1, Window.unboundedFollowing)
    panel = panel.select(
        "*",
        F.min(F.when(F.col("liquidations_today") > 0, F.col("date"))).over(after).alias("next_liquidation"),
        F.date_diff("date", F.min("date").over(Window.partitionBy("user"))).alias("days_active"),
        (F.sum("liquidations_today").over(w_user.rowsBetween(Window.unboundedPreceding, -1))).alias("past_liquidations"),
    )
    label = (F.col("next_liquidation").isNotNull() & (F.date_diff("next_liquidation", "date") <= horizon)).cast("double")
    collateral = F.greatest(F.coalesce("collateral_value", F.lit(0.0)), F.lit(0.0))
    debt = F.greatest(F.coalesce("debt_value", F.lit(0.0)), F.lit(0.0))
    # Debt over collateral; infinite for debt without any collateral. The model reads the bounded share instead.
    leverage = F.when(debt == 0, 0.0).otherwise(F.coalesce(F.try_divide(debt, collateral), F.lit(float("inf"))))
    return panel.select(
        "user", "date",
        F.coalesce("collateral_value", F.lit(0.0)).alias("collateral_value"),
        F.coalesce("debt_value", F.lit(0.0)).alias("debt_value"),
        F.log1p(F.coalesce("collateral_value", F.lit(0.0))).alias("log_collateral_value"),
        F.log1p(F.coalesce("debt_value", F.lit(0.0))).alias("log_debt_value"),
        leverage.alias("leverage"),
        F.coalesce(F.try_divide(debt, debt + collateral), F.lit(0.0)).alias("debt_share"),
        F.col("events").cast("double"), F.col("withdrawals").cast("double"), F.col("borrows").cast("double"),
        F.coalesce("sent_transactions", F.lit(0)).cast("double").alias("sent_transactions"),
        F.col("days_active").cast("double"),
        F.coalesce("past_liquidations", F.lit(0)).cast("double").alias("past_liquidations"),
        label.alias("label"),
        F.lit(str(bounds.hi)).cast("date").alias("_last_day"),
    )


@dataclass(frozen=True)
class RiskModel:
    """A fitted logistic regression, kept as plain numbers: per-feature mean, scale and weight."""

    means: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...]
    intercept: float
    held_out_auc: float | None = None

    def score(self):
        """The liquidation probability as a Column expression over the feature columns."""
        z = F.lit(self.intercept)
        for name, m, sd, wgt in zip(FEATURES, self.means, self.scales, self.weights):
            if sd > 0:
                z = z + F.lit(wgt) * (F.col(name) - F.lit(m)) / F.lit(sd)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def fit_risk_model(train: DataFrame) -> RiskModel:
    """Fit the scaler and the logistic regression (distributed) and keep their coefficients."""
    fitted = _pipeline().fit(train)
    scaler, lr = fitted.stages[1], fitted.stages[2]
    return RiskModel(
        means=tuple(float(v) for v in scaler.mean.toArray()),
        scales=tuple(float(v) for v in scaler.std.toArray()),
        weights=tuple(float(v) for v in lr.coefficients.toArray()),
        intercept=float(lr.intercept),
    )


def binned_auc(scored: DataFrame, score: str = "score", label: str = "label", bins: int = 10_000) -> float | None:
    """Area under the ROC curve from a score histogram (one small row per occupied bin).

    Scores in the same bin count as ties, so the result is exact up to the
    bin width.
    """
    hist = (
        scored.groupBy(F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).alias("bin"))
        .agg(F.sum(F.col(label)).alias("pos"), F.sum(F.lit(1.0) - F.col(label)).alias("neg"))
        .collect()
    )
    total_pos = sum(r.pos for r in hist)
    total_neg = sum(r.neg for r in hist)
    if total_pos == 0 or total_neg == 0:
        return None
    area, neg_below = 0.0, 0.0
    for r in sorted(hist, key=lambda r: r.bin):
        area += r.pos * (neg_below + r.neg / 2.0)
        neg_below += r.neg
    return area / (total_pos * total_neg)


def train_risk_model(panel: DataFrame, horizon: int = 7, holdout_days: int = 14) -> RiskModel:
    """Fit on days with a complete label window; report AUC on the last ``holdout_days`` of them."""
    labelled = panel.where(F.date_diff("_last_day", "date") >= horizon)
    cut = F.date_sub("_last_day", horizon + holdout_days)
    train, test = labelled.where(F.col("date") <= cut), labelled.where(F.col("date") > cut)
    first = fit_risk_model(train)
    auc = binned_auc(test.select(first.score().alias("score"), "label"))
    final = fit_risk_model(labelled)
    return RiskModel(final.means, final.scales, final.weights, final.intercept, auc)


def score_active_users(panel: DataFrame, model: RiskModel, horizon: int = 7) -> DataFrame:
    """Latest active day of every user active in the final ``horizon`` days, with its risk score."""
    recent = panel.where(F.date_diff("_last_day", "date") < horizon)
    latest = recent.withColumn("_rn", F.row_number().over(Window.partitionBy("user").orderBy(F.col("date").desc())))
    latest = latest.where(F.col("_rn") == 1).drop("_rn")
    return latest.select(
        "user",
        F.col("date").alias("as_of"),
        "collateral_value",
        "debt_value",
        "leverage",
        model.score().alias("risk_score"),
    )


def liquidation_risk_model(events: DataFrame, transactions: DataFrame, prices: DataFrame,
                           cfg: ProtocolConfig = DEFAULT_CONFIG, horizon: int = 7) -> DataFrame:
    """Train on past liquidations and score active users (see the module docstring)."""
    panel = user_day_panel(events, transactions, prices, cfg, horizon).checkpoint(eager=True)
    model = train_risk_model(panel, horizon)
    return score_active_users(panel, model, horizon)
