"""The scheduled refresh: balances stored, merged into the mart, tested, and restated days logged.

Everything lives under one location from run to run: the stored balances
(``balances``), the mart (``mart``), the changes that each run made per day
(``restated``) and the results of the column tests (``tests``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.joins import null_safe_condition
from ledgerflow.operators.quality import column_tests
from ledgerflow.plans.mart import MART_NOT_NULL, MartReport, balances_mart, build_balances_mart
from ledgerflow.schemas import BALANCES_MART, BALANCES_MART_KEY, DAILY_USER_BALANCES, MART_TESTS, RESTATED_DAYS
from ledgerflow.sources.sinks import read_partitioned, save_result, saved_result

#: The figures by which a stored mart row counts as changed.
COMPARED = ("amount_deposited", "amount_borrowed")


def restated_days(mart_rows: DataFrame, stored: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Per date, how many of ``mart_rows`` are new to the ``stored`` mart, differ from their row there, or equal it.

    Rows are matched on the mart key, NULL with NULL. The comparison reads only
    keys and the amounts in ``COMPARED``.
    """
    columns = [*BALANCES_MART_KEY, *COMPARED]
    new, old = mart_rows.select(*columns), stored.select(*columns).withColumn("known", F.lit(True))
    both = new.join(old, null_safe_condition(new, old, BALANCES_MART_KEY), "left")
    same = F.lit(True)
    for c in COMPARED:
        same = same & new[c].eqNullSafe(old[c])
    known = F.col("known").isNotNull()
    return both.groupBy(new["date"]).agg(
        F.count_if(~known).alias("inserted"), F.count_if(known & ~same).alias("changed"), F.count_if(known & same).alias("unchanged")
    ).select(F.lit(run_time).cast("timestamp_ntz").alias("run_time"), "date", "inserted", "changed", "unchanged")


def refresh_mart(spark: SparkSession, daily: DataFrame, location: str, run_time: dt.datetime) -> MartReport:
    """Bring the mart under ``location`` up to date with the daily balances ``daily``.

    The balances are computed once and stored; mart rows are built from the stored
    result. What the merge will change is logged before it, so a run that stops in
    between and is repeated logs the same days again. The declared not-null tests
    run on the merged table; failures are logged and do not undo the merge.
    """
    base = location.rstrip("/")
    mart = f"{base}/mart"
    save_result(daily, f"{base}/balances", partition_col="date")
    balances = saved_result(spark, f"{base}/balances", DAILY_USER_BALANCES)
    changes = restated_days(balances_mart(balances, run_time), read_partitioned(spark, mart, BALANCES_MART), run_time)
    changes.coalesce(1).write.mode("append").parquet(f"{base}/restated")
    report = build_balances_mart(spark, balances, mart, run_time)
    tests = column_tests(spark, "mart", read_partitioned(spark, mart, BALANCES_MART), list(MART_NOT_NULL))
    tests.select(F.lit(run_time).cast("timestamp_ntz").alias("run_time"), "*").coalesce(1).write.mode("append").parquet(f"{base}/tests")
    return report


def read_restated_days(spark: SparkSession, location: str) -> DataFrame:
    """The log of restated days of all runs at ``location``."""
    return read_partitioned(spark, f"{location.rstrip('/')}/restated", RESTATED_DAYS)


def read_mart_tests(spark: SparkSession, location: str) -> DataFrame:
    """The results of the column tests of all runs at ``location``."""
    return read_partitioned(spark, f"{location.rstrip('/')}/tests", MART_TESTS)
