"""Traffic forecasting and hourly anomaly detection based on daily seasonality.

Spark aggregates the log by hour. Each model is fitted on one row per hour for a single topic or partition, so
its input size depends on the length of the period rather than on traffic volume.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from millrace.functions.records import payload_bytes
from millrace.functions.times import (
    HOUR,
    explode_hours,
    hour_number,
    hour_start,
    interval_no,
)
from millrace.model import MESSAGE_ID_COLUMNS, PARTITION_KEY, Names
from millrace.operators.subscriptions import create_names_df, select_partitions
from millrace.plans.offset_sets import build_offset_bitmap
from millrace.session import checkpoint

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HARMONICS = 2
# Scales a median absolute deviation to the standard deviation of normal noise.
MAD_TO_SIGMA = 1.4826
# Timestamps are attributed to clock skew if a full interval of this length, with no messages or fetches,
# separates them from the bulk of the log.
MAX_CLOCK_SKEW_HOURS = 31 * 24

_OVER_PARTITION = f"OVER (PARTITION BY {', '.join(PARTITION_KEY)})"


def _fit_daily_seasonality(
    hour_no: np.ndarray, counts: np.ndarray, is_training: np.ndarray
) -> np.ndarray:
    """Fit daily harmonics to the training hours, downweighting spikes and outages, and return expected counts.

    Counts are square-root transformed before fitting to stabilize their variance.
    """
    angles = 2 * np.pi / 24 * np.outer(hour_no % 24, np.arange(1, HARMONICS + 1))
    features = np.column_stack([np.ones(len(hour_no)), np.sin(angles), np.cos(angles)])
    ridge_penalty = np.diag([1e-9] + [0.25] * 2 * HARMONICS)
    x_train = features[is_training]
    y_train = np.sqrt(counts[is_training])
    weights = np.ones(len(y_train))
    for _ in range(10):
        coefs = np.linalg.solve(
            x_train.T @ (x_train * weights[:, None]) + ridge_penalty,
            x_train.T @ (y_train * weights),
        )
        residuals = y_train - x_train @ coefs
        sigma = max(MAD_TO_SIGMA * np.median(np.abs(residuals)), 0.5)
        weights = 1 / (1 + (residuals / (2.4 * sigma)) ** 2)
    return np.maximum(features @ coefs, 0) ** 2


def _with_expected_messages(
    hourly: DataFrame, keys: Sequence[str], train_before: float = np.inf
) -> DataFrame:
    def fit(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("hour_no")
        hour_no = series["hour_no"].to_numpy()
        counts = series["n_messages"].to_numpy()
        return series.assign(
            expected_messages=_fit_daily_seasonality(
                hour_no, counts, hour_no < train_before
            )
        )

    schema = StructType(
        [*hourly.schema, StructField("expected_messages", DoubleType())]
    )
    return hourly.groupBy(*keys).applyInPandas(fit, schema)


def forecast_traffic(
    log: DataFrame,
    topics: Names,
    train_from: str | datetime,
    train_hours: int,
    horizon_hours: int,
) -> DataFrame:
    """Forecast hourly message counts per topic after the training period, alongside actuals and the training mean."""
    start = hour_number(train_from)
    cutoff = start + train_hours
    end = start + train_hours + horizon_hours
    in_period = f"ts >= timestamp_seconds({start * HOUR}L) AND ts < timestamp_seconds({end * HOUR}L)"
    messages = (
        select_partitions(log, topics)
        .where(in_period)
        .withColumn("hour_no", interval_no("ts", HOUR))
    )
    hour_spine = create_names_df(log.sparkSession, topics, "topic").withColumn(
        "hour_no", explode_hours(start, end - start)
    )
    hourly = (
        build_offset_bitmap(messages, [*PARTITION_KEY, "hour_no"])
        .unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("topic", "hour_no")
        .agg(F.expr("coalesce(sum(bit_count(bits)), 0) AS n_messages"))
    )
    training_mean = (
        f"avg(if(hour_no < {cutoff}, n_messages, NULL)) OVER (PARTITION BY topic)"
    )
    return (
        _with_expected_messages(hourly, ["topic"], cutoff)
        .selectExpr("*", f"{training_mean} AS baseline_messages")
        .where(f"hour_no >= {cutoff}")
        .select(
            "topic",
            hour_start("hour_no").alias("hour_start"),
            F.expr("n_messages AS actual_messages"),
            "baseline_messages",
            F.expr("expected_messages AS predicted_messages"),
        )
    )


def _get_hour_ranges(hourly: DataFrame, hourly_fetches: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` hour to score for each partition.

    ``first`` is the hour of the partition's lowest offset, and ``last`` is the latest hour reached by any partition
    or reader. Using offsets rather than volume keeps lagging clocks from extending the period and outages from
    shortening it.
    """
    activity = hourly.unionByName(
        hourly_fetches.select("hour_no"), allowMissingColumns=True
    )
    activity = activity.withColumn(
        "span", F.expr(f"floor(hour_no / {MAX_CLOCK_SKEW_HOURS})")
    )
    volumes = dict(
        activity.groupBy("span").agg(F.expr("nvl(sum(n_messages), 0)")).collect()
    )
    low = high = max(volumes, key=lambda span: (volumes[span], span), default=0)
    while low - 1 in volumes:
        low -= 1
    while high + 1 in volumes:
        high += 1
    latest_hour_sql = "nvl(max_by(hour_no, last_offset), max(hour_no)) AS reached"
    valid_activity = activity.where(F.col("span").between(low, high))
    bounds = valid_activity.groupBy(PARTITION_KEY).agg(
        F.expr("min_by(hour_no, first_offset) AS first"), F.expr(latest_hour_sql)
    )
    last_hour = F.greatest("first", bounds.agg(F.max("reached")).scalar())
    return bounds.where("first IS NOT NULL").withColumn("last", last_hour)


def _compute_volume_deviations(hourly: DataFrame, periods: DataFrame) -> DataFrame:
    """Compare each partition's hourly message counts with its daily seasonality, including hours with no messages."""
    hour_spine = periods.selectExpr(
        *PARTITION_KEY, "explode(sequence(bigint(first), last, 1L)) AS hour_no"
    )
    counts = hour_spine.join(
        hourly.select(*hour_spine.columns, "n_messages"), hour_spine.columns, "left"
    ).fillna(0)
    return _with_expected_messages(counts, PARTITION_KEY).selectExpr(
        *hour_spine.columns,
        "'messages' AS metric",
        "double(n_messages) AS observed",
        "expected_messages AS expected",
        "2 * (sqrt(n_messages + 0.375) - sqrt(expected_messages + 0.375)) AS deviation",
    )


def _compute_size_deviations(hourly: DataFrame) -> DataFrame:
    """Compare each hour's geometric mean payload size with the partition's median across hours."""
    median_log_size = f"median(log_size) {_OVER_PARTITION}"
    return hourly.where("n_sized > 0").selectExpr(
        *PARTITION_KEY,
        "hour_no",
        "'payload_bytes' AS metric",
        "exp(log_size) AS observed",
        f"exp({median_log_size}) AS expected",
        f"sqrt(n_sized) * (log_size - {median_log_size}) AS deviation",
    )


def _compute_error_deviations(hourly_fetches: DataFrame) -> DataFrame:
    """Compare each hour's fetch error rate with the partition's overall error rate."""

    def anscombe_sql(rate_column: str) -> str:
        return (
            f"2 * sqrt(n + 0.5) * asin(sqrt((n * {rate_column} + 0.375) / (n + 0.75)))"
        )

    expected_sql = (
        f"sum(observed * n) {_OVER_PARTITION} / sum(n) {_OVER_PARTITION} AS expected"
    )
    deviation_sql = (
        f"{anscombe_sql('observed')} - {anscombe_sql('expected')} AS deviation"
    )
    return hourly_fetches.selectExpr("*", expected_sql).selectExpr(
        "* EXCEPT (n)", "'error_rate' AS metric", deviation_sql
    )


def compute_anomaly_scores(
    log: DataFrame,
    fetches: DataFrame,
    threshold: float = 4.0,
    first_hour: str | datetime | None = None,
    last_hour: str | datetime | None = None,
) -> DataFrame:
    """Compute hourly anomaly scores per partition for ``messages``, typical ``payload_bytes`` and fetch ``error_rate``.

    Each metric is compared with the partition's own baseline on a variance-stabilized scale, where random deviations
    are about 1 regardless of the hour's row count (the Anscombe transform for counts and rates). ``score`` is that
    deviation divided by the partition's robust standard deviation, and is negative below the baseline. Unusually
    low error rates are not flagged.

    Volume is scored for every hour from ``first_hour`` to ``last_hour``. These default to the hour of the partition's
    oldest message and the last hour covered by the log or the fetches.
    """
    hourly = checkpoint(
        log.where("ts IS NOT NULL")
        .select(
            *MESSAGE_ID_COLUMNS,
            interval_no("ts", HOUR).alias("hour_no"),
            payload_bytes(),
        )
        .distinct()
        .groupBy(*PARTITION_KEY, "hour_no")
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("min(msg_offset) AS first_offset"),
            F.expr("max(msg_offset) AS last_offset"),
            F.expr("count(ln(payload_bytes)) AS n_sized"),
            F.expr("avg(ln(payload_bytes)) AS log_size"),
        )
    )
    hourly_fetches = checkpoint(
        fetches.select(
            "fetch_id",
            *PARTITION_KEY,
            interval_no("fetched_at", HOUR).alias("hour_no"),
            "error_code",
        )
        .distinct()
        .groupBy(*PARTITION_KEY, "hour_no")
        .agg(F.expr("count(*) AS n"), F.expr("avg(int(error_code <> 0)) AS observed"))
    )
    overrides = {
        bound: F.lit(hour_number(hour))
        for bound, hour in (("first", first_hour), ("last", last_hour))
        if hour
    }
    periods = (
        _get_hour_ranges(hourly, hourly_fetches)
        .withColumns(overrides)
        .where("first <= last")
    )
    sigma_sql = f"{MAD_TO_SIGMA} * median(abs(deviation)) OVER (PARTITION BY {', '.join(PARTITION_KEY)}, metric)"
    return (
        _compute_volume_deviations(hourly, periods)
        .unionByName(_compute_size_deviations(hourly))
        .unionByName(_compute_error_deviations(hourly_fetches))
        .withColumns(
            {
                "hour_start": hour_start("hour_no"),
                "score": F.expr(f"deviation / greatest({sigma_sql}, 1)"),
            }
        )
        .select(*PARTITION_KEY, "hour_start", "metric", "observed", "expected", "score")
        .withColumn(
            "is_anomaly",
            F.expr("if(metric = 'error_rate', score, abs(score))") >= threshold,
        )
    )
