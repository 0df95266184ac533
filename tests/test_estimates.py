"""Tests that compare approximate aggregations with exact results and evaluate models on holdout data."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from millrace.functions.times import to_utc
from millrace.jobs import fetches, health
from millrace.model import EVENT_TOPICS
from millrace.operators import capacity, classifier, traffic
from millrace.sources.tables import read_table
from tests import wire
from tests.building import at, create_df, message, collect_sorted_rows
from tests.comparing import ReferenceDatabase

HOLDOUT_PREDICATE = "ts >= TIMESTAMPTZ '2025-03-01 12:00:00+00'"


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def exact(tables):
    database = ReferenceDatabase(tables)
    return lambda sql: [tuple(row.values()) for row in database.query(sql).to_pylist()]


def assert_quantiles(
    estimates: list[int], probabilities: list[float], values: list[int]
) -> None:
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert np.mean(np.array(values) < estimate) <= probability + 0.005
        assert np.mean(np.array(values) <= estimate) >= probability - 0.005


def test_approx_distinct_keys_are_within_five_percent(spark, tables, exact):
    exact_counts = exact("""SELECT topic, day, count(*), count(DISTINCT msg_key)
        FROM (SELECT *, unnest([replace(hour_label[:10], '/', '-'), 'all']) AS day FROM messages)
        WHERE msg_key IS NOT NULL GROUP BY ALL ORDER BY ALL""")
    estimates = collect_sorted_rows(health.approx_distinct_keys(spark, tables))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_counts]
    assert all(
        abs(actual[3] - expected[3]) <= max(2, 0.05 * expected[3])
        for actual, expected in zip(estimates, exact_counts)
    )


def test_distinct_key_estimates_count_empty_keys_and_exclude_nulls(spark):
    log_df = create_df(
        spark,
        "message_log",
        [message(1, msg_key=b""), message(2, msg_key=b"", ts=None), message(3)],
    )
    estimates = collect_sorted_rows(
        capacity.distinct_key_estimates(log_df),
        "day_label",
        "n_messages",
        "approx_keys",
    )
    assert estimates == [("2025-02-28", 1, 1), ("all", 2, 1), ("unknown", 1, 1)]


def test_payload_size_quantile_rank_error_is_within_half_percent(spark, tables, exact):
    sizes_by_topic = dict(
        exact(
            "SELECT topic, list(size) FROM messages WHERE payload IS NOT NULL GROUP BY ALL"
        )
    )
    report_rows = collect_sorted_rows(health.payload_size_quantiles(spark, tables))
    assert [row[0] for row in report_rows] == sorted(sizes_by_topic)
    for topic, n_messages, max_bytes, n_oversize, *estimates in report_rows:
        sizes = sizes_by_topic[topic]
        assert (n_messages, max_bytes, n_oversize) == (
            len(sizes),
            max(sizes),
            sum(size > 800_000 for size in sizes),
        )
        assert_quantiles(estimates, [0.5, 0.9, 0.99], sizes)


def test_delivery_latency_quantile_rank_error_is_within_half_percent(
    spark, tables, exact
):
    exact_rows = exact("""SELECT client_id, topic, list(latency) FROM (
            SELECT client_id, topic, partition_id, msg_offset, min(epoch_us(fetched_at) - epoch_us(ts)) AS latency
            FROM deliveries JOIN messages USING (topic, partition_id, msg_offset) WHERE ts IS NOT NULL GROUP BY ALL)
        GROUP BY ALL ORDER BY ALL""")
    for actual, (*group_key, latencies) in zip(
        collect_sorted_rows(fetches.delivery_latency_quantiles(spark, tables)),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == (*group_key, len(latencies))
        assert_quantiles(actual[3:], [0.5, 0.95, 0.99], latencies)


def test_forecast_beats_mean_baseline_without_data_leakage(spark, tables, exact):
    report_df = health.traffic_forecast(spark, tables)
    error_exprs = [
        f"sum(abs({name}_messages - actual_messages))"
        for name in ("predicted", "baseline")
    ]
    ((n_rows, n_messages, forecast_error, baseline_error),) = collect_sorted_rows(
        report_df, "count(*)", "sum(actual_messages)", *error_exprs
    )
    holdout_filter = f"topic IN (FROM event_topics) AND {HOLDOUT_PREDICATE} AND hour_label < '2025/03/02'"
    assert [(n_rows, n_messages)] == exact(
        f"SELECT 60, count(*) FROM messages WHERE {holdout_filter}"
    )
    assert forecast_error <= 0.5 * baseline_error

    log_df = read_table(spark, tables, "message_log")
    train_only_forecast_df = traffic.forecast_traffic(
        log_df.filter(log_df.ts < to_utc("2025-03-01 12:00")),
        EVENT_TOPICS,
        "2025-02-28",
        36,
        12,
    )
    columns = ["topic", "hour_start", "baseline_messages", "predicted_messages"]
    assert collect_sorted_rows(train_only_forecast_df, *columns) == collect_sorted_rows(
        report_df, *columns
    )


def test_forecast_is_zero_for_empty_topic(spark):
    report_df = traffic.forecast_traffic(
        create_df(spark, "message_log", []), ["quiet"], "2025-02-28", 36, 2
    )
    assert (
        collect_sorted_rows(
            report_df, "actual_messages", "baseline_messages", "predicted_messages"
        )
        == [(0, 0.0, 0.0)] * 2
    )


def test_flags_injected_anomalies_but_not_daily_seasonality(spark):
    rng = random.Random(4)
    messages = [message(-1, ts=at(days=-20_000)), message(-2, ts=None)]
    responses = []
    for hour in range(72):
        mean_volume = 60 + 40 * math.sin(2 * math.pi * hour / 24)
        for _ in range(
            {10: 0, 30: 400}.get(hour, int(rng.gauss(mean_volume, mean_volume**0.5)))
        ):
            size = rng.randrange(100, 300) * (8 if hour == 50 else 1)
            messages.append(
                message(len(messages), payload=b"x" * size, ts=at(hours=hour))
            )
        for _ in range(40):
            error_code = int(rng.random() < (0.8 if hour == 60 else 0.03))
            responses.append(
                (
                    len(responses),
                    "c",
                    "view-event",
                    0,
                    0,
                    None,
                    error_code,
                    None,
                    None,
                    at(hours=hour),
                )
            )
    scores_df = traffic.compute_anomaly_scores(
        create_df(spark, "message_log", messages),
        create_df(spark, "fetch_responses", responses),
    )
    hour_index_expr = f"(unix_seconds(hour_start) - {at().timestamp()}) div 3600"
    rows = collect_sorted_rows(
        scores_df, hour_index_expr, "metric", "score > 0", "is_anomaly"
    )
    # Every hour has every metric, except that the empty hour lacks payload size and the outlier timestamp's hour has only that.
    hour_metric_pairs = {
        (hour, metric)
        for hour in range(72)
        for metric in ("messages", "payload_bytes", "error_rate")
    }
    assert [row[:2] for row in rows] == sorted(
        hour_metric_pairs ^ {(10, "payload_bytes"), (-480_000, "payload_bytes")}
    )
    assert [row[:3] for row in rows if row[3]] == [
        (10, "messages", False),
        (30, "messages", True),
        (50, "payload_bytes", True),
        (60, "error_rate", True),
    ]


@pytest.mark.parametrize(
    ("outage", "trickle"),
    [(range(114, 120), 1), (range(48, 72), 1), (range(6), 1), (range(114, 120), 0)],
)
def test_flags_full_day_outage_and_outages_at_log_boundaries(spark, outage, trickle):
    hours = [
        hour for hour in range(120) for _ in range(trickle if hour in outage else 60)
    ]
    hours[100], hours[200] = -480_000, -30
    log_df = create_df(
        spark,
        "message_log",
        [message(offset, ts=at(hours=hour)) for offset, hour in enumerate(hours)],
    )
    empty_fetches = (
        [(1, "c", "view-event", 0, 0, [], 0, None, None, at(hours=119))]
        if trickle == 0
        else []
    )
    volume_scores_df = traffic.compute_anomaly_scores(
        log_df, create_df(spark, "fetch_responses", empty_fetches)
    ).filter("metric = 'messages'")
    assert collect_sorted_rows(volume_scores_df, "hour_start", "is_anomaly") == [
        (at(hours=hour), hour in outage) for hour in range(120)
    ]


def test_classifier_beats_first_event_type_baseline(spark, tables, exact):
    ((n_test, baseline_accuracy),) = exact(f"""WITH labelled AS (
            SELECT route, items[1].event_type AS type, {HOLDOUT_PREDICATE} AS test FROM routed WHERE n_events > 0),
        guesses AS (SELECT type, mode(route) AS guess FROM labelled WHERE test IS NOT TRUE GROUP BY ALL)
        SELECT count(*), count(*) FILTER (route = guess) / count(*)
        FROM labelled LEFT JOIN guesses USING (type) WHERE test""")
    ((n_unrouted,),) = exact(
        "SELECT count(*) FROM subscribed WHERE n_events > 0 AND NOT is_routed"
    )
    rows = collect_sorted_rows(
        health.route_classifier(spark, tables), "subset", "route", "predicted_route"
    )
    is_correct = [
        route == predicted for subset, route, predicted in rows if subset == "test"
    ]
    assert (len(is_correct), len(rows)) == (n_test, n_test + n_unrouted)
    assert {predicted for *_, predicted in rows} <= set(EVENT_TOPICS)
    assert np.mean(is_correct) >= baseline_accuracy + 0.05


def test_classifier_predicts_most_frequent_route_for_unseen_features(spark):
    training_messages = [message(offset, "search-event") for offset in range(3)] + [
        message(3)
    ]
    unseen_message = message(4, payload=wire.envelope("unlisted", [("never seen", "")]))
    log_df = create_df(spark, "message_log", [*training_messages, unseen_message])
    predictions_df = classifier.predict_routes(log_df, EVENT_TOPICS, "2030-01-01")
    assert collect_sorted_rows(
        predictions_df, "msg_offset", "subset", "predicted_route"
    ) == [(4, "unrouted", "search-event")]
