"""Predict an envelope's route with naive Bayes over the types and words of its inner events.

The model is a table of per-token weights, built with one aggregation and applied with one join, so the
vocabulary size does not need to be capped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import to_utc
from millrace.model import MESSAGE_ID_COLUMNS, Names, topic_names
from millrace.operators.envelopes import decode
from millrace.operators.subscriptions import select_partitions
from millrace.plans.lookup import hash_salt, lookup_join
from millrace.session import checkpoint

# Pseudo-count that smooths each token's route distribution towards the prior.
PRIOR_STRENGTH = 20.0

# Tokens are inner event types and alphabetic words. Words containing digits are ids and carry no signal.
_TOKENS = r"""array_distinct(concat(
    transform(events, e -> ':' || e.event_type),
    regexp_extract_all(array_join(events.msg, ' '), r'(?<![\p{L}_0-9])[\p{L}_]++(?![0-9])', 0)))"""


def tokenise_messages(log: DataFrame, topics: Names) -> DataFrame:
    """Return the id columns, ``ts``, ``route`` and ``tokens`` of each message in ``topics`` that has inner events."""
    messages = (
        select_partitions(log, topics)
        .select(*MESSAGE_ID_COLUMNS, "ts", "payload")
        .distinct()
    )
    return (
        decode(messages)
        .filter("n_events > 0")
        .selectExpr(*MESSAGE_ID_COLUMNS, "ts", "route", f"{_TOKENS} AS tokens")
    )


def with_predicted_route(
    df: DataFrame, training_df: DataFrame, routes: Sequence[str]
) -> DataFrame:
    """Fit on ``training_df`` and replace ``tokens`` in ``df`` with ``predicted_route``. Ties go to the route that sorts first."""
    routes = sorted(routes)
    counts = [F.count_if(F.col("route") == route) for route in routes]
    totals = training_df.agg(*counts).first()
    priors = [(total + 1) / (sum(totals) + len(routes)) for total in totals]
    log_lifts = [
        F.log((count / prior + PRIOR_STRENGTH) / (F.count("*") + PRIOR_STRENGTH))
        for count, prior in zip(counts, priors)
    ]
    token_occurrences = training_df.selectExpr("route", "explode(tokens) AS token")
    weights = token_occurrences.groupBy("token").agg(F.array(*log_lifts).alias("lifts"))
    group_columns = [name for name in df.columns if name != "tokens"]
    scores_sql = ", ".join(
        f"ln({prior!r}D) + coalesce(sum(lifts[{index}]), 0)"
        for index, prior in enumerate(priors)
    )
    best_route = F.element_at(
        F.lit(routes), F.expr("int(array_position(scores, array_max(scores)))")
    )
    return (
        df.selectExpr(*group_columns, "explode(tokens) AS token")
        .transform(lookup_join, weights, ["token"], hash_salt("msg_offset"), "left")
        .groupBy(group_columns)
        .agg(F.expr(f"array({scores_sql}) AS scores"))
        .select(*group_columns, best_route.alias("predicted_route"))
    )


def predict_routes(
    log: DataFrame, topics: Names, test_start: str | datetime
) -> DataFrame:
    """Predict routes for ``unrouted`` envelopes and for a held-out ``test`` set of routed ones from ``test_start`` on."""
    routes = topic_names(topics)
    is_unrouted = ~F.col("route").isin(routes)
    is_held_out = F.col("ts") >= to_utc(test_start)
    subset = (
        F.when(is_unrouted, "unrouted").when(is_held_out, "test").otherwise("training")
    )
    messages = checkpoint(
        tokenise_messages(log, topics).select(
            *MESSAGE_ID_COLUMNS, subset.alias("subset"), "route", "tokens"
        )
    )
    return with_predicted_route(
        messages.filter("subset <> 'training'"),
        messages.filter("subset = 'training'"),
        routes,
    )
