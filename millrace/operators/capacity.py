"""Key and payload size distributions in the message log, for sizing partitions and fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.records import key_hex, payload_bytes
from millrace.functions.times import day_label
from millrace.model import FETCH_SIZE_BYTES, MESSAGE_ID_COLUMNS, PARTITION_KEY

# 2^16 HyperLogLog registers give a standard error of 0.4%.
SKETCH_BITS = 16


def partition_loads(log: DataFrame) -> DataFrame:
    """Return each partition's load relative to its topic's mean, its distinct key count and its most frequent key."""
    key_stats = (
        log.select(*MESSAGE_ID_COLUMNS, "msg_key", payload_bytes())
        .distinct()
        .groupBy(*PARTITION_KEY, key_hex())
        .agg(F.expr("count(*) AS n"), F.expr("sum(payload_bytes) AS payload_bytes"))
    )
    partition_stats = key_stats.groupBy(PARTITION_KEY).agg(
        F.expr("sum(n) AS n_messages"),
        F.expr("sum(payload_bytes) AS payload_bytes"),
        F.expr("sum(if(key_hex IS NULL, n, 0)) AS n_unkeyed"),
        F.expr("count(key_hex) AS n_keys"),
        F.expr("min(if(key_hex IS NULL, NULL, struct(-n AS rank, key_hex))) AS top"),
    )
    return partition_stats.selectExpr(
        *PARTITION_KEY,
        "n_messages",
        "payload_bytes",
        "n_messages / avg(n_messages) OVER (PARTITION BY topic) AS load_ratio",
        "n_unkeyed",
        "n_keys",
        "top.key_hex AS top_key_hex",
        "coalesce(-top.rank, 0) AS top_key_messages",
    )


def dominant_keys(log: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the hot keys that account for at least ``min_share`` of their topic's keyed messages.

    A topic has at most ``1 / min_share`` such keys. Expressing that bound as a rank filter lets each task prune its
    other keys before the shuffle by topic.
    """
    key_counts = (
        log.filter("msg_key IS NOT NULL")
        .select(*MESSAGE_ID_COLUMNS, "msg_key")
        .distinct()
        .groupBy("topic", "msg_key")
        .count()
    )
    topic_totals = key_counts.groupBy("topic").agg(F.expr("sum(count) AS n_keyed"))
    rank_expr = (
        "row_number() OVER (PARTITION BY topic ORDER BY count DESC, msg_key) AS place"
    )
    top_keys = key_counts.selectExpr("*", rank_expr).filter(
        f"place <= {int(1 / min_share) + 1}"
    )
    return (
        top_keys.join(topic_totals, "topic")
        .filter(F.col("count") >= min_share * F.col("n_keyed"))
        .select("topic", key_hex(), "n_keyed", F.expr("count AS approx_messages"))
    )


def distinct_key_estimates(log: DataFrame) -> DataFrame:
    """Count keyed messages and estimate distinct keys per topic and day, with an ``all`` rollup across days."""
    # Hash the keys first to reduce shuffle size, and because the sketch would skip an empty key.
    daily_sketches = (
        log.filter("msg_key IS NOT NULL")
        .select(
            *MESSAGE_ID_COLUMNS, day_label(), F.expr("xxhash64(msg_key) AS key_hash")
        )
        .distinct()
        .groupBy("topic", "day_label")
        .agg(
            F.expr("count(*) AS n_messages"),
            F.hll_sketch_agg("key_hash", SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        daily_sketches.selectExpr(
            "topic",
            "explode(array(day_label, 'all')) AS day_label",
            "n_messages",
            "sketch",
        )
        .groupBy("topic", "day_label")
        .agg(
            F.expr("sum(n_messages) AS n_messages"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_keys"),
        )
    )


def payload_sizes(
    log: DataFrame, fetch_size_bytes: int = FETCH_SIZE_BYTES
) -> DataFrame:
    """Return each topic's approximate payload size quantiles and exact count of payloads exceeding the fetch size."""
    return (
        log.filter("payload IS NOT NULL")
        .select(*MESSAGE_ID_COLUMNS, payload_bytes())
        .distinct()
        .groupBy("topic")
        .agg(
            F.expr("count(*) AS n_messages"),
            F.expr("max(payload_bytes) AS max_bytes"),
            F.expr(f"count_if(payload_bytes > {fetch_size_bytes:d}) AS n_oversize"),
            F.expr(
                "percentile_approx(payload_bytes, array(0.5, 0.9, 0.99), 2000) AS sizes"
            ),
        )
        .selectExpr(
            "* EXCEPT (sizes)",
            "sizes[0] AS p50_bytes",
            "sizes[1] AS p90_bytes",
            "sizes[2] AS p99_bytes",
        )
    )
