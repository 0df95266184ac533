"""Read a subscription from live brokers through Spark's Kafka connector, which handles leader changes itself."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.model import PARTITION_KEY, Subscription, topic_names
from millrace.session import get_shuffle_partitions
from millrace.sources.tables import Pace

# The connector's sentinel for the earliest offset in startingOffsets.
EARLIEST = -2
MESSAGES_PER_TASK = 500_000

_RANGES_SCHEMA = (
    "topic string, partition_id bigint, earliest_offset bigint, log_end bigint"
)


def has_kafka_connector(spark: SparkSession) -> bool:
    return isinstance(
        getattr(spark._jvm, "org.apache.spark.sql.kafka010.KafkaSourceProvider"),
        JavaClass,
    )


def format_bootstrap_servers(subscription: Subscription) -> str:
    hosts = filter(None, map(str.strip, subscription.brokers.split(",")))
    return ",".join(f"{host}:{subscription.broker_port}" for host in hosts)


def build_source_options(
    subscription: Subscription,
    start_offsets: Iterable[tuple[str, int, int]] = (),
    *,
    fail_on_loss: bool = True,
) -> dict[str, str]:
    """Build the connector options for a subscription and its (topic, partition, start offset) tuples.

    Without ``fail_on_loss``, the stream resumes at the earliest available offset if retention deletes unread messages.
    """
    topics = topic_names(subscription.topics)
    options = {
        "kafka.bootstrap.servers": format_bootstrap_servers(subscription),
        "kafka.max.partition.fetch.bytes": str(subscription.fetch_size_bytes),
        "groupIdPrefix": subscription.client_id,
        "failOnDataLoss": str(fail_on_loss).lower(),
    }
    offsets: dict[str, dict[int, int]] = defaultdict(dict)
    if subscription.partition_count is None:
        options["subscribe"] = ",".join(topics)
    else:
        partitions = list(range(subscription.partition_count))
        options["assign"] = json.dumps(dict.fromkeys(topics, partitions))
        offsets.update({topic: dict.fromkeys(partitions, EARLIEST) for topic in topics})
    for topic, partition_id, start_offset in start_offsets:
        offsets[topic][partition_id] = start_offset
    return {
        **options,
        "startingOffsets": (
            json.dumps(offsets, sort_keys=True) if offsets else "earliest"
        ),
    }


def to_message_log(records: DataFrame) -> DataFrame:
    """Map Kafka records to the ``message_log`` schema. Broker columns are null, as the connector omits them."""
    return records.selectExpr(
        "topic",
        "bigint(`partition`) AS partition_id",
        "`offset` AS msg_offset",
        "key AS msg_key",
        "value AS payload",
        "`timestamp` AS ts",
        "string(NULL) AS broker_host",
        "int(NULL) AS broker_port",
    )


class KafkaLog:
    """Needs ``org.apache.spark:spark-sql-kafka-0-10`` on the class path."""

    expires = True

    def __init__(self, spark: SparkSession, subscription: Subscription):
        if not has_kafka_connector(spark):
            raise RuntimeError(
                "reading brokers needs org.apache.spark:spark-sql-kafka-0-10 on the class path"
            )
        self._spark = spark
        self._subscription = subscription

    def ranges(self) -> DataFrame:
        kafka = self._spark._jvm.org.apache.kafka
        deserializer = "org.apache.kafka.common.serialization.ByteArrayDeserializer"
        consumer = kafka.clients.consumer.KafkaConsumer(
            {
                "bootstrap.servers": format_bootstrap_servers(self._subscription),
                "allow.auto.create.topics": "false",
                "key.deserializer": deserializer,
                "value.deserializer": deserializer,
            }
        )
        try:
            partitions = [
                kafka.common.TopicPartition(topic, info.partition())
                for topic in topic_names(self._subscription.topics)
                for info in consumer.partitionsFor(topic)
            ]
            earliest_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
            rows = [
                (tp.topic(), tp.partition(), earliest_offsets[tp], end_offsets[tp])
                for tp in partitions
            ]
        finally:
            consumer.close()
        return self._spark.createDataFrame(rows, _RANGES_SCHEMA)

    def stream(
        self,
        pace: Pace,
        start_offsets: DataFrame | None = None,
        *,
        fail_on_loss: bool = True,
    ) -> DataFrame:
        # The connector takes its starting offsets as one JSON string, with an entry per partition.
        offsets = (
            ()
            if start_offsets is None
            else start_offsets.groupBy(PARTITION_KEY)
            .agg(F.min("start_offset"))
            .toLocalIterator()
        )
        n_tasks = get_shuffle_partitions(self._spark)
        options = build_source_options(
            self._subscription, offsets, fail_on_loss=fail_on_loss
        )
        reader = self._spark.readStream.format("kafka").options(**options)
        return to_message_log(
            reader.load(
                minPartitions=n_tasks, maxOffsetsPerTrigger=n_tasks * MESSAGES_PER_TASK
            )
        )
