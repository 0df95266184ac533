"""Read and write a client's offset documents in ZooKeeper, through the Curator client that ships with Spark.

Jobs store their offsets in the ledger. This bridge imports the offsets of a reader that stored them in
ZooKeeper, and keeps its znodes in sync for tools that still read them. A client has two znodes per partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MAX_RETRIES = 5
RETRY_WAIT_MS = 1_000


class StateStore:
    """Reads and writes znodes through a started ``CuratorFramework``."""

    def __init__(self, client):
        self._client = client
        self._written: dict[str, str] = {}

    def read(self, nodes: DataFrame) -> DataFrame:
        """Read the znodes in column ``node_path`` into the ``offset_docs`` schema, skipping missing ones."""
        rows = []
        for (path,) in nodes.select("node_path").toLocalIterator():
            stat = self._client.checkExists().forPath(path)
            if stat is not None:
                content = bytes(self._client.getData().forPath(path) or b"")
                rows.append(
                    (
                        stat.getMzxid(),
                        path,
                        content.decode("utf-8", "replace"),
                        stat.getMtime(),
                    )
                )
        docs = nodes.sparkSession.createDataFrame(
            rows, "write_id bigint, node_path string, doc string, millis bigint"
        )
        return docs.selectExpr(
            "write_id", "node_path", "doc", "timestamp_millis(millis) AS written_at"
        )

    def write(self, docs: DataFrame) -> None:
        """Upsert each ``doc`` at its ``node_path``, skipping those unchanged since this instance last wrote them."""
        for path, doc in docs.select("node_path", "doc").toLocalIterator():
            if self._written.get(path) != doc:
                self._client.create().orSetData().creatingParentsIfNeeded().forPath(
                    path, doc.encode()
                )
                self._written[path] = doc


@contextmanager
def connect(spark: SparkSession, hosts: str) -> Iterator[StateStore]:
    curator = spark._jvm.org.apache.curator
    retry_policy = curator.retry.RetryNTimes(MAX_RETRIES, RETRY_WAIT_MS)
    client = curator.framework.CuratorFrameworkFactory.newClient(hosts, retry_policy)
    client.start()
    try:
        yield StateStore(client)
    finally:
        client.close()
