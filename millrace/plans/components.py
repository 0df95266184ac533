"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.plans.lookup import hash_salt, is_broadcastable, join_stored_lookup
from millrace.session import write_scratch_table

EDGES_PER_TASK = 500_000


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compute_contraction_labels(edges: DataFrame, step: int) -> DataFrame:
    """Label each node with the ID that has the lowest hash in this step among itself and its neighbours.

    The first step compares raw IDs, which contracts every star centred on its lowest node. Every third step
    excludes a node's own ID, which assigns all leaves of a hub to that hub at once.
    """
    pairs = ["a, b", "b, a"] if step % 3 == 1 else ["a, b", "b, a", "a, a", "b, b"]
    candidates = edges.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (node, name)"
    )
    min_label_sql = (
        f"min(struct(xxhash64({step}, name), name)).name" if step else "min(name)"
    )
    return candidates.groupBy("node").agg(F.expr(f"{min_label_sql} AS component"))


def _compute_local_components(edges: DataFrame) -> DataFrame:
    """Compute the components of a graph known to be small in a single task, using hooking and pointer jumping."""

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = pa.Table.from_batches(batches)
        nodes = pa.concat_arrays(
            graph["a"].chunks + graph["b"].chunks
        ).dictionary_encode()
        endpoints = nodes.indices.to_numpy().reshape(2, -1)
        roots = np.arange(len(nodes.dictionary))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield pa.record_batch(
            [nodes.dictionary, nodes.dictionary.take(roots)], ["a", "b"]
        )

    return (
        edges.coalesce(1)
        .mapInArrow(find_components, edges.schema)
        .toDF("node", "component")
    )


def _materialize(df: DataFrame, n_edges: int) -> DataFrame:
    """Write ``df`` to a scratch table, coalescing a contracted graph to one wave of tasks to avoid many small files."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return write_scratch_table(df.coalesce(max(parallelism, n_edges // EDGES_PER_TASK)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another node by an edge ``(a, b)``.

    Each step merges nodes that receive the same label. This shrinks the graph by a constant factor, so even a long
    chain converges in a few steps. Labels are computed with a plain ``min`` and applied with a salted join, so
    high-degree nodes do not cause skew. Once a step leaves few enough edges to broadcast, a single task processes
    the rest. ``component`` is an arbitrary node of the component.
    """
    edges = write_scratch_table(_normalize_edges(edges))
    label_history: list[tuple[DataFrame, int]] = []
    while n_edges := edges.count():
        if label_history and is_broadcastable(edges):
            label_history.append(
                (write_scratch_table(_compute_local_components(edges)), n_edges)
            )
            break
        labels = _materialize(
            _compute_contraction_labels(edges, step=len(label_history)), n_edges
        )
        label_history.append((labels, n_edges))
        relabeled = join_stored_lookup(
            edges, labels.toDF("a", "new_a"), ["a"], hash_salt("b")
        )
        relabeled = join_stored_lookup(
            relabeled, labels.toDF("b", "new_b"), ["b"], hash_salt("a")
        )
        edges = _materialize(
            _normalize_edges(relabeled.selectExpr("new_a AS a", "new_b AS b")), n_edges
        )

    if not label_history:
        return edges.toDF("node", "component")
    components, _ = label_history.pop()
    for labels, n_edges in reversed(label_history):
        resolved = join_stored_lookup(
            labels,
            components.toDF("component", "final"),
            ["component"],
            hash_salt("node"),
            "left",
        )
        components = _materialize(
            resolved.selectExpr("node", "coalesce(final, component) AS component"),
            n_edges,
        )
    return components
