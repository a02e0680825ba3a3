"""Distributed connected components for graphs of any size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, posexplode

from tablehaul.input_size import estimate_input_bytes
from tablehaul.llm.arrays import rebatch_by_key
from tablehaul.llm.frames import materialize
from tablehaul.operators.skew import skew_aware_join

_POINTER_SCHEMA = "id long, group long"
_EDGES_PER_BATCH = 1 << 20
_MAX_TASKS = 1 << 20


def find_connected_components(edges: DataFrame, task_bytes: int = 8 << 20) -> DataFrame:
    """Map each non-root ``id`` to its ``group``, the smallest id in its connected component.

    ``edges`` must be materialized and have two id columns. Each iteration contracts every task's edges into stars
    and then applies one pointer-jumping step, so paths shrink by a constant factor. Pointers are partitioned by
    source id, so a huge component does not cause skew. Tasks contract more when they see more edges, so the
    first iteration reads ``task_bytes`` per task.
    """
    num_tasks = min(estimate_input_bytes(edges) // task_bytes + 1, _MAX_TASKS)
    pointers = materialize(
        edges.toDF("id", "group")
        .coalesce(num_tasks)
        .mapInArrow(_contract_edge_batches, _POINTER_SCHEMA),
        "groups",
    )
    while not _has_converged(pointers):
        next_hops = pointers.groupBy("id").agg(F.min("group")).toDF("group", "onward")
        updated = skew_aware_join(pointers, next_hops, ["group"], ["id"]).select(
            "id", coalesce("onward", "group").alias("group")
        )
        partitioned = updated.repartition("id").sortWithinPartitions("id")
        pointers = materialize(
            partitioned.mapInArrow(
                lambda batches: _contract_edge_batches(rebatch_by_key(batches, "id")),
                _POINTER_SCHEMA,
            ),
            "groups",
        )
    return pointers


def get_first_per_component(
    components: DataFrame, members: DataFrame, order_col: str
) -> DataFrame:
    """Return each ``id`` in a multi-node component with the component's minimum ``members[order_col]`` as ``first``."""
    nodes = components.union(components.select("group", "group").distinct())
    component_mins = (
        nodes.join(members.select("id", order_col), "id")
        .groupBy("group")
        .agg(F.min(order_col).alias("first"))
    )
    return skew_aware_join(nodes, component_mins, ["group"], ["id"], "inner").select(
        "id", "first"
    )


def _has_converged(pointers: DataFrame) -> bool:
    """Return whether every node has at most one outgoing pointer and no node is both a source and a target."""
    endpoints = pointers.select(posexplode(array("id", "group")).alias("end", "node"))
    node_stats = endpoints.groupBy("node").agg(
        count_if(col("end") == 0).alias("starts"), F.max("end").alias("reached")
    )
    return node_stats.filter("starts + reached > 1").count() == 0


def _contract_edge_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending, num_edges = [], 0
    for batch in batches:
        pending.append(batch)
        num_edges += len(batch)
        if num_edges >= _EDGES_PER_BATCH:
            yield _contract_to_stars(pa.concat_batches(pending))
            pending, num_edges = [], 0
    if num_edges:
        yield _contract_to_stars(pa.concat_batches(pending))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each non-root id to the smallest id reachable through this batch of edges."""
    ids, endpoints = np.unique(
        np.stack([edges["id"], edges["group"]]), return_inverse=True
    )
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    non_root = roots != np.arange(len(ids))
    return pa.record_batch({"id": ids[non_root], "group": ids[roots[non_root]]})
