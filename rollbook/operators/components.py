"""Connected components for grouping rows that are linked by shared values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit

from rollbook.operators.keys import skew_aware_join
from rollbook.scratch import materialize, materialize_with_metrics

_STAR_EDGE_SCHEMA = "node bigint, component bigint, moved boolean"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between integer nodes ``a`` and ``b``.

    A component's id is its smallest node, which is omitted from the output. Every edge is directed toward
    its smaller endpoint. Each iteration redirects every edge to the smallest node that its target points to,
    then contracts each shuffle partition to stars, until no edge changes (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014). Edges are partitioned by their larger endpoint,
    which has few edges, so a component of any size stays distributed across all partitions.
    """
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("component")
    directed_edges = edges.where(col("a") != col("b")).select(
        *endpoints, lit(False).alias("moved")
    )
    directed_edges = directed_edges.mapInArrow(
        lambda batches: (_build_star_edges([batch]) for batch in batches),
        _STAR_EDGE_SCHEMA,
    )
    star_edges = materialize(_contract_partitions(directed_edges), "stars")
    while True:
        next_hops = (
            star_edges.groupBy("node")
            .agg(F.min("component"))
            .toDF("component", "_onward")
        )
        directed_edges = skew_aware_join(star_edges, next_hops, ["component"]).select(
            "node",
            coalesce("_onward", "component").alias("component"),
            col("_onward").isNotNull().alias("moved"),
        )
        star_edges, metrics = materialize_with_metrics(
            _contract_partitions(directed_edges), "stars", moved=count_if("moved")
        )
        if not metrics["moved"]:
            return star_edges.drop("moved")


def link_by_keys(
    df: DataFrame, row_key: str, left_key: str, right_key: str
) -> DataFrame:
    """Add ``group_id``: the smallest ``row_key`` reachable through equal ``left_key`` or ``right_key`` values.

    Nulls never match. Rows that share a value are linked to one representative row rather than pairwise,
    so the cost stays linear even if a third of all rows share the same value.
    """
    labeled = materialize(
        _with_group_min(df, left_key, row_key, "group_id"), "anchored"
    )
    key_groups = labeled.where(col(right_key).isNotNull()).select(
        right_key, col("group_id").alias("a")
    )
    edges = _with_group_min(
        materialize(key_groups.distinct(), "sharing"), right_key, "a", "b"
    )
    return map_to_components(labeled, "group_id", connected_components(edges))


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` by its component, given the result of :func:`connected_components`."""
    mapping = components.select(
        col("node").alias(column), col("component").alias("_name")
    )
    return (
        skew_aware_join(df, mapping, [column])
        .withColumn(column, coalesce("_name", column))
        .select(*df.columns)
    )


def _with_group_min(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum of ``value_col`` over all rows with the same ``key``."""
    group_bounds = df.groupBy(key).agg(
        F.min(value_col).alias(output_col), F.max(value_col).alias("_last")
    )
    group_mins = group_bounds.where(col(output_col) != col("_last")).drop("_last")
    return skew_aware_join(df, group_mins, [key]).withColumn(
        output_col, coalesce(output_col, value_col)
    )


def _contract_partitions(directed_edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            yield _build_star_edges(partition)

    return directed_edges.repartition("node").mapInArrow(
        contract_partition, _STAR_EDGE_SCHEMA
    )


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Link each node directly to the smallest node in its connected component within ``batches``."""
    sources, targets, moved = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    nodes, edges = np.unique(
        np.concatenate([sources, targets]).astype(np.int64), return_inverse=True
    )
    pending_edges = edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while pending_edges.size:
        np.minimum.at(root, pending_edges.max(axis=0), pending_edges.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        pending_edges = root[pending_edges]
        pending_edges = pending_edges[:, pending_edges[0] != pending_edges[1]]
    changed = np.zeros(len(nodes), bool)
    changed[edges[0, moved | (root[edges[0]] != edges[1])]] = True
    return pa.record_batch(
        {"node": nodes, "component": nodes[root], "moved": changed}
    ).filter(nodes != nodes[root])
