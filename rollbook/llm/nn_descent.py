"""Find near-duplicate embeddings with NN-descent, an approximate nearest-neighbour search.

Each vector keeps a list of the nearest neighbours found so far. Each iteration self-joins the lists to find
neighbours of neighbours, scores them, and keeps the best (Dong, Charikar and Li, "Efficient k-nearest neighbor
graph construction for generic similarity measures", 2011). The lists are initialized from the leaves of
random-projection trees, and new trees in each iteration help escape local optima.

Neighbour lists are stored as rows of ``source``, ``target`` and ``cosine``. A *link* is an edge whose cosine
similarity meets the threshold. Nearby vectors are numbered consecutively and compared in *tiles*, so a
candidate's vector is shuffled once per tile instead of once per pair.

A list that fills with links doubles in capacity, up to a limit. A node whose list is still full is *dense*
(the ``crowded`` column). Its list keeps its weakest links, since those lead the search to other dense regions.
All links between dense nodes are then computed exactly by comparing pairs of blocks, regardless of what the
lists contain. These links are counted and used to merge components without being materialized as pairs.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from rollbook.llm.arrays import run_bounds
from rollbook.operators.components import connected_components, map_to_components
from rollbook.operators.keys import skew_aware_join
from rollbook.scratch import materialize, materialize_with_metrics

# A tile has 2 ** _TILE_BITS sources, and its candidates are scored in batches of _CANDIDATE_BATCH_SIZE.
_TILE_BITS = 8
_CANDIDATE_BATCH_SIZE = 4096
_TREE_DEPTH = 48
# The neighbour lists are initialized with this many iterations' worth of trees.
_SEEDING_ITERATIONS = 3
_CROWD_BLOCK = 1024
# In radians. Well above the rounding error of arccos, so rounding never prunes a valid pair of blocks.
_ANGLE_TOLERANCE = 1e-5
# Number of sampled neighbours to expand per vector in each iteration, in addition to the nearest one.
_SAMPLED_NEIGHBOURS = 2
# The graph has converged when an iteration grows the link and linked-vector counts by at most this fraction.
_CONVERGENCE_THRESHOLD = 0.001

_CONTENT_KEY = ["space", "digest", "check"]
_EDGE_SCHEMA = "source bigint, target bigint, cosine double"
_BOUNDING_BALL_SCHEMA = (
    "space bigint, block bigint, vector array<double>, radius double"
)

log = logging.getLogger(__name__)


class _NeighbourListConfig(NamedTuple):
    """Link threshold and capacity limits for neighbour lists.

    Capacity starts at ``shortest`` and doubles, up to ``longest``, while edges meeting ``threshold`` fill the list.
    """

    threshold: float
    shortest: int
    longest: int


@dataclass(frozen=True)
class NeighbourGraph:
    """The result of :func:`nn_descent`.

    ``recall`` is the mean fraction of a sampled vector's true links that :meth:`classes` both counts and places
    in that vector's component.
    """

    rows: DataFrame
    nodes: DataFrame
    edges: DataFrame
    found: DataFrame
    id_col: str
    recall: float

    def links(self) -> DataFrame:
        """Return the links between distinct vectors as ``a`` < ``b`` and ``cosine``, using each vector's smallest id.

        Links between two dense nodes are included only if their neighbour lists retained them.
        """
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        return (
            _resolve_edge_ids(self.edges, self.nodes)
            .groupBy(*endpoints)
            .agg(F.max("cosine").alias("cosine"))
        )

    def classes(self) -> DataFrame:
        """Return each input row's id, ``n_links`` to other rows, ``component_id`` and ``kept`` flag.

        ``component_id`` is the smallest id in the connected component, and the row with that id is the one to keep.
        """
        clusters = self.found.select(
            *_content_key(), "component", "n_links", col("copies").alias("count")
        )
        clusters = materialize(clusters, "classes")
        component = coalesce("component", "id")
        return skew_aware_join(
            self.rows, clusters.drop("count"), _CONTENT_KEY, counts=clusters
        ).select(
            col("id").alias(self.id_col),
            zeroifnull("n_links").alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("id")).alias("kept"),
        )


class _VectorBatch(NamedTuple):
    nodes: np.ndarray
    units: np.ndarray


def nn_descent(
    vectors: DataFrame,
    threshold: float,
    neighbours: int = 8,
    max_neighbours: int = 32,
    trees: int = 4,
    min_recall: float = 0.99,
    recall_sample_size: int = 1000,
    max_iterations: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
) -> NeighbourGraph:
    """Link vectors whose cosine similarity, computed in double precision, is at least ``threshold``.

    Each neighbour list holds ``neighbours`` entries and doubles when saturated with links, up to ``max_neighbours``.
    Links among vectors that reach that limit are computed exactly. Each iteration builds ``trees`` trees.
    Recall is estimated by comparing ``recall_sample_size`` vectors with all others by brute force. The search runs
    until the graph converges and recall reaches ``min_recall``, or stops with a warning after ``max_iterations``.

    Only vectors of the same dimension are compared, and if ``label_col`` is set, only those with the same label.
    A row has no links if its id, label or vector is null, or if the vector is empty, zero or has a null or
    non-finite element. Identical vectors, such as duplicate rows, link to each other and are searched once.
    Rows with the same id belong to the same component. Ties in a list are broken by the lower node number.
    Other columns are ignored, and empty input produces empty results.
    """
    if not (
        -1 < threshold <= 1
        and 0 < neighbours <= max_neighbours
        and min(trees, max_iterations) > 0
    ):
        raise ValueError(
            "threshold must lie in (-1, 1], counts be positive, and neighbours at most max_neighbours"
        )
    config = _NeighbourListConfig(threshold, neighbours, max_neighbours)
    rows = _prepare_vectors(vectors, id_col, vector_col, label_col)
    nodes = _build_nodes(rows.where(col("space").isNotNull()))
    all_nodes = nodes.withColumn("component", lit(0))
    sample = all_nodes.orderBy(xxhash64("id", lit("audit"))).limit(recall_sample_size)
    ground_truth = materialize(
        _count_exact_links(sample, all_nodes, threshold).toDF("node", "expected"),
        "audit",
    )

    def update_neighbour_lists(candidates: DataFrame) -> tuple[DataFrame, dict]:
        is_link = col("cosine") >= threshold
        metric_exprs = {
            "links": count_if(is_link),
            "linked": count_if(is_link & (col("rank") == 1)),
        }
        neighbour_lists, metrics = materialize_with_metrics(
            _best_lists(candidates, config), "lists", **metric_exprs
        )
        return neighbour_lists.drop("rank"), metrics

    def generate_tree_candidates(
        first_iteration: int, iterations: int = 1
    ) -> DataFrame:
        seeds = range(
            1 + first_iteration * trees, 1 + (first_iteration + iterations) * trees
        )
        return _compare_within_tiles(
            _sort_by_projection_tree(nodes, seeds, "place"),
            shiftright("place", _TILE_BITS),
            config,
        )

    neighbour_lists, metrics = update_neighbour_lists(
        generate_tree_candidates(0, _SEEDING_ITERATIONS)
    )
    for iteration in range(1, max_iterations + 1):
        two_hop_edges = _compare_within_tiles(
            _neighbours_of_neighbours(neighbour_lists, nodes, iteration),
            col("tile"),
            config,
        )
        candidates = (
            neighbour_lists.drop("crowded")
            .union(two_hop_edges)
            .union(generate_tree_candidates(_SEEDING_ITERATIONS + iteration))
        )
        previous_metrics, (neighbour_lists, metrics) = metrics, update_neighbour_lists(
            candidates
        )
        edges = neighbour_lists.where(col("cosine") >= threshold)
        converged = all(
            metrics[name] <= (1 + _CONVERGENCE_THRESHOLD) * previous_metrics[name]
            for name in metrics
        )
        if converged or iteration == max_iterations:
            clusters = _cluster_nodes(edges, nodes, threshold)
            if (
                recall := _estimate_recall(clusters, ground_truth, threshold)
            ) >= min_recall:
                break
    else:
        log.warning(
            "NN-descent ended after %d iterations with an audited recall of %.3f",
            max_iterations,
            recall,
        )
    return NeighbourGraph(
        rows.select("id", *_content_key()), nodes, edges, clusters, id_col, recall
    )


def _prepare_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Select ``id``, ``vector`` and ``space``, a blocking key shared by comparable rows and null for invalid ones."""
    vector = col(vector_col)
    label = col(label_col) if label_col else lit(0)
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        isnotnull(id_col)
        & label.isNotNull()
        & is_finite
        & exists(vector, lambda x: x != 0)
    )
    space = when(is_valid, xxhash64(label, size(vector)))
    return vectors.select(
        col(id_col).cast("long").alias("id"),
        space.alias("space"),
        vector.alias("vector"),
    )


def _content_key() -> list[Column]:
    """Return a join key shared by identical vectors. Invalid rows are keyed by id instead to avoid skew."""
    digest = when(isnotnull("space"), xxhash64("vector")).otherwise(col("id"))
    return [col("space"), digest.alias("digest"), F.hash("vector").alias("check")]


def _build_nodes(rows: DataFrame) -> DataFrame:
    """Deduplicate vectors, giving each its smallest ``id``, its row count (``copies``) and a ``node`` number."""
    distinct = rows.groupBy("space", "vector").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    return materialize(
        _sort_by_projection_tree(distinct, [0], "node").drop("is_source"), "nodes"
    )


def _sort_by_projection_tree(
    nodes: DataFrame, seeds: Sequence[int], index_col: str
) -> DataFrame:
    """Replicate the nodes per seed, sort them by random-projection tree path and number them in ``index_col``.

    Any contiguous range in this order serves as a leaf, so leaves are equally sized regardless of vector density.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                chunk = batch.filter(dims == dim)
                unit_vectors = _normalize_vectors(chunk)
                planes = (
                    np.random.default_rng(seed).standard_normal((dim, _TREE_DEPTH))
                    for seed in seeds
                )
                paths = np.column_stack(
                    [
                        (unit_vectors @ plane > 0) @ (1 << np.arange(_TREE_DEPTH))
                        for plane in planes
                    ]
                )
                offsets = np.arange(len(chunk) + 1) * len(seeds)
                yield chunk.append_column(
                    "paths", pa.ListArray.from_arrays(offsets, paths.ravel())
                )

    projected = nodes.mapInArrow(
        project, StructType(list(nodes.schema)).add("paths", ArrayType(LongType()))
    )
    sort_keys = ["tree", "space", "path", xxhash64("id", "tree", "vector")]
    tree_nodes = projected.select(
        *nodes.columns, posexplode("paths").alias("tree", "path")
    )
    tree_nodes = tree_nodes.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return tree_nodes.select(
        *nodes.columns,
        monotonically_increasing_id().alias(index_col),
        lit(True).alias("is_source"),
    )


def _neighbours_of_neighbours(
    neighbour_lists: DataFrame, nodes: DataFrame, iteration: int
) -> DataFrame:
    """Return each tile's sources, followed by their sampled forward and reverse neighbours and those nodes' neighbours.

    All vectors sample with the same hash, so a dense cluster of near-duplicates expands the same few lists.
    """
    undirected_edges = neighbour_lists.drop("crowded").union(
        neighbour_lists.select("target", "source", "cosine")
    )
    sample_keys = (
        xxhash64("target", lit(iteration), lit(i)) for i in range(_SAMPLED_NEIGHBOURS)
    )
    nearest = F.max(struct("cosine", "target"))["target"]
    sampled = undirected_edges.groupBy("source").agg(
        array(nearest, *(min_by("target", key) for key in sample_keys)).alias("via")
    )
    sampled = sampled.select(
        shiftright("source", _TILE_BITS).alias("tile"), explode("via").alias("via")
    ).distinct()
    two_hop_nodes = sampled.join(
        neighbour_lists.select(col("source").alias("via"), col("target").alias("node")),
        "via",
    )
    node_tile = shiftright("node", _TILE_BITS)
    tile_rows = (
        two_hop_nodes.select("tile", "node")
        .union(sampled)
        .union(nodes.select(node_tile, "node"))
        .distinct()
    )
    tile_rows = (
        tile_rows.join(nodes, "node")
        .select("tile", "node", "space", "vector")
        .repartition("tile")
    )
    tile_rows = tile_rows.withColumn("is_source", node_tile == col("tile"))
    return tile_rows.sortWithinPartitions("tile", "space", desc("is_source"), "node")


def _compare_within_tiles(
    tile_rows: DataFrame, tile: Column, config: _NeighbourListConfig
) -> DataFrame:
    """Score each tile's sources against all its rows in one streaming pass. ``tile_rows`` must be sorted by tile."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            tiles, spaces, is_source = (
                np.asarray(batch[name]) for name in ("tile", "space", "is_source")
            )
            boundaries = np.union1d(
                run_bounds(tiles, spaces, is_source),
                np.arange(0, len(batch), _CANDIDATE_BATCH_SIZE),
            )
            for start, end in pairwise(boundaries):
                chunk = batch.slice(start, end - start)
                vectors = _VectorBatch(
                    np.array(chunk["node"]), _normalize_vectors(chunk)
                )
                yield (tiles[start], spaces[start]), is_source[start], vectors

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile_chunks in groupby(iter_chunks(batches), itemgetter(0)):
            sources = None
            for _, is_source, chunk in tile_chunks:
                if is_source:
                    sources = (
                        chunk
                        if sources is None
                        else _VectorBatch(*map(np.concatenate, zip(sources, chunk)))
                    )
                else:
                    cosines = sources.units @ chunk.units.T
                    yield _select_top_edges(sources.nodes, chunk.nodes, cosines, config)
                    has_link = (cosines >= config.threshold).any(axis=0)
                    yield _select_top_edges(
                        chunk.nodes[has_link],
                        sources.nodes,
                        cosines.T[has_link],
                        config,
                    )
            yield _select_top_edges(
                sources.nodes, sources.nodes, sources.units @ sources.units.T, config
            )

    return tile_rows.select(
        tile.alias("tile"), "space", "is_source", "node", "vector"
    ).mapInArrow(compare, _EDGE_SCHEMA)


def _select_top_edges(
    sources: np.ndarray,
    targets: np.ndarray,
    cosines: np.ndarray,
    config: _NeighbourListConfig,
) -> pa.RecordBatch:
    """Select each source's top edges among ``targets``: links first, weakest to strongest, then the nearest non-links."""
    not_self = sources[:, None] != targets
    is_link = (cosines >= config.threshold) & not_self
    sort_keys = np.where(is_link, cosines - 4, np.where(not_self, -cosines, np.inf))
    k = min(config.longest, len(targets))
    top_k = np.argpartition(sort_keys, k - 1)[:, :k]
    top_k = np.take_along_axis(
        top_k, np.argsort(np.take_along_axis(sort_keys, top_k, 1)), 1
    )
    lengths = np.minimum(
        np.maximum(is_link.sum(axis=1), config.shortest), not_self.sum(axis=1)
    )
    rows, ranks = np.nonzero(np.arange(k) < lengths[:, None])
    columns = top_k[rows, ranks]
    return pa.record_batch(
        {
            "source": sources[rows],
            "target": targets[columns],
            "cosine": cosines[rows, columns],
        }
    )


def _best_lists(candidates: DataFrame, config: _NeighbourListConfig) -> DataFrame:
    """Build each source's neighbour list from its deduplicated candidates, adding ``rank`` and the ``crowded`` flag."""
    distinct = (
        candidates.repartition("source")
        .groupBy("source", "target")
        .agg(F.max("cosine").alias("cosine"))
    )
    source_window = Window.partitionBy("source")
    is_link = col("cosine") >= config.threshold
    rank = row_number().over(
        source_window.orderBy(
            ~is_link, F.abs(col("cosine") - config.threshold), "target"
        )
    )
    ranked = distinct.withColumns(
        {"rank": rank, "links": count_if(is_link).over(source_window)}
    )
    lengths = (
        config.shortest << exponent
        for exponent in range((config.longest // config.shortest).bit_length())
    )
    capacity = coalesce(
        *(when(col("links") < length, length) for length in lengths),
        lit(config.longest),
    )
    return (
        ranked.where(col("rank") <= capacity)
        .withColumn("crowded", col("links") >= config.longest)
        .drop("links")
    )


def _resolve_edge_ids(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    id_lookup = nodes.select("node", "id", "copies")
    with_target_ids = skew_aware_join(
        edges, id_lookup.toDF("target", "b", "b_copies"), ["target"], "inner"
    )
    return with_target_ids.join(id_lookup.toDF("source", "a", "a_copies"), "source")


def _cluster_nodes(edges: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes that have links or exact duplicates, with their final ``component`` and ``n_links``."""
    edges = materialize(_resolve_edge_ids(edges, nodes).drop("cosine"), "links")
    out_degrees = edges.groupBy(col("source").alias("node"), "crowded").agg(
        F.sum("b_copies").alias("listed")
    )
    linked = nodes.join(out_degrees, "node", "left").where(
        col("listed").isNotNull() | (col("copies") > 1)
    )
    linked = map_to_components(
        linked.withColumn("component", col("id")),
        "component",
        connected_components(edges),
    )
    linked, metrics = materialize_with_metrics(
        linked, "linked", crowded=count_if("crowded")
    )

    link_counts = (
        edges.where(~col("crowded")).select("target", "a_copies").toDF("node", "links")
    )
    if metrics["crowded"]:
        dense_links = _count_dense_node_links(linked.where("crowded"), threshold)
        dense_links, metrics = materialize_with_metrics(
            dense_links, "crowds", bridges=count_if(col("a") != col("b"))
        )
        link_counts = link_counts.union(dense_links.select("node", "links"))
        if metrics["bridges"]:
            linked = map_to_components(
                linked, "component", connected_components(dense_links)
            )
    link_counts = link_counts.groupBy("node").agg(F.sum("links").alias("counted"))
    neighbour_count = when(col("crowded"), col("counted")).otherwise(
        zeroifnull("listed")
    )
    clusters = linked.join(link_counts, "node", "left").withColumn(
        "n_links", col("copies") - 1 + neighbour_count
    )
    return materialize(clusters.select(*nodes.columns, "component", "n_links"), "found")


def _count_dense_node_links(dense_nodes: DataFrame, threshold: float) -> DataFrame:
    """Return partial counts of each ``node``'s ``links`` to the rows of all other dense nodes in its space.

    Each block comes from a single ``component`` of the neighbour graph, so it is compact and already connected.
    One edge between components ``a`` and ``b`` therefore represents all the links between two blocks.
    """

    def count_links(key: tuple, group: pa.Table) -> pa.Table:
        (group,) = group.combine_chunks().to_batches()
        unit_vectors = _normalize_vectors(group)
        blocks = group["block"].to_numpy()
        components = group["component"].to_numpy()
        pair_mask = (
            ~np.eye(len(group), dtype=bool)
            if key[0] == key[1]
            else blocks[:, None] != blocks
        )
        link_counts = (
            (unit_vectors @ unit_vectors.T >= threshold) & pair_mask
        ) @ group["copies"].to_numpy()
        endpoints = {"a": components, "b": np.full(len(group), components.min())}
        return pa.table(
            {"node": group["node"], "links": link_counts, **endpoints}
        ).filter(link_counts > 0)

    sort_keys = ["space", "component", "node"]
    sorted_nodes = dense_nodes.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_nodes = sorted_nodes.withColumn(
        "stretch", floor(monotonically_increasing_id() / _CROWD_BLOCK)
    )
    block = xxhash64("space", "component", "stretch").alias("block")
    members = materialize(
        sorted_nodes.select(*sort_keys, "copies", "vector", block), "blocks"
    )
    exploded_blocks = explode(array_distinct(array("low", "high")))
    block_pairs = _find_candidate_block_pairs(members, threshold).withColumn(
        "block", exploded_blocks
    )
    grouped = members.join(block_pairs, "block").groupBy("low", "high")
    return grouped.applyInArrow(
        count_links, "node bigint, links bigint, a bigint, b bigint"
    )


def _find_candidate_block_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return the block pairs (``low`` <= ``high``) within each space that may contain a link.

    By the triangle inequality, a pair can be pruned if the angle between its centres exceeds the sum of both
    radii and the threshold angle. Centres are hashed into buckets (the ``shelf`` column), and every pair of
    buckets is compared.
    """

    def compute_bounding_ball(block: pa.Table) -> pa.Table:
        (block,) = block.combine_chunks().to_batches()
        unit_vectors = _normalize_vectors(block)
        total = unit_vectors.sum(axis=0)
        centre = (
            total / norm if (norm := np.linalg.norm(total)) > 1 else unit_vectors[0]
        )
        radius = np.arccos(np.clip((unit_vectors @ centre).min(), -1, 1))
        key_columns = {name: block[name][:1] for name in ("space", "block")}
        return pa.table({**key_columns, "vector": [centre], "radius": [radius]})

    def find_nearby_pairs(key: tuple, group: pa.Table) -> pa.Table:
        (group,) = group.combine_chunks().to_batches()
        blocks, buckets, radii = (
            group[name].to_numpy() for name in ("block", "shelf", "radius")
        )
        centres = _normalize_vectors(group)
        min_angles = (
            np.arccos(np.clip(centres @ centres.T, -1, 1)) - radii[:, None] - radii
        )
        pair_mask = (blocks[:, None] <= blocks) & (
            (buckets[:, None] != buckets) | (key[1] == key[2])
        )
        low, high = np.nonzero(
            pair_mask & (min_angles <= np.arccos(threshold) + _ANGLE_TOLERANCE)
        )
        return pa.table({"low": blocks[low], "high": blocks[high]})

    bounding_balls = materialize(
        members.groupBy("block").applyInArrow(
            compute_bounding_ball, _BOUNDING_BALL_SCHEMA
        ),
        "balls",
    )
    block_counts = bounding_balls.groupBy("space").count()
    num_buckets = ceil(col("count") / _CROWD_BLOCK)
    replicated = skew_aware_join(
        bounding_balls, block_counts, ["space"], "inner", counts=block_counts
    ).select(
        *bounding_balls.columns,
        pmod("block", num_buckets).alias("shelf"),
        explode(sequence(lit(0), num_buckets - 1)).alias("facing"),
    )
    bucket_pairs = replicated.withColumns(
        {"first": least("shelf", "facing"), "second": greatest("shelf", "facing")}
    )
    return bucket_pairs.groupBy("space", "first", "second").applyInArrow(
        find_nearby_pairs, "low bigint, high bigint"
    )


def _count_exact_links(
    sample: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Count each sampled ``node``'s ``links`` to the rows of other nodes in its ``component`` by brute force.

    Nodes without links are omitted.
    """
    sample = sample.select("space", "node", "component", "vector").toArrow()
    by_space = {}
    for space in sample["space"].unique().to_pylist():
        (chunk,) = (
            sample.filter(sample["space"].to_numpy() == space)
            .combine_chunks()
            .to_batches()
        )
        by_space[space] = (
            np.array(chunk["node"]),
            np.array(chunk["component"]),
            _normalize_vectors(chunk),
        )
    queries = nodes.sparkSession.sparkContext.broadcast(by_space)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("space")
            spaces = batch["space"].to_numpy()
            for start, end in pairwise(
                np.union1d(
                    run_bounds(spaces), np.arange(0, len(batch), _CANDIDATE_BATCH_SIZE)
                )
            ):
                if spaces[start] in queries.value:
                    (sources, components, unit_vectors), chunk = queries.value[
                        spaces[start]
                    ], batch.slice(start, end - start)
                    not_self = sources[:, None] != np.array(chunk["node"])
                    same_component = components[:, None] == np.array(chunk["component"])
                    is_link = (
                        (unit_vectors @ _normalize_vectors(chunk).T >= threshold)
                        & not_self
                        & same_component
                    )
                    yield pa.record_batch(
                        {"node": sources, "links": is_link @ np.array(chunk["copies"])}
                    )

    counts = nodes.mapInArrow(count_links, "node bigint, links bigint").where(
        col("links") > 0
    )
    return counts.groupBy("node").agg(F.sum("links").alias("links"))


def _estimate_recall(
    clusters: DataFrame, ground_truth: DataFrame, threshold: float
) -> float:
    """Return the mean fraction of ``expected`` links found per sampled vector, or 1 if none are expected.

    Each vector's link count is capped at the number of true neighbours in its own component.
    ``ground_truth`` is bounded by the sample size, so it is safe to broadcast.
    """
    linked_count = ground_truth.count()
    if not linked_count:
        return 1.0
    sample = clusters.join(broadcast(ground_truth), "node")
    component_links = _count_exact_links(sample, clusters, threshold)
    node_recall = least(zeroifnull(col("n_links") - col("copies") + 1), "links") / col(
        "expected"
    )
    return round(
        (
            sample.join(broadcast(component_links), "node")
            .agg(F.sum(node_recall))
            .first()[0]
            or 0.0
        )
        / linked_count,
        9,
    )


def _normalize_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """L2-normalize a batch of vectors of the same dimension without overflow."""
    vectors = (
        batch["vector"].flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
