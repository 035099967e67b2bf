"""Find near-duplicate embeddings using an exact epsilon grid order join.

Vectors are sorted by their grid cells on the leading principal axes and split into *sequences* of equal
length. The sorted data is then self-joined recursively: a pair of intervals is split into pairs
of smaller ones unless their bounding boxes are provably too far apart. Spark does this down to pairs
of sequences. Each task then processes a square *tile* of such pairs, so every sequence it fetches
is reused across a whole tile row. Tasks emit link counts and spanning links, never the full set of pairs.

Identical vectors are deduplicated and weighted before the join. Pruning depends on the data: as with any
exact method, little can be pruned when vectors are spread evenly over many dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.llm.arrays import to_list_array, lengths_to_offsets
from lakeintake.llm.components import connected_components, with_components
from lakeintake.llm.frames import distilled, disable_broadcast, use_small_batches
from lakeintake.llm.grid_join import (
    Grid,
    find_roots,
    normalize_vectors,
    union_components,
)
from lakeintake.operators.ordering import number_rows
from lakeintake.runtime import materialize, materialize_counted
from lakeintake.sources.tables import empty_table

_FAN_OUT = 32
# A task holds at most twice this many sequences.
_MAX_TILE_SIDE = 16
_SEQUENCES_SCHEMA = "number long, low array<double>, high array<double>, nodes binary, weights binary, vectors binary"
_LINK_RESULTS_SCHEMA = "node long, leader long, n_links long"


def group_near_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    n_axes: int = 16,
    sequence_bytes: int = 2 * 1024 * 1024,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``. Ids are
    integers; other columns are ignored. ``n_axes`` and ``sequence_bytes`` affect performance but not the result.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked, nor are
    vectors of different lengths. A row with a null id has no links and a null component, and is kept.
    Duplicate rows count as one vector, and rows with the same id share a component. Empty input gives empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    spark = embeddings.sparkSession
    use_small_batches(spark)
    is_float32 = embeddings.select(vector_column).dtypes[0][1] == "array<float>"
    element_type, dtype = (
        ("float", np.dtype(np.float32))
        if is_float32
        else ("double", np.dtype(np.float64))
    )
    df = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast(f"array<{element_type}>").alias("vector"),
    )
    is_valid = "id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
    df = df.withColumn(
        "digest", F.when(F.expr(is_valid), F.expr("unhex(sha2(string(vector), 256))"))
    )

    def build_components() -> DataFrame:
        members = materialize(df.select("id", "digest"))
        unique_vectors = materialize(_deduplicate_vectors(df))
        results_by_size = [
            _similarity_self_join(
                unique_vectors.where(F.size("vector") == size),
                size,
                dtype,
                min_cosine,
                n_axes,
                sequence_bytes,
            )
            for (size,) in unique_vectors.groupBy(F.size("vector"))
            .count()
            .where("count > 1")
            .drop("count")
            .collect()
        ]
        link_results = materialize(
            reduce(
                DataFrame.union,
                results_by_size,
                empty_table(spark, _LINK_RESULTS_SCHEMA),
            )
        )
        return _expand_to_members(members, unique_vectors, link_results)

    return distilled(spark, build_components).withColumnRenamed("id", id_column)


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return one row per distinct valid vector, with a ``node`` id, its ``first_id`` and its id count as ``weight``."""
    by_digest = (
        df.where("digest IS NOT NULL")
        .dropDuplicates(["digest", "id"])
        .groupBy("digest")
    )
    unique_vectors = by_digest.agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("weight"),
        F.first("vector").alias("vector"),
    )
    return unique_vectors.withColumn("node", F.monotonically_increasing_id())


def _expand_to_members(
    members: DataFrame, unique_vectors: DataFrame, link_results: DataFrame
) -> DataFrame:
    """Expand the results for distinct vectors back to one row per member."""
    first_ids = unique_vectors.select("node", "first_id")
    links = (
        link_results.join(first_ids, "node")
        .join(first_ids.toDF("leader", "b"), "leader")
        .select("first_id", "b")
    )
    links = links.union(
        members.join(unique_vectors, "digest").select("first_id", "id")
    ).toDF("a", "b")
    link_counts = unique_vectors.join(
        link_results.groupBy("node").agg(F.sum("n_links").alias("n_links")),
        "node",
        "left",
    )
    link_counts = link_counts.selectExpr(
        "digest", "coalesce(n_links, 0) + weight - 1 AS n_links"
    )
    member_link_counts = members.join(link_counts, "digest", "left").selectExpr(
        "id", "coalesce(n_links, 0) AS n_links"
    )
    return with_components(member_link_counts, connected_components(links))


def _similarity_self_join(
    unique_vectors: DataFrame,
    size: int,
    dtype: np.dtype,
    min_cosine: float,
    n_axes: int,
    sequence_bytes: int,
) -> DataFrame:
    """Self-join the distinct vectors of dimension ``size`` and return the link results of all tiles."""
    grid = Grid(_compute_principal_axes(unique_vectors, size, n_axes), min_cosine)
    cells_udf = F.arrow_udf(
        lambda vectors: _assign_grid_cells(grid, vectors), "array<int>"
    )
    with_cells = materialize(
        unique_vectors.select(
            "node", "weight", "vector", cells_udf("vector").alias("cells")
        )
    )
    ranked = number_rows(with_cells.orderBy("cells", "node"), "rank")
    sequence_length = max(sequence_bytes // (size * dtype.itemsize), 1)
    numbered = ranked.withColumn("number", F.expr(f"(rank - 1) div {sequence_length}"))
    sequences = numbered.groupBy("number").applyInArrow(
        lambda table: _pack_sequence(grid, table), _SEQUENCES_SCHEMA
    )
    sequences, sequence_count = materialize_counted(sequences)
    pairs, pair_count = materialize_counted(
        find_candidate_pairs(sequences, sequence_count, grid.epsilon)
    )
    parallelism = unique_vectors.sparkSession.sparkContext.defaultParallelism
    tile_side = min(max(math.isqrt(pair_count // parallelism), 1), _MAX_TILE_SIDE)
    # Tile assignments are tiny but expensive to process, so set the partition count explicitly.
    n_partitions = max(2 * pair_count // tile_side**2, parallelism)
    assignments = assign_sequences_to_tiles(pairs, tile_side).repartition(
        min(n_partitions, sequence_count), "number"
    )
    tiles = assignments.join(
        disable_broadcast(sequences.drop("low", "high")), "number"
    ).repartition(n_partitions, "row", "column")
    return tiles.groupBy("row", "column").applyInArrow(
        lambda tile: _join_tile(grid, dtype, tile), _LINK_RESULTS_SCHEMA
    )


def assign_sequences_to_tiles(pairs: DataFrame, tile_side: int) -> DataFrame:
    """Return one row per tile (``row``, ``column``) and required sequence ``number``, with its ``partners`` in that tile."""
    unpivot_expr = "stack(2, a, b, b, NULL) AS (number, partner)"
    tiled = pairs.selectExpr(
        f"a div {tile_side} AS row", f"b div {tile_side} AS column", unpivot_expr
    )
    return tiled.groupBy("row", "column", "number").agg(
        F.collect_list("partner").alias("partners")
    )


def find_candidate_pairs(
    sequences: DataFrame, sequence_count: int, epsilon: float
) -> DataFrame:
    """Return the sequence pairs ``a <= b`` whose bounding boxes (``low``, ``high``) are at most ``epsilon`` apart."""
    pairs = sequences.sparkSession.range(1).selectExpr("id AS a", "id AS b")
    extents = sequences.selectExpr(
        "number", "posexplode(arrays_zip(low, high)) AS (axis, extent)"
    )
    span = 1
    while span < sequence_count:
        span *= _FAN_OUT
    while span := span // _FAN_OUT:
        intervals = extents.groupBy(F.expr(f"number div {span} AS number"), "axis")
        bounds = intervals.agg(
            F.min("extent.low").alias("low"), F.max("extent.high").alias("high")
        )
        boxes = bounds.groupBy("number").agg(
            F.expr("sort_array(collect_list(struct(axis, low, high)))")
        )
        for side in ("a", "b"):
            children = F.explode(
                F.sequence(F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1)
            )
            pairs = pairs.withColumn(side, children).join(
                boxes.toDF(side, f"box_{side}"), side
            )
        squared_gaps = "zip_with(box_a, box_b, (x, y) -> pow(greatest(x.low - y.high, y.low - x.high, 0), 2))"
        distance = F.sqrt(
            F.expr(f"aggregate({squared_gaps}, 0d, (total, square) -> total + square)")
        )
        pairs = pairs.where("a <= b").where(distance <= epsilon).select("a", "b")
    return pairs


def _compute_principal_axes(
    unique_vectors: DataFrame, size: int, n_axes: int
) -> np.ndarray:
    """Compute the leading principal axes (PCA) of the unit vectors from moments aggregated in Spark."""
    partial_moments = unique_vectors.select("vector").mapInArrow(
        partial(_compute_moments, size), "cell long, amount double"
    )
    totals = (
        partial_moments.groupBy("cell")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
        .sort_by("cell")
    )
    moments = totals["amount"].to_numpy().reshape(size + 1, size + 1)
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]
    return np.ascontiguousarray(np.linalg.eigh(scatter)[1][:, ::-1][:, :n_axes])


def _compute_moments(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the count, sums and summed outer products of a partition's unit vectors as one flattened matrix."""
    moments = np.zeros((size + 1, size + 1))
    for batch in batches:
        augmented = np.insert(
            normalize_vectors(_to_matrix(batch["vector"])), 0, 1, axis=1
        )
        moments += augmented.T @ augmented
    if moments[0, 0]:
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "amount": moments.ravel()}
        )


def _assign_grid_cells(grid: Grid, vectors: pa.Array) -> pa.Array:
    cells = grid.cells(normalize_vectors(_to_matrix(vectors)))
    return to_list_array(cells.ravel(), np.arange(len(cells) + 1) * cells.shape[1])


def _pack_sequence(grid: Grid, table: pa.Table) -> pa.Table:
    table = table.sort_by("rank")
    vectors = _to_matrix(table["vector"].combine_chunks())
    projections = normalize_vectors(vectors) @ grid.axes
    return pa.table(
        {
            "number": table["number"][:1],
            "low": [projections.min(axis=0)],
            "high": [projections.max(axis=0)],
            "nodes": [table["node"].to_numpy().tobytes()],
            "weights": [table["weight"].to_numpy().tobytes()],
            "vectors": [vectors.tobytes()],
        }
    )


def _join_tile(grid: Grid, dtype: np.dtype, tile: pa.Table) -> pa.Table:
    """Return the weighted link count and component root of each vector that has links within the tile."""
    tile = tile.sort_by("number")
    nodes, weights, values = (
        np.frombuffer(b"".join(tile[field].to_pylist()), field_dtype)
        for field, field_dtype in (
            ("nodes", np.int64),
            ("weights", np.int64),
            ("vectors", dtype),
        )
    )
    offsets = lengths_to_offsets(
        pc.binary_length(tile["nodes"]).to_numpy() // nodes.itemsize
    ).tolist()
    intervals = dict(zip(tile["number"].to_pylist(), map(slice, offsets, offsets[1:])))
    partners = zip(intervals.values(), tile["partners"].to_pylist())
    pairs = [
        (interval, intervals[partner_id])
        for interval, partner_ids in partners
        for partner_id in partner_ids
    ]
    n_links = np.zeros(len(nodes), np.int64)
    parents = np.arange(len(nodes))
    for src, dst in grid.links(
        normalize_vectors(values.reshape(len(nodes), -1)), pairs
    ):
        np.add.at(n_links, src, weights[dst])
        np.add.at(n_links, dst, weights[src])
        union_components(parents, src, dst)
    linked = np.flatnonzero(n_links)
    return pa.table(
        {
            "node": nodes[linked],
            "leader": nodes[find_roots(parents, linked)],
            "n_links": n_links[linked],
        }
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
