"""Propagate business metadata edits between linked fields, entities and sources.

External objects propagate a changed value to their children, and internal objects to their parents.
Propagation is transitive but stops at any object that already has the value. Null is treated as
a regular value, and all relations are followed, whether or not they have a calculation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.operators import graph
from lakeintake.operators.edit_replay import replay_components
from lakeintake.operators.joins import lookup_join
from lakeintake.operators.ordering import latest, top_n_per_group, with_previous_value
from lakeintake.runtime import (
    LoopState,
    run_in_parallel,
    materialize,
    materialize_with_metric,
    materialize_unless_small,
)
from lakeintake.sources.tables import Catalog


@dataclass(frozen=True)
class CatalogLevel:
    """A catalog object type, its table and the attributes to synchronize."""

    name: str
    table: str
    attributes: tuple[str, ...]


SOURCE = CatalogLevel("source", "cat_sources", ("business_name", "business_desc"))
ENTITY = CatalogLevel(
    "entity", "cat_entities", ("business_name", "business_desc", "full_name")
)
FIELD = CatalogLevel(
    "field", "cat_fields", ("business_name", "business_desc", "technical_desc")
)
LEVELS = (SOURCE, ENTITY, FIELD)

# Maximum number of edges plus edits for a connected component to be replayed in a single task.
MAX_COMPONENT_ROWS = 100_000

# A propagation strategy: net_changes, push_once, cascade or replay_edits.
PropagationFn = Callable[[Catalog, DataFrame, CatalogLevel], DataFrame]

_ATTRIBUTE_KEYS = ["nid", "attr_name"]
_CHANGE_COLUMNS = [*_ATTRIBUTE_KEYS, "old_value", "new_value", "edit_seq"]
_VALUE_CHANGED_CONDITION = "old_value IS DISTINCT FROM new_value"


def net_changes(catalog: Catalog, edits: DataFrame, level: CatalogLevel) -> DataFrame:
    """Return each attribute's latest edit if it differs from the catalog value, without propagating it."""
    return _drop_noop_edits(
        latest(_filter_level_edits(edits, level), _ATTRIBUTE_KEYS, ["edit_seq"]),
        catalog,
        level,
    )


def push_once(catalog: Catalog, edits: DataFrame, level: CatalogLevel) -> DataFrame:
    """Return the changes ``cascade`` would make if propagation were limited to one hop."""
    effective_edits = _drop_noop_edits(
        _filter_level_edits(edits, level), catalog, level
    ).drop("old_value")
    # At most one value is a no-op for a destination, so only an attribute's two latest distinct values can apply.
    latest_per_value = latest(
        effective_edits, [*_ATTRIBUTE_KEYS, "new_value"], ["edit_seq"]
    )
    top_edits = materialize_unless_small(
        top_n_per_group(
            latest_per_value, _ATTRIBUTE_KEYS, [F.desc("edit_seq")], 2
        ).drop("rank")
    )
    propagated_edits = top_edits.join(
        build_propagation_graph(catalog, level), F.expr("src = nid")
    )
    candidate_updates = top_edits.union(
        propagated_edits.select("dst", "attr_name", "new_value", "edit_seq")
    )
    return latest(
        _drop_noop_edits(candidate_updates, catalog, level),
        _ATTRIBUTE_KEYS,
        ["edit_seq"],
    )


def cascade(catalog: Catalog, edits: DataFrame, level: CatalogLevel) -> DataFrame:
    """Return the changes from propagating a batch of edits, each evaluated against the pre-batch catalog.

    If several edits reach an attribute, the highest ``edit_seq`` wins. Each value already present on some
    object propagates in its own ``lane``, which is blocked at those objects; other values are never blocked.
    Superseded edits are pruned during traversal, so edits near a high-degree node do not multiply the work.
    """

    def encode_edits() -> tuple[DataFrame, DataFrame]:
        encoded_edits = _with_value_ids(
            materialize_unless_small(
                _drop_noop_edits(_filter_level_edits(edits, level), catalog, level)
            )
        )
        return encoded_edits, materialize(
            _get_current_value_ids(catalog, level, encoded_edits)
        )

    edges, (encoded_edits, current_value_ids) = run_in_parallel(
        edits.sparkSession,
        lambda: materialize(build_propagation_graph(catalog, level)),
        encode_edits,
    )
    constrained_edges = edges.join(current_value_ids.toDF("dst", "closed"), "dst")
    lanes = (
        current_value_ids.selectExpr("explode(value_ids) AS value_id")
        .distinct()
        .withColumn("lane", F.col("value_id"))
    )
    seeds = lookup_join(encoded_edits, lanes, ["value_id"], "left")
    seeds = seeds.selectExpr(
        "attr_name AS channel", "lane", "nid AS node", "edit_seq AS label"
    )
    latest_edits = graph.propagate_max_labels(constrained_edges, seeds).toDF(
        "attr_name", "nid", "edit_seq"
    )
    changes = _with_old_value(latest_edits, catalog, level).join(
        encoded_edits.select("edit_seq", "new_value"), "edit_seq"
    )
    return changes.select(*_CHANGE_COLUMNS)


def replay_edits(
    catalog: Catalog,
    edits: DataFrame,
    level: CatalogLevel,
    max_rows: int = MAX_COMPONENT_ROWS,
) -> DataFrame:
    """Return every value change produced by applying the edits sequentially in ``edit_seq`` order.

    An edit only affects its connected component of the propagation graph. Components with up to ``max_rows`` edges
    and edits are replayed in parallel in one pass, each sequentially. Larger ones use ``_replay_distributed``.
    """
    objects = catalog.table(level.table)
    edges = materialize(build_propagation_graph(catalog, level))
    components = graph.connected_components(edges).toDF("nid", "component")
    nodes = objects.select("nid", *level.attributes).join(components, "nid", "left")
    nodes = materialize(nodes.withColumn("component", F.coalesce("component", "nid")))
    valid_edits = _filter_level_edits(edits, level).join(
        nodes.select("nid", "component"), "nid"
    )
    edges = edges.join(nodes.selectExpr("nid AS src", "component"), "src")
    component_rows = valid_edits.selectExpr("component", "true AS is_edit").union(
        edges.selectExpr("component", "false")
    )
    component_flags = component_rows.groupBy("component").agg(
        (F.count("*") > max_rows).alias("is_large"), F.max("is_edit").alias("edited")
    )
    edited_components, has_large_component = materialize_with_metric(
        component_flags.where("edited"), F.bool_or("is_large")
    )

    def filter_components(rows: DataFrame, is_large: bool) -> DataFrame:
        return lookup_join(
            rows,
            edited_components.where(F.col("is_large") == is_large),
            ["component"],
            "left_semi",
        )

    initial_values = filter_components(nodes, False).unpivot(
        ["component", "nid"], level.attributes, "attr_name", "value"
    )
    changes = replay_components(
        filter_components(edges, False),
        initial_values,
        filter_components(valid_edits, False),
    )
    if has_large_component:
        large_component_edges = materialize(
            filter_components(edges, True).select("src", "dst")
        )
        return changes.union(
            _replay_distributed(
                catalog,
                large_component_edges,
                _with_value_ids(filter_components(valid_edits, True)),
                level,
            )
        )
    return changes


def _replay_distributed(
    catalog: Catalog, edges: DataFrame, encoded_edits: DataFrame, level: CatalogLevel
) -> DataFrame:
    """Compute the result of ``replay_edits`` for components of any size, using fixed-point iteration.

    Instead of applying edits sequentially, first assume that each one updates every reachable node.
    The resulting history shows where an edit would be blocked by a node that already has its value.
    Those edits are propagated again until the history converges. An edit depends only on earlier
    edits, so the fixed point matches sequential replay. An attribute can block an edit only if it
    receives its initial value or the same value twice, so other attributes are excluded from the iteration.
    """
    reachable = graph.shortest_hops(
        edges, encoded_edits.selectExpr("nid AS origin", "nid AS node")
    )
    candidate_updates = encoded_edits.withColumnRenamed("nid", "origin").join(
        reachable.withColumnRenamed("node", "nid"), "origin"
    )
    candidate_updates = materialize(
        candidate_updates.join(
            _get_current_value_ids(catalog, level, encoded_edits), "nid"
        ).selectExpr(
            "edit_seq",
            *_ATTRIBUTE_KEYS,
            "value_id",
            "hops = 0 AS is_target",
            "array_contains(value_ids, value_id) AS held_at_first",
        )
    )
    changes = candidate_updates.select("edit_seq", *_ATTRIBUTE_KEYS).join(
        _find_blocked_updates(candidate_updates, edges),
        ["edit_seq", "nid"],
        "left_anti",
    )
    changes_with_previous = with_previous_value(
        materialize(changes),
        _ATTRIBUTE_KEYS,
        ["edit_seq"],
        F.col("edit_seq"),
        "previous",
    )
    return (
        _with_old_value(changes_with_previous, catalog, level)
        .withColumn("setter", F.coalesce("previous", "edit_seq"))
        .join(
            encoded_edits.selectExpr(
                "edit_seq AS setter", "new_value AS previous_value"
            ),
            "setter",
        )
        .join(encoded_edits.select("edit_seq", "new_value"), "edit_seq")
        .selectExpr(
            "edit_seq",
            *_ATTRIBUTE_KEYS,
            "if(previous IS NULL, old_value, previous_value) AS old_value",
            "new_value",
        )
    )


def propagate_all_levels(
    propagate_fn: PropagationFn, catalog: Catalog, edits: DataFrame
) -> DataFrame:
    """Run ``propagate_fn`` for sources, entities and fields and union the changes, tagged with ``object_level``."""
    level_changes = [
        propagate_fn(catalog, edits, level).select(
            F.lit(level.name).alias("object_level"), "*"
        )
        for level in LEVELS
    ]
    return reduce(DataFrame.union, level_changes)


def apply_changes(
    objects: DataFrame, changes: DataFrame, level: CatalogLevel
) -> DataFrame:
    """Update each attribute of ``objects`` to its latest ``new_value`` in ``changes``, even if that value is null."""
    latest_changes = changes.groupBy("nid").agg(
        *[
            F.max_by(
                F.struct("new_value"),
                F.when(F.col("attr_name") == name, F.col("edit_seq")),
            ).alias(f"_{name}")
            for name in level.attributes
        ]
    )
    updated_columns = {
        name: F.expr(f"if(_{name} IS NULL, {name}, _{name}.new_value)")
        for name in level.attributes
    }
    return (
        objects.join(latest_changes, "nid", "left")
        .withColumns(updated_columns)
        .select(*objects.columns)
    )


def build_propagation_graph(catalog: Catalog, level: CatalogLevel) -> DataFrame:
    """Return the distinct ``(src, dst)`` propagation edges between objects at ``level``, excluding self-loops."""
    owners = _get_field_owners(catalog, level)
    return (
        catalog.relations.join(
            owners.toDF("parent_field_nid", "parent", "parent_is_external"),
            "parent_field_nid",
        )
        .join(
            owners.toDF("child_field_nid", "child", "child_is_external"),
            "child_field_nid",
        )
        .selectExpr(
            "stack(2, parent, child, parent_is_external, child, parent, NOT child_is_external) AS (src, dst, pushes)"
        )
        .where("pushes AND src != dst")
        .select("src", "dst")
        .distinct()
    )


def _get_field_owners(catalog: Catalog, level: CatalogLevel) -> DataFrame:
    """Return each field's nid, its owner at ``level``, and whether the owner is external (null if its type is unknown)."""
    fields = catalog.fields.selectExpr("nid AS field_nid", "entity_nid")
    if level is SOURCE:
        fields_with_source = fields.join(catalog.named_entities(), "entity_nid")
        return fields_with_source.selectExpr(
            "field_nid", "source_nid", "source_type != 'INTERNAL'"
        )
    entities = catalog.entities.selectExpr(
        "nid AS entity_nid",
        "CASE entity_type WHEN 'EXTERNAL' THEN true WHEN 'INTERNAL' THEN false END AS is_external",
    )
    if level is ENTITY:
        return fields.join(entities, "entity_nid").select(
            "field_nid", "entity_nid", "is_external"
        )
    return fields.join(entities, "entity_nid", "left").selectExpr(
        "field_nid", "field_nid AS nid", "is_external"
    )


def _filter_level_edits(edits: DataFrame, level: CatalogLevel) -> DataFrame:
    level_edits = edits.where(
        (F.col("object_level") == level.name)
        & F.col("attr_name").isin(*level.attributes)
    )
    return level_edits.select(*_ATTRIBUTE_KEYS, "new_value", "edit_seq")


def _with_old_value(
    updates: DataFrame, catalog: Catalog, level: CatalogLevel
) -> DataFrame:
    """Add the current catalog value to ``updates`` as ``old_value``, dropping rows whose object does not exist."""
    when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in level.attributes)
    objects = catalog.table(level.table).select("nid", *level.attributes)
    return updates.join(objects, "nid").selectExpr(
        *updates.columns, f"CASE attr_name {when_clauses} END AS old_value"
    )


def _drop_noop_edits(
    edits: DataFrame, catalog: Catalog, level: CatalogLevel
) -> DataFrame:
    return (
        _with_old_value(edits, catalog, level)
        .where(_VALUE_CHANGED_CONDITION)
        .select(*_CHANGE_COLUMNS)
    )


def _with_value_ids(edits: DataFrame) -> DataFrame:
    """Materialize ``edits`` with a ``value_id`` per (attribute, value) pair, so graph traversals avoid shuffling text."""
    edits = edits.selectExpr(
        "edit_seq",
        *_ATTRIBUTE_KEYS,
        "new_value",
        "array(attr_name, new_value) AS setting",
    )
    value_ids = edits.groupBy("setting").agg(F.min("edit_seq").alias("value_id"))
    return materialize(lookup_join(edits, value_ids, ["setting"]).drop("setting"))


def _get_current_value_ids(
    catalog: Catalog, level: CatalogLevel, encoded_edits: DataFrame
) -> DataFrame:
    """Return each object's ``nid`` with the sorted ``value_ids`` of the edits that match its current values."""
    objects = catalog.table(level.table)
    for name in level.attributes:
        value_lookup = encoded_edits.where(F.col("attr_name") == name).where(
            "edit_seq = value_id"
        )
        value_lookup = value_lookup.selectExpr(
            "array(new_value) AS value", f"value_id AS {name}_id"
        )
        objects = lookup_join(
            objects.withColumn("value", F.array(name)), value_lookup, ["value"], "left"
        )
    value_ids = F.array(*[f"{name}_id" for name in level.attributes])
    return objects.select(
        "nid", F.sort_array(F.array_compact(value_ids)).alias("value_ids")
    )


def _find_blocked_updates(candidate_updates: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``edit_seq`` and ``nid`` of candidate updates whose edit is blocked at that node or upstream of it."""
    repeat_flags = candidate_updates.groupBy(*_ATTRIBUTE_KEYS, "value_id").agg(
        F.expr("count(*) > 1 OR any(held_at_first) AS repeats")
    )
    possible_noops = materialize(
        candidate_updates.join(
            repeat_flags.where("repeats"), [*_ATTRIBUTE_KEYS, "value_id"], "left_semi"
        )
    )
    blockable_updates = candidate_updates.join(possible_noops, "edit_seq", "left_semi")
    intervening_updates = candidate_updates.join(
        possible_noops, "edit_seq", "left_anti"
    ).join(possible_noops, _ATTRIBUTE_KEYS, "left_semi")
    history = blockable_updates.unionByName(intervening_updates).withColumns(
        {"changed": F.lit(True), "was_stopped": F.lit(False)}
    )
    applied_change = F.expr("if(changed, struct(edit_seq, value_id), NULL)")
    state = LoopState()
    while True:
        evaluated_history = with_previous_value(
            materialize(history),
            _ATTRIBUTE_KEYS,
            ["edit_seq"],
            applied_change,
            "previous",
        )
        evaluated_history = evaluated_history.withColumn(
            "stopped", F.expr("coalesce(previous.value_id = value_id, held_at_first)")
        )
        evaluated_history, needs_iteration = state.advance(
            evaluated_history, F.expr("any(stopped != was_stopped)")
        )
        if not needs_iteration:
            return evaluated_history.where("NOT changed").select("edit_seq", "nid")
        history = _repropagate_edits(evaluated_history, edges)


def _repropagate_edits(history: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the next iteration's history, re-propagating only the edits whose blocking nodes have changed."""
    stale_edits = (
        history.where("stopped != was_stopped")
        .selectExpr("edit_seq", "true AS moved")
        .distinct()
    )
    active_edits = history.where("is_target AND NOT stopped").join(
        stale_edits, "edit_seq", "left_semi"
    )
    unblocked_nodes = materialize(
        history.where("NOT stopped").join(active_edits, "edit_seq", "left_semi")
    )
    # Key nodes by (edit_seq, nid) so that each edit traverses its own subgraph of unblocked nodes.
    unblocked_nodes = unblocked_nodes.selectExpr(
        "edit_seq", "nid", "is_target", "array(edit_seq, nid) AS node"
    )
    subgraph_edges = (
        unblocked_nodes.selectExpr("edit_seq", "nid AS src", "node AS near")
        .join(edges, "src")
        .join(
            unblocked_nodes.selectExpr("edit_seq", "nid AS dst", "node AS far"),
            ["edit_seq", "dst"],
        )
        .selectExpr("near AS src", "far AS dst")
    )
    reachable = graph.shortest_hops(
        subgraph_edges,
        unblocked_nodes.where("is_target").withColumnRenamed("edit_seq", "origin"),
    )
    return (
        history.join(stale_edits, "edit_seq", "left")
        .join(
            reachable.selectExpr("origin AS edit_seq", "node[1] AS nid", "hops"),
            ["edit_seq", "nid"],
            "left",
        )
        .withColumns(
            {
                "changed": F.expr("if(moved, hops IS NOT NULL, changed)"),
                "was_stopped": F.col("stopped"),
            }
        )
        .drop("previous", "stopped", "moved", "hops")
    )
