"""Test metadata synchronisation against a row-by-row reference implementation."""

import random
from collections import defaultdict

import pytest

from lakeintake.jobs.metadata import replay_field_edits
from lakeintake.operators import metadata_sync
from lakeintake.operators.metadata_sync import FIELD, cascade, push_once
from lakeintake.plans import catalog_updates
from lakeintake.sources.tables import Catalog
from tests.building import make_catalog, populate_catalog, collect_sorted, table
from tests.comparing import data_dir

ENTITIES = [
    (1, 1, "outside", "EXTERNAL"),
    (2, 1, "inside", "INTERNAL"),
    (3, 1, "view", "USER"),
]
RELATIONS = [(1, 3), (2, 3), (3, 4), (2, 5)]


def make_shared_child_catalog(shared_child_name="old"):
    """Return catalog rows where fields 1 and 2 are external and the rest are internal."""
    fields = [
        (
            nid,
            1 if nid < 3 else 2,
            "f",
            shared_child_name if nid == 3 else "old",
            "described",
        )
        for nid in range(1, 6)
    ]
    return {
        "cat_entities": ENTITIES,
        "cat_fields": fields,
        "field_relations": RELATIONS,
    }


def make_name_edits(spark, *edits):
    rows = [
        (seq, "field", nid, "business_name", value)
        for seq, (nid, value) in enumerate(edits, start=1)
    ]
    return table(spark, "metadata_edits", rows)


def make_dense_catalog(spark, seed):
    """Build a dense random catalog with few distinct values, so edits often block or revert each other."""
    rng = random.Random(seed)
    values = [None, "", "a", "b"]
    return make_catalog(
        spark,
        cat_entities=ENTITIES,
        cat_fields=[
            (nid, rng.choice([1, 1, 1, 2, 2, 2, 3, 9]), "f", *rng.choices(values, k=3))
            for nid in range(30)
        ],
        field_relations=[(rng.randrange(32), rng.randrange(32)) for _ in range(42)],
        metadata_edits=[
            (
                seq * 9_000,
                "field",
                rng.randrange(32),
                rng.choice([*FIELD.attributes, "other"]),
                rng.choice([*values, f"v{seq}"]),
            )
            for seq in range(60)
        ],
    )


def compute_expected_changes(catalog, cumulative):
    """Return all changes, applying each edit to the running state if ``cumulative``, else to the initial catalog."""
    entity_types = {
        entity.nid: entity.entity_type for entity in catalog.entities.collect()
    }
    fields = {field.nid: field for field in catalog.fields.collect()}
    state = {
        (nid, name): field[name]
        for nid, field in fields.items()
        for name in FIELD.attributes
    }
    adjacency = defaultdict(list)
    changes = []
    for parent, child, _ in catalog.relations.collect():
        for src, dst, required_src_type in (
            (parent, child, "EXTERNAL"),
            (child, parent, "INTERNAL"),
        ):
            if (
                src in fields
                and entity_types.get(fields[src].entity_nid) == required_src_type
            ):
                adjacency[src].append(dst)
    for edit in (
        catalog.table("metadata_edits")
        .where("object_level = 'field'")
        .orderBy("edit_seq")
        .collect()
    ):
        values = state if cumulative else dict(state)
        stack = [edit.nid]
        while stack:
            key = (stack.pop(), edit.attr_name)
            if key in values and values[key] != edit.new_value:
                changes.append((edit.edit_seq, *key, values[key], edit.new_value))
                values[key] = edit.new_value
                stack += adjacency[key[0]]
    return sorted(changes)


@pytest.mark.parametrize(
    "edit, third, spread, changed",
    [
        ((1, "new"), "old", push_once, [1, 3]),
        ((1, None), "old", cascade, [1, 2, 3, 5]),
        ((4, "new"), "old", push_once, [3, 4]),
        ((4, "new"), "old", cascade, [1, 2, 3, 4, 5]),
        ((1, "new"), "new", cascade, [1]),
        ((1, "old"), "other", cascade, []),
    ],
)
def test_single_edit_propagates_to_expected_fields(spark, edit, third, spread, changed):
    changes_df = spread(
        make_catalog(spark, **make_shared_child_catalog(third)),
        make_name_edits(spark, edit),
        FIELD,
    )
    assert collect_sorted(changes_df, "nid", "new_value") == [
        (nid, edit[1]) for nid in changed
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_cascade_resolves_conflicts_with_last_write_wins(spark, seed):
    catalog = make_dense_catalog(spark, seed)
    latest_changes = {
        (nid, name): (nid, name, old, new, seq)
        for seq, nid, name, old, new in compute_expected_changes(catalog, False)
    }
    assert collect_sorted(
        cascade(catalog, catalog.table("metadata_edits"), FIELD)
    ) == sorted(latest_changes.values())


@pytest.mark.parametrize(
    ("seed", "max_rows"), [(3, 0), (4, 12), (3, metadata_sync.MAX_COMPONENT_ROWS)]
)
def test_replay_matches_sequential_edits(spark, seed, max_rows):
    catalog = make_dense_catalog(spark, seed)
    audit_df = metadata_sync.replay_edits(
        catalog, catalog.table("metadata_edits"), FIELD, max_rows
    )
    assert collect_sorted(audit_df) == compute_expected_changes(catalog, True)


def test_full_catalog_replay_does_not_call_shortest_hops(spark, monkeypatch):
    monkeypatch.setattr(metadata_sync.graph, "shortest_hops", None)
    input_dir = data_dir("sf0.01")
    assert collect_sorted(
        replay_field_edits(spark, input_dir)
    ) == compute_expected_changes(Catalog.from_folder(spark, input_dir), True)


def test_sync_writes_nulls_and_preserves_unaffected_values(spark, lake):
    populate_catalog(lake, **make_shared_child_catalog())
    catalog_updates.sync_metadata(lake, make_name_edits(spark, (1, None)), FIELD)
    actual = collect_sorted(
        lake.catalog().fields, "nid", "business_name", "business_desc"
    )
    assert actual == [
        (nid, "old" if nid == 4 else None, "described") for nid in range(1, 6)
    ]


def test_replay_writes_audit_trail_and_fields_idempotently(spark, lake):
    populate_catalog(lake, **make_shared_child_catalog())
    edits_df = make_name_edits(spark, (4, "first"), (1, "second"))
    assert catalog_updates.replay_field_edits(lake, edits_df).count() == 9
    assert catalog_updates.replay_field_edits(lake, edits_df).count() == 0
    assert lake.catalog().table("field_audit").count() == 9
    names = [
        name
        for _, name in collect_sorted(lake.catalog().fields, "nid", "business_name")
    ]
    assert names == ["second", "second", "second", "first", "second"]


def test_net_changes_excludes_reverted_attributes(spark):
    edits_df = make_name_edits(spark, (1, "new"), (1, "old"), (2, None), (99, "new"))
    changes_df = metadata_sync.net_changes(
        make_catalog(spark, **make_shared_child_catalog()), edits_df, FIELD
    )
    assert collect_sorted(changes_df) == [(2, "business_name", "old", None, 3)]


def test_late_arriving_edit_is_applied_in_sequence_order(spark, lake):
    edits = [(3, 4, "early"), (5, 4, "late"), (7, 2, "early"), (9, 1, "last")]
    rows = [(seq, "field", nid, "business_name", value) for seq, nid, value in edits]
    populate_catalog(lake, **make_shared_child_catalog())
    catalog_updates.replay_field_edits(
        lake, table(spark, "metadata_edits", rows).where("edit_seq != 5")
    )
    catalog_updates.replay_field_edits(
        lake, table(spark, "metadata_edits", rows).where("edit_seq IN (5, 9)")
    )
    expected = compute_expected_changes(
        make_catalog(spark, **make_shared_child_catalog(), metadata_edits=rows), True
    )
    assert collect_sorted(lake.catalog().table("field_audit")) == expected
    names = [
        name
        for _, name in collect_sorted(lake.catalog().fields, "nid", "business_name")
    ]
    assert names == ["last", "last", "last", "late", "last"]
