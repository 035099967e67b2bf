import json
import math
from datetime import datetime

import numpy as np
import pytest

from lakeintake.functions.times import to_epoch_millis
from lakeintake.jobs.ledger import load_duration_model
from lakeintake.operators import ledger, properties
from lakeintake.operators.duration_model import DurationModel, build_training_data
from lakeintake.plans import ledger_updates, reports
from lakeintake.sources.tables import read_table
from tests.building import collect_sorted, make_property_rows, table
from tests.comparing import data_dir

DAY_MILLIS = 86_400_000


def make_order_state(order_id, status="FINISHED", version=0, props=None, **columns):
    """Build a work order state row, by default a load of entity 1 at ``order_id`` days after the epoch."""
    if props is not None:
        columns["order_props"] = [
            entry and {"prop_name": entry[0], "prop_value": entry[1]} for entry in props
        ]
    defaults = {
        "load_type": "DATA",
        "entity_nid": 1,
        "source_nid": 1,
        "load_time": order_id * DAY_MILLIS,
    }
    return {
        "order_id": order_id,
        "order_version": version,
        "load_status": status,
        **defaults,
        **columns,
    }


def test_outcome_is_derived_from_latest_status_and_message(spark):
    states = [
        make_order_state(1, "FAILED"),
        make_order_state(2, "FAILED"),
        make_order_state(2, "RUNNING", version=1),
        make_order_state(3, entity_nid=2, info_message="Task FAILED, retried"),
        make_order_state(
            4,
            "FAILED",
            entity_nid=3,
            info_message=f"x, {ledger.HEADER_MISMATCH_MESSAGE}",
        ),
        make_order_state(5, entity_nid=None),
    ]
    actual = collect_sorted(
        ledger.get_latest_loads(table(spark, "work_orders", states * 2)),
        "entity_nid",
        "outcome",
    )
    assert actual == [(1, "RUNNING"), (2, "FAILED"), (3, "FAILED_SCHEMA_CHANGE")]


def test_setting_changes_distinguish_null_from_missing(spark):
    states = [
        make_order_state(
            1, props=[("kept", "x"), ("kept", "1"), ("gone", None), ("set", None)]
        ),
        make_order_state(2),
        make_order_state(
            3,
            props=[None, ("set", ""), ("kept", "1"), ("new", None), (None, "nameless")],
        ),
    ]
    changes_df = ledger.detect_setting_changes(table(spark, "work_orders", states))
    assert collect_sorted(
        changes_df, "prop_name", "previous_order_id", "change_kind"
    ) == [
        ("gone", 1, "removed"),
        ("new", 1, "added"),
        ("set", 1, "changed"),
    ]


def test_null_settings_inherit_but_empty_strings_override(spark):
    order = make_order_state(
        1,
        props=[
            ("a", "first"),
            ("a", ""),
            ("a", None),
            ("b", None),
            ("entityProp.c", "copy"),
        ],
    )
    property_rows = make_property_rows(1, {"a": "e", "b": "e", "c": None}) + [
        (1, "source", name, "s") for name in "bc"
    ]
    settings_df = properties.resolve_effective_settings(
        table(spark, "cat_properties", property_rows),
        table(spark, "work_orders", [order]),
    )
    assert collect_sorted(settings_df) == [
        (1, "a", "", "load"),
        (1, "b", "e", "entity"),
        (1, "c", "s", "source"),
    ]


def test_termination_applies_limit_first_preserves_history_and_is_idempotent(
    spark, lake
):
    loads = [
        make_order_state(n, status, entity_name="offers")
        for n, status in enumerate(["RUNNING", "RUNNING", "FINISHED"])
    ]
    other_orders = [
        make_order_state(7, "RUNNING", entity_nid=2),
        make_order_state(8, "RUNNING", load_type="PREPARE", workflow_name="nightly"),
    ]
    lake.append_states(table(spark, "work_orders", loads + other_orders))
    requests_df = ledger_updates.terminate_loads(lake, entity="offers", newest=2)
    assert collect_sorted(requests_df, "order_id", "recency", "order_version") == [
        (1, 2, 1)
    ]
    assert ledger_updates.terminate_loads(lake, entity="offers", newest=2).isEmpty()
    assert ledger_updates.terminate_workflows(lake, "Nightly").isEmpty()
    assert collect_sorted(ledger_updates.terminate_workflows(lake), "order_id") == [
        (8,)
    ]
    history = collect_sorted(
        lake.ledger().where("order_id = 1"), "load_status", "entity_name"
    )
    assert history == [("RUNNING", "offers"), ("TERMINATION_REQUESTED", "offers")]


def test_pages_are_flattened_or_quarantined(spark, tmp_path):
    settings = [
        {"name": "entityProp.a", "value": None},
        {"name": "b", "value": 'x,"y"'},
    ]
    page = json.dumps({"subList": [{"workorderProp": settings, "id": 1}, {"id": 2}]})
    # The malformed pages are synthetic test data.
    malformed_pages = [
        page[:-1],
        page + " junk",
        page + "] junk",
        f"[{page}]",
        "{'subList': []}",
        '{"subList": 1}',
        "<html>401",
    ]
    texts = [page + "200", '{"subList": []}', *malformed_pages]
    lines_df = table(
        spark,
        "log_lines",
        [("/captures/a.json", line_no, text) for line_no, text in enumerate(texts)] * 2,
    )
    listing = ledger_updates.flatten_pages(lines_df, str(tmp_path))
    assert collect_sorted(listing.loads, "order_id") == [(1,), (2,)]
    assert collect_sorted(
        listing.properties, "prop_scope", "prop_name", "prop_value"
    ) == [
        ("entity", "a", None),
        ("load", "b", 'x,"y"'),
    ]
    assert [
        text for _, text in collect_sorted(listing.quarantine, "line_no", "line_text")
    ] == malformed_pages


def test_duration_model_beats_baseline_on_holdout_set(spark, tmp_path):
    input_dir = data_dir("sf0.1")
    cutoff = to_epoch_millis(datetime(2024, 10, 1))
    predictions = collect_sorted(
        load_duration_model(spark, input_dir, out_dir=str(tmp_path))
    )
    orders_df = build_training_data(read_table(spark, input_dir, "work_orders"))
    train, holdout = (
        np.array(
            collect_sorted(
                orders_df.where(f"load_time {op} {cutoff}"), "log_size", "log_ms"
            )
        )
        for op in ("<", ">=")
    )
    baseline_error = np.abs(
        np.polyval(np.polyfit(*train.T, 1), holdout[:, 0]) - holdout[:, 1]
    ).mean()
    model_error = np.mean(
        [abs(math.log(predicted / actual)) for _, actual, predicted in predictions]
    )
    assert len(predictions) == len(holdout)
    assert model_error < 0.8 * baseline_error
    assert tuple(spark.read.parquet(f"{tmp_path}/errors").first()) == pytest.approx(
        (model_error, baseline_error), abs=1e-4
    )
    saved_model = DurationModel.load(spark, f"{tmp_path}/model")
    assert saved_model == DurationModel.fit(
        orders_df.where(f"load_time < {cutoff}").repartition(5)
    )


@pytest.mark.parametrize("training_orders, expected", [(0, None), (1, 500), (30, 500)])
def test_duration_model_handles_small_or_constant_training_data(
    spark, tmp_path, training_orders, expected
):
    states = [
        make_order_state(-n, order_size=10, start_time=0, end_time=500)
        for n in range(1, training_orders + 1)
    ]
    states.append(
        make_order_state(1, order_size=2**62, start_time=0, end_time=7, entity_nid=None)
    )
    predictions_df = reports.train_duration_model(
        table(spark, "work_orders", states), datetime(1970, 1, 1), str(tmp_path)
    )
    assert collect_sorted(predictions_df) == [
        (1, 7, expected and pytest.approx(expected, rel=1e-4))
    ]


def test_duration_model_uses_rare_values_of_high_cardinality_features(spark, tmp_path):
    def make_load(order_id, mode):
        metrics = {
            "order_size": 10 + order_id % 7,
            "start_time": 0,
            "end_time": 100_000 if mode == "rare" else 100,
        }
        return make_order_state(order_id, props=[("mode", mode)], **metrics)

    modes = [str(i) for i in range(200)] * 12 + ["rare"] * 9
    states = [
        *(make_load(-i, mode) for i, mode in enumerate(modes, start=1)),
        make_load(1, "rare"),
    ]
    predictions_df = reports.train_duration_model(
        table(spark, "work_orders", states), datetime(1970, 1, 1), str(tmp_path)
    )
    assert predictions_df.first().predicted_ms > 300


def test_type_mismatch_in_page_nulls_only_the_invalid_element(spark, tmp_path):
    order = {
        "id": 5,
        "recordCount": "many",
        "workorderProp": [3, {"name": "a", "value": 1}],
    }
    page = json.dumps(
        {"subList": [7, order, {"id": 6, "workorderProp": {"name": "no list"}}]}
    )
    listing = ledger_updates.flatten_pages(
        table(spark, "log_lines", [("/captures/a.json", 1, page)]), str(tmp_path)
    )
    assert collect_sorted(listing.loads, "order_id", "record_count") == [
        (None, None),
        (5, None),
        (6, None),
    ]
    assert collect_sorted(listing.properties, "prop_name", "prop_value") == [
        (None, None),
        ("a", "1"),
    ]
    assert listing.quarantine.isEmpty()
