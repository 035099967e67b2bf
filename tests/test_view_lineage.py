import json

import pytest

from lakeintake.jobs.catalog import SALES_VIEWS, register_view_lineage
from lakeintake.operators import lineage
from lakeintake.operators.query_lineage import QueryLineage, find_referenced_tables
from lakeintake.plans import traced_views
from lakeintake.plans.views import VIEW_INPUTS, InvalidView
from tests.building import list_data_files, collect_sorted, table
from tests.comparing import data_dir, run_sql

# Maps each query to the expected source columns for each of its output columns.
LINEAGE_CASES = {
    "SELECT a + b, 1, x FROM t JOIN u ON c = y WHERE z > 0 ORDER BY c": "ab,,x",
    "SELECT a, count(*), count(b), sum(a) FILTER (WHERE c > 0) FROM t GROUP BY a HAVING max(c) > 0": "a,,b,a",
    "SELECT sum(a) OVER (PARTITION BY b ORDER BY c), rank() OVER (ORDER BY c), lag(b) OVER (ORDER BY a) FROM t": "a,,b",
    "SELECT a, b FROM t UNION SELECT x, 1.5 FROM u UNION ALL SELECT y, y FROM u": "axy,by",
    "SELECT a, a FROM t UNION ALL SELECT x, y FROM u": "ax,ay",
    "(SELECT a FROM t INTERSECT SELECT x FROM u) EXCEPT SELECT y FROM u": "ax",
    "WITH w(p, q) AS (SELECT a, b FROM t) SELECT l.p, r.q FROM w l, w r": "a,b",
    "WITH t AS (SELECT x AS a FROM u) SELECT a FROM t": "x",
    "SELECT (SELECT max(x) FROM u WHERE y = a), b IN (SELECT z FROM u), EXISTS (SELECT x FROM u) FROM t": "x,bz,",
    "SELECT a, sum(c), grouping(b) FROM t GROUP BY CUBE (a, b)": "a,c,",
    "SELECT e, a * 2 AS d, d + c FROM t LATERAL VIEW explode(transform(array(a), v -> v + b)) AS e": "ab,a,ac",
    "SELECT n FROM t, LATERAL (SELECT a + x AS n FROM u WHERE y = b)": "ax",
    "SELECT a FROM t FULL JOIN (SELECT x AS a FROM u) USING (a)": "ax",
    "SELECT * FROM t UNPIVOT (v FOR k IN (a, b))": "c,,ab",
    "WITH RECURSIVE r(p, q, s) AS (SELECT a, b, c FROM t UNION ALL SELECT q, s, s FROM r) SELECT * FROM r": "abc,bc,c",
}


@pytest.mark.parametrize("query", LINEAGE_CASES)
def test_output_columns_are_traced_to_source_columns(spark, query):
    input_ctes = "t AS (FROM (SELECT 1 a, 2 b, 3 c) `s.t`), u AS (FROM (SELECT 1 x, 2 y, 3 z) `s.u`)"
    query_lineage = QueryLineage(
        spark.sql(f"WITH {input_ctes} ({query})"), ["s.t", "s.u"]
    )
    assert (
        ",".join(
            "".join(sorted(name for _, name in origins))
            for origins in query_lineage.origins
        )
        == LINEAGE_CASES[query]
    )


def test_referenced_tables_exclude_cte_names(spark):
    query = "WITH t AS (FROM T), v AS (FROM t, s.v) SELECT (WITH RECURSIVE r AS (FROM r, u) FROM r) FROM v"
    assert find_referenced_tables(spark, query) == {("t",), ("s", "v"), ("u",)}


def test_report_includes_column_level_lineage_for_sales_views(spark):
    actual = register_view_lineage(spark, data_dir("sf0.001")).collect()
    parents_by_column = {
        "v_sales.order_id": "orders.o_orderkey",
        "v_sales.segment": "customer.c_mktsegment orders.o_orderpriority",
        "v_sales.exposure": "orders.o_totalprice customer.c_acctbal",
        "v_segments.segment": "v_sales.segment customer.c_name",
        "v_segments.peak": "v_sales.exposure customer.c_acctbal",
    }
    view_ctes = ", ".join(f"{name} AS ({query})" for name, query in SALES_VIEWS.items())
    expected = []
    for child, parents in parents_by_column.items():
        count = run_sql(
            f"WITH {view_ctes} SELECT count({child}) FROM {child.partition('.')[0]}",
            data_dir("sf0.001"),
        )
        expected += [(parent, child, count[0][0].as_py()) for parent in parents.split()]
    assert sorted(
        (".".join(row[1:3]), ".".join(row[5:7]), row.value_count) for row in actual
    ) == sorted(expected)
    assert all(row.calculation and row.child_source_name == "explore" for row in actual)


def test_resaving_view_replaces_lineage_and_invalid_view_writes_nothing(
    spark, lake, tmp_path
):
    table(spark, "a int, b string", [(1, "")]).write.parquet(f"{tmp_path}/t")
    traced_views.register_folders(lake, "shop", {"t": f"{tmp_path}/t"})
    traced_views.save_view(lake, "mine", "low", "SELECT a AS x, b AS unused FROM T")
    traced_views.save_view(
        lake,
        "mine",
        "high",
        "SELECT x FROM mine.low WHERE EXISTS (SELECT 1 FROM shop.t)",
    )
    assert collect_sorted(
        traced_views.save_view(
            lake, "mine", "low", "SELECT 1 AS y, upper(b) AS x FROM t"
        )
    ) == [(1, None)]
    edges = collect_sorted(
        lineage.edges(lake.catalog()),
        "parent_entity_name",
        "parent_field_name",
        "child_entity_name",
    )
    assert (
        edges == [("low", "x", "high"), ("t", "b", "low")]
        and lake.catalog().relations.count() == 2
    )
    assert collect_sorted(traced_views.view_rows(lake, "mine", "high")) == [(None,)]
    inputs = collect_sorted(
        lake.catalog().properties.where(f"prop_name = '{VIEW_INPUTS}'"), "prop_value"
    )
    assert [list(json.loads(text)) for (text,) in inputs] == [
        ["mine.low", "shop.t"],
        ["shop.t"],
    ]

    files_before = list_data_files(lake)
    invalid_queries = [
        "SELECT x FROM nowhere",
        "DROP VIEW mine.high",
        "SELECT x FROM high",
        "SELECT a FROM t",
    ]
    for query in [*invalid_queries, f"SELECT a AS x FROM parquet.`{tmp_path}/t`"]:
        with pytest.raises(InvalidView):
            traced_views.save_view(lake, "mine", "low", query)
    assert list_data_files(lake) == files_before and spark.table(
        "mine.low"
    ).columns == ["y", "x"]
