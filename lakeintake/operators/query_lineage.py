"""Extract column-level lineage from a query's analysed logical plan.

Spark assigns every column an expression ID. Most operators pass IDs through or define new ones with an alias;
the rest (unions, common table expressions, grouping sets, generators) map columns by position.
Columns used only to join, filter, group, sort or define a window are excluded from the lineage.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

COPY = "copy"

# Maps each upstream (input, column) pair to the last transformation applied to it.
Origins = dict[tuple[str, str], str]
_Scope = Mapping[int, Origins]
# For expressions whose children do not all contribute to the value: the accessor for the child that does, or None.
_VALUE_ACCESSORS = {
    "WindowExpression": "windowFunction",
    "AggregateExpression": "aggregateFunction",
    "OuterReference": "e",
    **dict.fromkeys(("Rank", "DenseRank", "PercentRank")),
}


def find_referenced_tables(spark: SparkSession, query: str) -> set[tuple[str, ...]]:
    """Return the lowercase multipart names of the tables that ``query`` reads, excluding its own CTEs."""
    return set(
        _iter_external_table_names(
            spark._jsparkSession.sessionState().sqlParser().parseQuery(query),
            frozenset(),
        )
    )


class QueryLineage:
    """Column lineage of ``rows``: the ``origins`` of each output column and the inputs that were ``read``.

    An input is a subquery or table whose lowercase alias or ``database.table`` name is in ``inputs``.
    Any other stored table that the plan reads is listed in ``untraced``.
    """

    def __init__(self, rows: DataFrame, inputs: Collection[str]) -> None:
        self._inputs, self._definitions = inputs, {}
        self.read: set[str] = set()
        self.untraced: set[str] = set()
        self.origins = self._columns(rows._jdf.queryExecution().analyzed(), {})

    def _columns(self, node: Any, outer_scope: _Scope) -> list[Origins]:
        node_type = node.nodeName()
        output = _items(node.output())
        if (
            node_type == "SubqueryAlias"
            and (name := _get_qualified_alias(node)) in self._inputs
        ):
            self.read.add(name)
            return [{(name, column.name()): COPY} for column in output]
        if node_type == "WithCTE":
            self._definitions.update(
                {definition.id(): definition for definition in _items(node.cteDefs())}
            )
            return self._columns(node.plan(), outer_scope)
        if node_type == "CTERelationRef":
            if not isinstance(self._definitions[node.cteId()], list):
                self._definitions[node.cteId()] = self._columns(
                    self._definitions[node.cteId()], outer_scope
                )
            return self._definitions[node.cteId()]
        if node_type == "UnionLoop":
            return self._recursion(node, outer_scope)
        if node_type == "UnionLoopRef":
            return self._definitions[node.loopId()]
        if node_type.endswith("Relation") and node_type not in (
            "LocalRelation",
            "OneRowRelation",
        ):
            self.untraced.add(node.simpleString(5))
        children = [
            (child, self._columns(child, outer_scope))
            for child in _items(node.children())
        ]
        if node_type == "Union" or node_type.startswith("Intersect"):
            return [
                _merged(*branches)
                for branches in zip(*(columns for _, columns in children))
            ]
        scope = dict(outer_scope)
        for child, columns in children:
            scope.update(zip(map(_id, _items(child.output())), columns))
        scope.update(self._defined_by(node, scope))
        return [scope.get(_id(column), {}) for column in output]

    def _recursion(self, loop: Any, outer_scope: _Scope) -> list[Origins]:
        """Trace a recursive CTE to a fixed point, where no column gains a new origin."""
        previous = None
        current = self._columns(loop.anchor(), outer_scope)
        while previous is None or list(map(len, previous)) != list(map(len, current)):
            previous = self._definitions[loop.id()] = current
            current = list(
                map(_merged, previous, self._columns(loop.recursion(), outer_scope))
            )
        return current

    def _defined_by(self, node: Any, scope: _Scope) -> dict[int, Origins]:
        match node.nodeName():
            case "Expand":
                columns = zip(
                    _items(node.output()), *map(_items, _items(node.projections()))
                )
                return {
                    _id(attr): _merged(*(self._value(expr, scope) for expr in exprs))
                    for attr, *exprs in columns
                }
            case "Generate":
                return dict.fromkeys(
                    map(_id, _items(node.generatorOutput())),
                    self._value(node.generator(), scope),
                )
            case "LateralJoin":
                right = node.right().plan()
                return dict(
                    zip(map(_id, _items(right.output())), self._columns(right, scope))
                )
        expr_origins = [
            (expr, self._value(expr, scope)) for expr in _items(node.expressions())
        ]
        return {
            _id(expr): origins
            for expr, origins in expr_origins
            if expr.nodeName() == "Alias"
        }

    def _value(self, expr: Any, scope: _Scope) -> Origins:
        while expr.nodeName() == "Alias":
            expr = expr.child()
        origins = self._ingredients(expr, scope)
        return (
            origins
            if expr.nodeName() == "AttributeReference"
            else dict.fromkeys(origins, expr.sql())
        )

    def _ingredients(self, expr: Any, scope: _Scope) -> Origins:
        node_type = expr.nodeName()
        if node_type == "AttributeReference":
            return scope.get(_id(expr), {})
        if node_type in ("ScalarSubquery", "ListQuery", "Exists"):
            columns = self._columns(expr.plan(), scope)
            return {} if node_type == "Exists" else _merged(*columns)
        if node_type in _VALUE_ACCESSORS:
            children = (
                [getattr(expr, _VALUE_ACCESSORS[node_type])()]
                if _VALUE_ACCESSORS[node_type]
                else []
            )
        else:
            children = _items(expr.children())
        return _merged(*(self._ingredients(child, scope) for child in children))


def _merged(*origins: Origins) -> Origins:
    """Merge ``origins``. For the same source column, a transformation takes precedence over a direct copy."""
    entries = sorted(
        (entry for mapping in origins for entry in mapping.items()),
        key=lambda entry: entry[1] != COPY,
    )
    return dict(entries)


def _iter_external_table_names(
    plan: Any, visible_ctes: frozenset
) -> Iterator[tuple[str, ...]]:
    if plan.nodeName() == "UnresolvedRelation":
        yield from {
            tuple(part.lower() for part in _items(plan.multipartIdentifier()))
        } - visible_ctes
    for inner in _items(plan.innerChildren()):
        new_ctes = (
            {(inner.alias().lower(),)} if plan.nodeName() == "UnresolvedWith" else set()
        )
        yield from _iter_external_table_names(
            inner,
            (
                visible_ctes | new_ctes
                if new_ctes and plan.allowRecursion()
                else visible_ctes
            ),
        )
        visible_ctes |= new_ctes
    for child in _items(plan.children()):
        yield from _iter_external_table_names(child, visible_ctes)


def _get_qualified_alias(node: Any) -> str:
    return ".".join([*_items(node.identifier().qualifier())[-1:], node.alias()]).lower()


def _id(column: Any) -> int:
    return column.exprId().id()


def _items(sequence: Any) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]
