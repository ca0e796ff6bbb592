"""Restrict untrusted SQL to read-only queries on the dashboard view.

Spark executes commands eagerly, and even analysing a query accesses the paths it references. Each
statement is therefore parsed with Spark's parser first, and submitted only if every node in its
syntax tree is on the allowlist.
"""

import re
from collections.abc import Callable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from assaylake.errors import RefusedStatementError

VIEW_NAME = "V_DASHBOARD"
ALLOWED_FUNCTIONS = {"count", "sum", "avg", "min", "max", "round", "abs"}

# Allowlists of logical plan and expression node types.
_PROJECTION_NODES = {"Project", "Aggregate"}
_ALLOWED_PLAN_NODES = _PROJECTION_NODES | {
    "UnresolvedRelation",
    "OneRowRelation",
    "SubqueryAlias",
    "UnresolvedSubqueryColumnAliases",
    "UnresolvedWith",
    "Join",
    "Filter",
    "UnresolvedHaving",
    "WithWindowDefinition",
    "Distinct",
    "Union",
    "Intersect",
    "Except",
    "Sort",
    "GlobalLimit",
    "LocalLimit",
    "Offset",
}
_SUBQUERY_NODES = {"ScalarSubquery", "Exists", "ListQuery"}
_ALLOWED_EXPRESSION_NODES = _SUBQUERY_NODES | {
    "UnresolvedAttribute",
    "UnresolvedOrdinal",
    "UnresolvedAlias",
    "Alias",
    "Literal",
    "SortOrder",
    "UnresolvedFunction",
    "Cast",
    "CaseWhen",
    "CreateNamedStruct",
    "Concat",
    "Rollup",
    "Cube",
    "GroupingSets",
    "Add",
    "Subtract",
    "Multiply",
    "Divide",
    "IntegralDivide",
    "Remainder",
    "UnaryMinus",
    "UnaryPositive",
    "BitwiseAnd",
    "BitwiseOr",
    "BitwiseXor",
    "BitwiseNot",
    "And",
    "Or",
    "Not",
    "EqualTo",
    "EqualNullSafe",
    "LessThan",
    "LessThanOrEqual",
    "GreaterThan",
    "GreaterThanOrEqual",
    "IsNull",
    "IsNotNull",
    "In",
    "InSubquery",
    "Like",
    "ILike",
    "RLike",
    "LikeAny",
    "LikeAll",
    "NotLikeAny",
    "NotLikeAll",
    "UnresolvedWindowExpression",
    "WindowExpression",
    "WindowSpecDefinition",
    "UnspecifiedFrame",
    "SpecifiedWindowFrame",
    "UnboundedPreceding",
    "UnboundedFollowing",
    "CurrentRow",
}

# Operators that parse as function calls, and functions that parse as column references.
_OPERATOR_FUNCTIONS = {"between"}
_NILADIC_FUNCTIONS = {
    "current_date",
    "current_time",
    "current_timestamp",
    "current_user",
    "session_user",
    "user",
}

_SESSION_SETTINGS = {
    "spark.sql.variable.substitute": "false",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.caseSensitive": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.execution.topKSortFallbackThreshold": "100000",
}

# Operations that are allowed but scale poorly, matched against the optimised plan string.
_EXPENSIVE_PLAN_PATTERNS = {
    r"Join (Inner|Cross)$": "It pairs every row of one side with every row of the other.",
    r"windowspecdefinition\((\S+ (ASC|DESC) |specifiedwindowframe)": (
        "A window without PARTITION BY takes all its rows in one task."
    ),
}


def _iter_jvm_collection(collection: JavaObject) -> Iterator:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()


def _qualified_name(name_parts: JavaObject) -> str:
    return ".".join(_iter_jvm_collection(name_parts)).lower()


def _validate_node_type(node: JavaObject) -> str:
    node_type = node.nodeName().rstrip("$")
    if "Star" in node_type:
        raise RefusedStatementError("Columns must be named; a star is not allowed.")
    if node_type not in _ALLOWED_PLAN_NODES | _ALLOWED_EXPRESSION_NODES or (
        node_type == "UnresolvedWith" and node.allowRecursion()
    ):
        raise RefusedStatementError(
            f"Only a plain SELECT may run, and this has {node_type}."
        )
    if node_type == "CreateNamedStruct" and node.prettyName() == "struct":
        raise RefusedStatementError("The function struct is not allowed.")
    if node_type in ("UnresolvedFunction", "UnresolvedAttribute"):
        name = _qualified_name(node.nameParts())
        is_call = node_type == "UnresolvedFunction" or name in _NILADIC_FUNCTIONS
        if is_call and name not in ALLOWED_FUNCTIONS | _OPERATOR_FUNCTIONS:
            raise RefusedStatementError(f"The function {name} is not allowed.")
    return node_type


def _iter_nested_trees(node: JavaObject, node_type: str) -> Iterator[JavaObject]:
    """Yield the expressions, subquery plans and window definitions that `children()` omits."""
    if node_type in _ALLOWED_PLAN_NODES:
        yield from _iter_jvm_collection(node.expressions())
    if node_type in _SUBQUERY_NODES:
        yield node.plan()
    if node_type == "WithWindowDefinition":
        yield from _iter_jvm_collection(node.windowDefinitions().values())


def _validate_and_iter_tables(
    node: JavaObject, cte_names: frozenset[str], is_projected: bool = False
) -> Iterator[str]:
    """Recursively validate a tree and yield the tables it references, excluding CTEs in scope."""
    node_type = _validate_node_type(node)
    if node_type == "UnresolvedRelation":
        if not is_projected:
            raise RefusedStatementError("Columns must be named in a SELECT list.")
        table = _qualified_name(node.multipartIdentifier())
        if "." in table or table not in cte_names:
            yield table
    if node_type == "UnresolvedWith":
        for cte in _iter_jvm_collection(node.cteRelations()):
            yield from _validate_and_iter_tables(cte._2(), cte_names)
            cte_names |= {cte._1().lower()}
    for tree in _iter_nested_trees(node, node_type):
        yield from _validate_and_iter_tables(tree, cte_names)
    for child in _iter_jvm_collection(node.children()):
        yield from _validate_and_iter_tables(
            child, cte_names, is_projected or node_type in _PROJECTION_NODES
        )


def get_cost_warnings(df: DataFrame) -> list[str]:
    """Return warnings for operations that may be slow at scale. Results are never truncated."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [
        message
        for pattern, message in _EXPENSIVE_PLAN_PATTERNS.items()
        if re.search(pattern, plan, re.MULTILINE)
    ]


class ReadOnlyDashboard:
    """An isolated session whose only view is the DataFrame returned by `load_dashboard`."""

    def __init__(
        self, spark: SparkSession, load_dashboard: Callable[[SparkSession], DataFrame]
    ):
        self._session = spark.newSession()
        partitions_key = "spark.sql.shuffle.partitions"
        for key, value in {
            partitions_key: spark.conf.get(partitions_key),
            **_SESSION_SETTINGS,
        }.items():
            self._session.conf.set(key, value)
        load_dashboard(self._session).createOrReplaceTempView(VIEW_NAME)

    def query(self, statement: str | None) -> DataFrame:
        """Return the statement's DataFrame, or raise RefusedStatementError if validation fails."""
        if not statement or statement.isspace():
            raise RefusedStatementError("There is no statement.")
        try:
            tables = set(_validate_and_iter_tables(self._parse(statement), frozenset()))
        except (ParseException, RecursionError) as error:
            raise RefusedStatementError(
                "The text cannot be read as one statement."
            ) from error
        if tables != {VIEW_NAME.lower()}:
            table_names = ", ".join(sorted(tables)) or "nothing"
            raise RefusedStatementError(
                f"A statement must read {VIEW_NAME} alone; this reads {table_names}."
            )
        return self._session.sql(statement)

    def _parse(self, statement: str) -> JavaObject:
        """Parse with this session temporarily active, because the parser uses the active config."""
        session_class = self._session._jvm.org.apache.spark.sql.SparkSession
        isolated_session = self._session._jsparkSession
        previous_session = session_class.active()
        session_class.setActiveSession(isolated_session)
        try:
            return isolated_session.sessionState().sqlParser().parsePlan(statement)
        finally:
            session_class.setActiveSession(previous_session)
