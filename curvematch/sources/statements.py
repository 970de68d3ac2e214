"""Validate that a SQL statement is read-only by inspecting its parsed plan before execution."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.errors import ParseException
from pyspark.sql import SparkSession

from curvematch.errors import StatementError

# Node name prefixes for EXPLAIN, DESCRIBE and SHOW. Spark treats them as commands, but they are read-only.
_METADATA_STATEMENTS = ("Explain", "Describe", "Show")

# Logical plan classes with side effects, some of which can be nested inside a query.
_SIDE_EFFECT_NODE_TYPES = (
    "Command",
    "ParsedStatement",
    "InsertIntoDir",
    "ScriptTransformation",
    "Call",
)
_LOGICAL_PLAN_PACKAGE = "org.apache.spark.sql.catalyst.plans.logical"

# These can call any static Java method, so a query could use them to modify files.
_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")


def create_restricted_session(spark: SparkSession) -> SparkSession:
    """Create a session with the configuration of `spark`, but without its temp views or Java reflection functions."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session_state = session._jsparkSession.sessionState()
    for name in _REFLECTION_FUNCTIONS:
        session_state.functionRegistry().dropFunction(
            session_state.sqlParser().parseFunctionIdentifier(name)
        )
    return session


def require_read_only(spark: SparkSession, statement: str) -> None:
    """Raise a `StatementError` unless `statement` is a query, EXPLAIN, DESCRIBE or SHOW.

    The check uses the parsed plan rather than keywords, so comments cannot hide a write and string literals cannot
    be mistaken for one. Invalid SQL raises Spark's `ParseException`. A query can still call any function registered
    in the session, so run it in a session from `create_restricted_session`.
    """
    parser = spark._jsparkSession.sessionState().sqlParser()
    plan = parser.parsePlan(statement)
    for node in _walk_plan(spark, plan):
        if _has_side_effect(spark, node):
            raise StatementError(
                f"only statements that read are allowed, and this one has {node.nodeName()}"
            )
    if not (
        _resolve_identifier(spark, plan).nodeName().startswith(_METADATA_STATEMENTS)
        or _is_query(parser, statement)
    ):
        raise StatementError(
            f"only statements that read are allowed, and this is {plan.nodeName()}"
        )


def _is_query(parser: JavaObject, statement: str) -> bool:
    """Return whether `statement` parses as a query, so that unknown statement types are rejected.

    Spark's query grammar does not allow a trailing semicolon, so parsing is retried without it.
    """
    try:
        parser.parseQuery(statement)
    except ParseException:
        return ";" in statement and _is_query(parser, statement.rpartition(";")[0])
    return True


def _has_side_effect(spark: SparkSession, node: JavaObject) -> bool:
    node_name = node.nodeName()
    gateway = spark.sparkContext._gateway
    if node_name.startswith(_METADATA_STATEMENTS):
        return False
    # The effects of EXECUTE IMMEDIATE are only known at runtime.
    return "ExecuteImmediate" in node_name or any(
        is_instance_of(gateway, node, f"{_LOGICAL_PLAN_PACKAGE}.{node_type}")
        for node_type in _SIDE_EFFECT_NODE_TYPES
    )


def _walk_plan(spark: SparkSession, plan: JavaObject) -> Iterator[JavaObject]:
    """Yield every plan node, including those in subqueries, CTEs and the statement under an EXPLAIN."""
    stack = [plan]
    while stack:
        node = _resolve_identifier(spark, stack.pop())
        yield node
        if node.nodeName() == "ExplainCommand":
            stack.append(node.logicalPlan())
        for children in (node.children(), node.innerChildren()):
            stack.extend(map(children.apply, range(children.size())))


def _resolve_identifier(spark: SparkSession, node: JavaObject) -> JavaObject:
    """Resolve IDENTIFIER(...) with a placeholder table name, since the node type is unknown until it has one."""
    while node.nodeName() == "PlanWithUnresolvedIdentifier":
        node = node.planBuilder().apply(
            spark._jvm.PythonUtils.toSeq(["name"]), node.children()
        )
    return node
