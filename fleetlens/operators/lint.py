"""Anti-pattern checks over a table of SQL statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    lower,
)

from fleetlens.functions.columns import (
    bind,
    lookup,
    true_condition_names,
    normalize_whitespace,
)
from fleetlens.operators.digest import deduplicate_events
from fleetlens.rules.statements import RISK_LEVELS, LintRule


def _violated_rule_names(
    text_col: str, rules: Sequence[LintRule], min_risk: str
) -> Column:
    enabled_rules = [
        rule
        for rule in rules
        if RISK_LEVELS.index(rule.risk) >= RISK_LEVELS.index(min_risk)
    ]
    return bind(
        lower(normalize_whitespace(text_col)),
        lambda normalized: true_condition_names(
            {rule.name: rule.fires(normalized) for rule in enabled_rules}
        ),
    )


def _lookup_risk(rules: Sequence[LintRule]) -> Column:
    return lookup({rule.name: rule.risk for rule in rules}, "rule_name").alias("risk")


def lint_statements(
    statements: DataFrame, rules: Sequence[LintRule], min_risk: str = "N"
) -> DataFrame:
    """Return one row per ``statement`` and violated rule, adding ``rule_name`` and ``risk``."""
    violated_rule = explode(_violated_rule_names("statement", rules, min_risk))
    return statements.withColumn("rule_name", violated_rule).select(
        "*", _lookup_risk(rules)
    )


def lint_workload(
    events: DataFrame, rules: Sequence[LintRule], min_risk: str = "N"
) -> DataFrame:
    """Count the logged queries that violate each rule and the distinct servers that ran them."""
    queries = events.where((col("cmd") == "Query") & col("arg").isNotNull())
    return (
        deduplicate_events(
            queries,
            "server",
            _violated_rule_names("arg", rules, min_risk).alias("broken"),
        )
        .withColumn("rule_name", explode_outer("broken"))
        .where(col("rule_name").isNotNull())
        .groupBy("rule_name")
        .agg(count("*").alias("events"), count_distinct("server").alias("servers"))
        .select("rule_name", _lookup_risk(rules), "events", "servers")
    )
