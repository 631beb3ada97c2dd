"""Key and range constraints. Parquet does not enforce them, so violations are counted after loading."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staylens.functions.quoting import identifier, literal
from staylens.operators.rows import union_all


class Constraint(NamedTuple):
    """A single-column constraint. A foreign key references the column of the same name in the ``parent`` table."""

    table: str
    column: str
    rule: str
    parent: str | None = None


# For each rule, a SQL expression giving the number of violating rows per distinct value.
_VIOLATION_EXPRS = {
    "not_null": "if(value IS NULL, copies, 0)",
    "unique": "if(value IS NULL, 0, copies - 1)",
    "foreign_key": "if(value IS NULL OR has_parent, 0, copies)",
    "fits_integer": "if(value IS NOT NULL AND try_cast(value AS INT) IS NULL, copies, 0)",
}

_PRIMARY_KEYS = (
    ("listings", "id"),
    ("reviews", "id"),
    ("fact_listings", "listing_id"),
    ("dim_neighbourhood", "neighbourhood_id"),
    ("dim_neighbourhood", "neighbourhood_name"),
    ("dim_property_type", "property_type_id"),
    ("dim_property_type", "room_type"),
    ("dim_investment_grade", "grade_id"),
    ("dim_investment_grade", "grade_name"),
)

CONSTRAINTS = (
    *(
        Constraint(table, column, rule)
        for table, column in _PRIMARY_KEYS
        for rule in ("not_null", "unique")
    ),
    Constraint("fact_listings", "neighbourhood_id", "foreign_key", "dim_neighbourhood"),
    Constraint("fact_listings", "property_type_id", "foreign_key", "dim_property_type"),
    Constraint("fact_listings", "grade_id", "foreign_key", "dim_investment_grade"),
    Constraint("stg_calendar", "listing_id", "foreign_key", "fact_listings"),
    Constraint("stg_reviews", "listing_id", "foreign_key", "fact_listings"),
    Constraint("fact_listings", "listing_id", "fits_integer"),
    Constraint("fact_listings", "host_id", "fits_integer"),
)


def check_constraints(
    tables: Mapping[str, DataFrame], constraints: Sequence[Constraint] = CONSTRAINTS
) -> DataFrame:
    """Return one row per constraint with its violation count. Rules on the same column are checked in one pass."""
    rules_by_column = defaultdict(list)
    for table, column, rule, parent in constraints:
        rules_by_column[table, column, parent].append(rule)
    return union_all(
        _check_column(tables, *target, rules)
        for target, rules in rules_by_column.items()
    )


def _check_column(
    tables: Mapping[str, DataFrame],
    table: str,
    column: str,
    parent: str | None,
    rules: list[str],
) -> DataFrame:
    value_expr = f"{identifier(column)} AS value"
    values = tables[table].selectExpr(value_expr, "1L AS copies", "false AS has_parent")
    if parent:
        values = values.union(tables[parent].selectExpr(value_expr, "0L", "true"))
    value_counts = values.groupBy("value").agg(
        expr("sum(copies) AS copies"), expr("bool_or(has_parent) AS has_parent")
    )
    violations_sql = ", ".join(
        f"{literal(rule)}, coalesce(sum({_VIOLATION_EXPRS[rule]}), 0)" for rule in rules
    )
    totals = value_counts.selectExpr(
        "coalesce(sum(copies), 0) AS checked_rows", f"map({violations_sql}) AS by_rule"
    )
    return totals.selectExpr(
        "checked_rows", "explode(by_rule) AS (rule, violations)"
    ).selectExpr(
        f"{literal(table)} AS table_name",
        f"{literal(column)} AS column_name",
        "rule",
        "checked_rows",
        "violations",
    )
