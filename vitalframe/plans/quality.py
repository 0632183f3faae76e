"""Data checks: violation listings per kind of check, and the fused check suite.

A check passes when it finds no failures.  The suite evaluates all row-level
checks of one table (not-null, accepted values, ranges) in a single aggregate
over one scan, each uniqueness check as one keyed aggregation and each
relationship as one anti join, and unions the results into one report.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .check_catalog import Check

REPORT_COLUMNS = ["layer", "table_name", "column_name", "check_name", "failures", "passed"]


def _accepted(c: Column, values: Sequence) -> Column:
    return c.isin(*values)


def _outside(c: Column, low, high) -> Column:
    return (c < F.lit(low)) | (c > F.lit(high))


# --- violation listings -------------------------------------------------------------


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull()).groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def accepted_values_violations(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with their row counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~_accepted(c, values)).groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def relationship_violations(child: DataFrame, column: str, parent: DataFrame,
                            parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row."""
    keys = parent.select(F.col(parent_column).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def range_violations(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows whose non-NULL value lies outside the inclusive range."""
    return df.where(_outside(F.col(column), low, high))


# --- the suite ----------------------------------------------------------------------


def _sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(v, bool):
        return "true" if v else "false"
    return repr(v)


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _tag_sql(i: int, value: str | None, integral: bool = False, rows: int = 1, parent: int = 0) -> str:
    """One tag: check index, the value (integers kept as integers), rows, parent mark."""
    vl = f"CAST({value} AS BIGINT)" if value is not None and integral else "CAST(NULL AS BIGINT)"
    vs = f"CAST({value} AS STRING)" if value is not None and not integral else "CAST(NULL AS STRING)"
    return (f"named_struct('i', {i}, 'vl', {vl}, 'vs', {vs}, 'n', CAST({rows} AS BIGINT), "
            f"'parent', {parent})")


_INTEGRAL = ("ByteType", "ShortType", "IntegerType", "LongType")


def _is_integral(df: DataFrame, column: str) -> bool:
    return type(df.schema[column].dataType).__name__ in _INTEGRAL


def _check_tags(i: int, chk: Check, tables: Mapping[str, DataFrame]) -> list[tuple[str, str]]:
    """(table, SQL expression) pairs: the tag a row emits for one check, or NULL."""
    c = _ident(chk.column)
    if chk.check == "not_null":
        return [(chk.table, f"CASE WHEN {c} IS NULL THEN {_tag_sql(i, None)} END")]
    if chk.check == "range":
        cond = f"{c} < {_sql_literal(chk.low)} OR {c} > {_sql_literal(chk.high)}"
        return [(chk.table, f"CASE WHEN {cond} THEN {_tag_sql(i, None)} END")]
    integral = _is_integral(tables[chk.table], chk.column)
    if chk.check == "accepted_values":
        values = ", ".join(_sql_literal(v) for v in chk.values)
        return [(chk.table, f"CASE WHEN {c} IS NOT NULL AND NOT ({c} IN ({values})) "
                            f"THEN {_tag_sql(i, c, integral)} END")]
    if chk.check == "unique":
        return [(chk.table, f"CASE WHEN {c} IS NOT NULL THEN {_tag_sql(i, c, integral)} END")]
    if chk.check == "relationships":
        ptable, pcol = chk.parent
        pc = _ident(pcol)
        both = integral and _is_integral(tables[ptable], pcol)
        return [(chk.table, f"CASE WHEN {c} IS NOT NULL THEN {_tag_sql(i, c, both)} END"),
                (ptable, f"CASE WHEN {pc} IS NOT NULL THEN {_tag_sql(i, pc, both, 0, 1)} END")]
    raise ValueError(f"unknown check {chk.check!r}")


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate checks over named tables into ``(layer, table_name, column_name,
    check_name, failures, passed)``, one row per check.

    Every table is scanned once.  Each row emits small tags ``(check, value)``:
    a NULL for a not-null check, an out-of-range mark, a value outside an
    accepted list, every value of a column that must be unique, every child key
    and every parent key of a relationship.  All tables' tags go through one
    keyed aggregation on ``(check, value)`` -- combined map-side, so a value
    held by a third of all rows costs one row per task -- and one tiny
    aggregation per check turns the groups into failure counts:

    * not-null, range: rows tagged;
    * accepted values: distinct failing values;
    * unique: values with two or more rows;
    * relationships: child rows in groups that no parent row joined.

    No join and no per-check scan is needed, whatever the number of checks.
    Tag expressions are generated as SQL text, one expression per table, so
    building the plan stays cheap for hundreds of checks.
    """
    checks = list(checks)
    spark = next(iter(tables.values())).sparkSession
    tags: dict[str, list[str]] = defaultdict(list)
    for i, chk in enumerate(checks):
        for table, expr in _check_tags(i, chk, tables):
            tags[table].append(expr)

    streams = []
    for name, exprs in tags.items():
        # explode, then filter: both stay in generated code (a lambda filter would not)
        streams.append(tables[name].selectExpr(f"explode(array({', '.join(exprs)})) AS t")
                       .where("t IS NOT NULL").selectExpr("t.*"))
    tagged = streams[0]
    for s_ in streams[1:]:
        tagged = tagged.unionByName(s_)
    groups = tagged.groupBy("i", "vl", "vs").agg(F.sum("n").alias("n"), F.max("parent").alias("parent"))
    per_check = groups.groupBy("i").agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("n") > 0).alias("values"),
        F.count_if(F.col("n") > 1).alias("repeated"),
        F.sum(F.when(F.col("parent") == 0, F.col("n")).otherwise(F.lit(0))).alias("orphans"))
    specs = spark.createDataFrame(
        [(i, c.layer, c.table, c.column, c.check) for i, c in enumerate(checks)],
        "i int, layer string, table_name string, column_name string, check_name string")
    j = F.broadcast(specs).join(per_check, "i", "left")
    kind = F.col("check_name")
    failures = (F.when(kind.isin("not_null", "range"), F.col("rows"))
                .when(kind == "accepted_values", F.col("values"))
                .when(kind == "unique", F.col("repeated"))
                .otherwise(F.col("orphans")))
    failures = F.coalesce(failures, F.lit(0)).cast("bigint")
    return j.select("layer", "table_name", "column_name", "check_name",
                    failures.alias("failures"), (failures == 0).alias("passed"))


# --- per-kind listings over many declarations ---------------------------------------


def list_violations(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Failing values of unique, accepted-value or relationship checks, as text.

    Returns ``(table_name, column_name, value, rows)``; integer keys render as
    plain digits.
    """
    parts = []
    for chk in checks:
        t = tables[chk.table]
        if chk.check == "unique":
            v = unique_violations(t, chk.column).select(
                F.col("value").cast("string").alias("value"), F.col("occurrences").alias("rows"))
        elif chk.check == "accepted_values":
            v = accepted_values_violations(t, chk.column, chk.values).select(
                F.col("value").cast("string").alias("value"), "rows")
        elif chk.check == "relationships":
            orphans = relationship_violations(t.select(chk.column), chk.column,
                                              tables[chk.parent[0]], chk.parent[1])
            v = orphans.groupBy(F.col(chk.column).cast("string").alias("value")).agg(
                F.count(F.lit(1)).alias("rows"))
        else:
            raise ValueError(f"no value listing for {chk.check}")
        parts.append(v.select(F.lit(chk.table).alias("table_name"),
                              F.lit(chk.column).alias("column_name"), "value",
                              F.col("rows").cast("bigint").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
