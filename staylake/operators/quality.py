"""Data tests of the models: unique, not-null and relationship checks.

Each check is an aggregate or anti join over the model; a report gathers
every check with its failure count so callers can refuse to publish.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Relationship:
    name: str
    child_model: str
    child_column: str
    parent_model: str
    parent_column: str


def check_unique(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-null values that occur in more than one row."""
    return (df.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "occurrences"))


def check_not_null(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """Null count of every listed column in one pass over the model."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("nulls")) for c in columns]))
        .alias("s"))
    return stacked.select(F.lit(model).alias("model"), "s.column_name", "s.nulls")


def check_relationship(child: DataFrame, parent: DataFrame, rel: Relationship) -> DataFrame:
    """Non-null child keys with no parent row, with their child row counts."""
    c = child.filter(F.col(rel.child_column).isNotNull()).groupBy(
        F.col(rel.child_column).alias("child_value")).agg(F.count(F.lit(1)).alias("rows"))
    p = parent.select(F.col(rel.parent_column).alias("_pk")).distinct()
    orphans = c.join(p, c["child_value"] == p["_pk"], "left_anti")
    return orphans.select(F.lit(rel.name).alias("relationship"),
                          F.col("child_value").cast("string").alias("child_value"), "rows")


def model_tests(models: dict[str, DataFrame], unique: dict[str, list[str]], not_null: dict[str, list[str]],
                parents: dict[tuple[str, str], tuple[str, str]]) -> DataFrame:
    """One row per test: ``check_type, model, column_name, failures``.

    ``unique`` holds the key of each model: failures are keys in several rows,
    nulls equal. ``parents`` maps a model's column to the column it refers to:
    failures are rows whose value has no parent, nulls left out.
    """
    def result(kind: str, model: str, column: str, failures: DataFrame) -> DataFrame:
        return failures.select(F.lit(kind).alias("check_type"), F.lit(model).alias("model"),
                               F.lit(column).alias("column_name"), F.col("failures").cast("bigint").alias("failures"))

    tests = []
    for model, key in unique.items():
        repeated = models[model].groupBy(*key).count().filter("count > 1")
        tests.append(result("unique", model, ",".join(key), repeated.agg(F.count("*").alias("failures"))))
    for model, columns in not_null.items():
        tests.append(check_not_null(models[model], model, columns).select(
            F.lit("not_null").alias("check_type"), "model", "column_name", F.col("nulls").alias("failures")))
    for (child, column), (parent, key) in parents.items():
        known = models[parent].select(F.col(key).alias("_parent")).distinct()
        orphans = models[child].filter(F.col(column).isNotNull()).join(known, F.col(column) == F.col("_parent"), "left_anti")
        tests.append(result("relationships", child, column, orphans.agg(F.count("*").alias("failures"))))
    return reduce(DataFrame.unionByName, tests)


def quality_report(models: dict[str, DataFrame], unique: list[tuple[str, str]],
                   not_null: dict[str, list[str]], relationships: list[Relationship]) -> DataFrame:
    """One row per check: check_type, model, column_name, failures, passed."""
    parts = []
    for model, column in unique:
        dup = check_unique(models[model], model, column).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(dup.select(F.lit("unique").alias("check_type"), F.lit(model).alias("model"),
                                F.lit(column).alias("column_name"), "failures"))
    for model, columns in not_null.items():
        nn = check_not_null(models[model], model, columns)
        parts.append(nn.select(F.lit("not_null").alias("check_type"), "model", "column_name",
                               F.col("nulls").alias("failures")))
    for rel in relationships:
        orphans = check_relationship(models[rel.child_model], models[rel.parent_model], rel)
        parts.append(orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("failures")).select(
            F.lit("relationships").alias("check_type"), F.lit(rel.child_model).alias("model"),
            F.lit(rel.child_column).alias("column_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_type", "model", "column_name", F.col("failures").cast("bigint").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))


def assert_no_failures(tests: DataFrame) -> None:
    """Raise when any test failed, naming every one of them."""
    assert_passed(tests.withColumn("passed", F.col("failures") == 0))


def assert_passed(report: DataFrame) -> None:
    """Raise when any check of a report failed; a gate before publishing."""
    failed = report.filter(~F.col("passed")).select("check_type", "model", "column_name", "failures").collect()
    if failed:
        detail = ", ".join(f"{r.check_type} {r.model}.{r.column_name}={r.failures}" for r in failed)
        raise ValueError(f"data tests failed: {detail}")
