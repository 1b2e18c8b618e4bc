"""Landed JSON records of any shape as typed tables.

Objects become columns named after their path, lists become child tables. All
records are taken apart together, one level of nesting at a time, so the shape
needn't be known before and new fields are simply new columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staylake.operators.ingest import landed_records
from staylake.session import written

#: How a column's values are stored, by the kinds of JSON values it holds.
NUMBERS = {"bigint", "double"}


def column_name(key: Column) -> Column:
    """camelCase to snake_case; a row of capitals stays one word."""
    return F.lower(F.regexp_replace(key, "([a-z0-9])([A-Z])", "$1_$2"))


def below(path: Column, name: Column) -> Column:
    return F.when(path == "", name).otherwise(F.concat(path, F.lit("__"), name))


def values_of(responses: DataFrame, limits: Mapping[str, int] | None = None) -> DataFrame:
    """Every value of every record: ``table_name, row_key, parent_key, position, column_name, data_type, value``.

    ``limits`` gives, by endpoint, how many levels of nesting are taken apart;
    what lies deeper stays JSON text. A row's key says where it was landed;
    a child row also has its parent row's key and its place in the list.
    """
    limit = F.lit(2**31 - 1)
    for endpoint, depth in (limits or {}).items():
        limit = F.when(F.col("endpoint") == endpoint, depth).otherwise(limit)
    level = landed_records(responses).select(
        "endpoint", F.col("endpoint").alias("table_name"), F.concat_ws("/", "response_id", "position").alias("row_key"),
        F.lit(None).cast("string").alias("parent_key"), "position", F.lit("").alias("path"), F.col("rec").alias("value"))
    found, depth = None, 0
    while True:
        kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
        nodes = written(level.withColumn("kind", kind).filter("kind <> 'VOID'"))
        opened = F.col("kind").isin("OBJECT", "ARRAY") & (F.lit(depth) <= limit)
        data_type = F.when(F.col("kind") == "BOOLEAN", "boolean").when(F.col("kind") == "BIGINT", "bigint").when(
            F.col("kind").isin("DECIMAL", "DOUBLE", "FLOAT"), "double").otherwise("string")
        values = nodes.filter(~opened).select(
            "table_name", "row_key", "parent_key", "position", F.when(F.col("path") == "", "value").otherwise(F.col("path")).alias("column_name"),
            data_type.alias("data_type"), F.try_variant_get("value", "$", "string").alias("value"))
        found = values if found is None else found.unionByName(values)
        inner = nodes.filter(opened)
        if inner.isEmpty():
            return found
        fields = inner.filter("kind = 'OBJECT'").select(
            "endpoint", "table_name", "row_key", "parent_key", "position", "path", F.explode(F.try_variant_get("value", "$", "map<string,variant>")).alias("key", "value")).select(
            "endpoint", "table_name", "row_key", "parent_key", "position", below(F.col("path"), column_name(F.col("key"))).alias("path"), "value")
        # A list directly within a list adds its elements to the same table.
        items = inner.filter("kind = 'ARRAY'").select(
            "endpoint", F.when(F.col("path") == "", F.col("table_name")).otherwise(F.concat("table_name", F.lit("__"), "path")).alias("table_name"),
            F.col("row_key").alias("parent_key"), "path", F.posexplode(F.try_variant_get("value", "$", "array<variant>")).alias("position", "value")).select(
            "endpoint", "table_name", F.concat_ws("/", "parent_key", F.when(F.col("path") != "", F.col("path")), "position").alias("row_key"),
            "parent_key", "position", F.lit("").alias("path"), "value")
        level, depth = fields.unionByName(items), depth + 1


def columns_of(values: DataFrame) -> DataFrame:
    """``table_name, column_name, data_type, filled`` of every column that has a value."""
    kinds = F.array_sort(F.collect_set("data_type"))  # four at most
    data_type = F.when(F.size("kinds") == 1, F.col("kinds")[0]).when(
        F.size(F.array_except("kinds", F.array(*map(F.lit, sorted(NUMBERS))))) == 0, "double").otherwise("string")
    return values.groupBy("table_name", "column_name").agg(kinds.alias("kinds"), F.count_distinct("row_key").alias("filled")).select(
        "table_name", "column_name", data_type.alias("data_type"), "filled")


def rows_of_tables(values: DataFrame) -> DataFrame:
    """One row for each row of each table, its values by column name in ``row``."""
    one = values.groupBy("table_name", "row_key", "parent_key", "position", "column_name").agg(F.min("value").alias("value"))
    return one.groupBy("table_name", "row_key", "parent_key", "position").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("row"))


def typed_table(rows: DataFrame, columns: list[Row]) -> DataFrame:
    """The rows of one table with a typed column for each of its ``columns``.

    The keys come first, with a leading underscore like other landing columns.
    """
    return rows.select(F.col("row_key").alias("_row_key"), F.col("parent_key").alias("_parent_key"), F.col("position").alias("_position"), *[
        F.col("row")[c["column_name"]].try_cast(c["data_type"]).alias(c["column_name"]) for c in columns])
