"""Checks for primary and foreign key constraints, which Parquet tables do not enforce.

Each check returns `table_name`, `rule_name`, `violations` and the table's `row_count`. All tables share each shuffle,
and rows are counted per key before keys are compared, so even a heavily skewed key is reduced to a single row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from stridelake.functions.aggregates import total, sum_if
from stridelake.functions.dates import date_from_key
from stridelake.operators.star import DIM_DATE, DIM_USER, STAR_TABLES
from stridelake.sources.tables import create_small_table


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, tagging each row with its `table_name` and a `weight` of 1.

    Each table also gets a placeholder row with null values and weight, so that an empty table still forms a group.
    """
    dfs = [
        df.withColumns({"table_name": lit(name), "weight": lit(1)})
        for name, df in tables.items()
    ]
    dfs.append(
        create_small_table(
            dfs[0].sparkSession, [(name,) for name in tables], "table_name string"
        )
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _count_keys(key_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the `rows` per table and `key`, given single-column DataFrames keyed by table name."""
    all_keys = union_tables({name: df.toDF("key") for name, df in key_tables.items()})
    return all_keys.groupBy("table_name", "key").agg(total("weight").alias("rows"))


def _build_violation_report(
    key_counts: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    rule_structs = [
        struct(lit(name).alias("rule_name"), count.alias("violations"))
        for name, count in rules.items()
    ]
    totals = key_counts.groupBy("table_name").agg(
        array(*rule_structs).alias("rules"), F.sum("rows").alias("row_count")
    )
    return totals.select("table_name", inline("rules"), "row_count")


def _report_unmatched_keys(
    rule_name: str, key_counts: DataFrame, matched_key: Column
) -> DataFrame:
    return _build_violation_report(
        key_counts,
        {rule_name: sum_if(col("key").isNotNull() & matched_key.isNull(), col("rows"))},
    )


def check_primary_keys(
    tables: Mapping[str, DataFrame], key_columns: Mapping[str, str]
) -> DataFrame:
    """Count rows with a null key ('null_key') and duplicates beyond the first row per key ('repeated_key')."""
    key, row_count = col("key"), col("rows")
    rules = {
        "null_key": sum_if(key.isNull(), row_count),
        "repeated_key": sum_if(key.isNotNull(), row_count - 1),
    }
    key_tables = {
        name: tables[name].select(col(column).cast("string"))
        for name, column in key_columns.items()
    }
    return _build_violation_report(_count_keys(key_tables), rules)


def check_foreign_key(
    facts: Mapping[str, DataFrame], column: str, dimension: DataFrame, rule_name: str
) -> DataFrame:
    """Count the fact rows whose non-null `column` has no match in the same column of the dimension."""
    dimension_keys = dimension.select(col(column).alias("known")).distinct()
    key_counts = _count_keys({name: df.select(column) for name, df in facts.items()})
    return _report_unmatched_keys(
        rule_name,
        key_counts.join(dimension_keys, col("key") == col("known"), "left"),
        col("known"),
    )


def check_real_dates(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Count the fact rows whose non-null `date_key` is not a valid calendar date ('unknown_date')."""
    key_counts = _count_keys(
        {name: df.select("date_key") for name, df in facts.items()}
    )
    return _report_unmatched_keys("unknown_date", key_counts, date_from_key(col("key")))


def check_star_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check the four primary and six foreign keys of the five star schema tables, keyed by table name."""
    facts = {table.name: tables[table.name] for table in STAR_TABLES if table.is_fact}
    return (
        check_primary_keys(
            tables,
            {
                table.name: table.primary_key
                for table in STAR_TABLES
                if table.primary_key
            },
        )
        .unionByName(
            check_foreign_key(facts, "user_id", tables[DIM_USER.name], "unknown_user")
        )
        .unionByName(
            check_foreign_key(facts, "date_key", tables[DIM_DATE.name], "unknown_date")
        )
    )


def check_stored_keys(
    users: DataFrame, activity: DataFrame, sleep: DataFrame
) -> DataFrame:
    """Check the keys of the stored user dimension and fact tables, which have no date dimension."""
    facts = {"stored_activity": activity, "stored_sleep": sleep}
    primary_keys = {
        "stored_users": "user_id",
        "stored_activity": "activity_id",
        "stored_sleep": "sleep_id",
    }
    return (
        check_primary_keys({"stored_users": users, **facts}, primary_keys)
        .unionByName(check_foreign_key(facts, "user_id", users, "unknown_user"))
        .unionByName(check_real_dates(facts))
    )
