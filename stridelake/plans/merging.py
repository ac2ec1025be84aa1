"""Upsert rows into dimension and fact tables. Every merge is idempotent and can be resumed after an interruption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from stridelake.operators.skew import HotKeys, lookup_join
from stridelake.operators.star import (
    FACT_KEY,
    build_date_dimension,
    merge_user_dimension,
)
from stridelake.sources.parquet_table import ParquetTable
from stridelake.sources.scratch import materialize, temporary_table
from stridelake.sources.tables import create_small_table


def merge_users(dimension: ParquetTable, new_users: DataFrame) -> DataFrame:
    """Upsert users, keeping the earliest `first_seen_date`, and return the merged rows with their `merge_action`."""
    merged_df = materialize(
        merge_user_dimension(
            dimension.read_for_update(new_users.sparkSession), new_users
        )
    )
    dimension.replace(merged_df)
    return merged_df


def note_users(dimension: ParquetTable, new_users: DataFrame) -> None:
    """Upsert users like `merge_users`, optimized for frequent small batches. Assumes unique, non-null dimension keys.

    New users are appended. A partition is rewritten only if one of its users gets an earlier `first_seen_date`.
    """
    spark = new_users.sparkSession
    action = col("merge_action")
    existing_df = dimension.read_for_update(spark).join(
        new_users, "user_id", "left_semi"
    )
    with temporary_table(
        merge_user_dimension(existing_df, new_users).filter(action != "unchanged")
    ) as changes_df:
        updates_df = changes_df.filter(action == "updated").drop("merge_action")
        if not updates_df.isEmpty():
            dimension.replace_partitions(
                merge_user_dimension(
                    dimension.read(spark, dimension.in_partitions_of(updates_df)),
                    updates_df,
                )
            )
        dimension.append(changes_df.filter(action == "inserted"))


def note_facts(fact: ParquetTable, current: DataFrame) -> None:
    """Upsert rows like `upsert_fact`, optimized for frequent small batches. Assumes unique, non-null fact keys.

    New user-days are appended. A date partition is rewritten only if one of its existing rows has changed.
    If none of the incoming dates is stored yet, the comparison is skipped and the rows are appended directly.
    """
    spark = current.sparkSession
    row_struct = struct(*fact.columns)
    affected_partitions_df = fact.read_partitions_for_update(current)
    if affected_partitions_df.isEmpty():
        fact.append(current)
        return
    existing_df = affected_partitions_df.join(current, list(FACT_KEY), "left_semi")
    joined_df = current.join(
        existing_df.select(*FACT_KEY, row_struct.alias("stored")),
        list(FACT_KEY),
        "left",
    )
    diff_df = joined_df.filter(~row_struct.eqNullSafe(col("stored"))).withColumn(
        "stored", isnotnull("stored")
    )
    with temporary_table(diff_df) as changes_df:
        updates_df = changes_df.filter("stored").drop("stored")
        if not updates_df.isEmpty():
            unchanged_df = fact.read(spark, fact.in_partitions_of(updates_df)).join(
                updates_df, list(FACT_KEY), "left_anti"
            )
            fact.replace_partitions(unchanged_df.unionByName(updates_df))
        fact.append(changes_df.filter(~col("stored")))


def extend_calendar(calendar: ParquetTable, seen: DataFrame) -> None:
    """Extend the date dimension as needed to cover every `activity_date` in `seen` without gaps."""
    existing_df = calendar.read_for_update(seen.sparkSession).select(
        "full_date", col("full_date").alias("activity_date")
    )
    dates_df = existing_df.unionByName(
        seen.select("activity_date"), allowMissingColumns=True
    )
    min_date, max_date, existing_count = dates_df.agg(
        F.min("activity_date"), F.max("activity_date"), count("full_date")
    ).first()
    if min_date and existing_count != (max_date - min_date).days + 1:
        calendar.replace(
            build_date_dimension(
                create_small_table(
                    seen.sparkSession, [(min_date,), (max_date,)], "activity_date date"
                )
            )
        )


def upsert_fact(fact: ParquetTable, new_rows: DataFrame) -> DataFrame:
    """Upsert by user and date key: each new row replaces all matching rows, or is inserted if there are none.

    Only date partitions that receive new rows are read and rewritten. Returns the full fact table with each row's
    `merge_action`: 'replaced', 'inserted' or 'kept'. The result is lazy, so it is computed only if used.
    """
    spark = new_rows.sparkSession
    new_rows = materialize(new_rows)
    new_keys_df = new_rows.select(*FACT_KEY)
    partition_filter = fact.in_partitions_of(new_rows)
    existing_df = fact.read_for_update(spark).filter(partition_filter)
    key_counts_df = materialize(
        existing_df.groupBy(*FACT_KEY).agg(count("*").alias("row_count"))
    )
    hot_keys = HotKeys.among(key_counts_df, FACT_KEY)
    fact.replace_partitions(
        lookup_join(
            existing_df, new_keys_df, FACT_KEY, hot_keys, "left_anti"
        ).unionByName(new_rows)
    )

    action = when(col("row_count").isNull(), "inserted").otherwise("replaced")
    changes_df = new_keys_df.join(key_counts_df, list(FACT_KEY), "left").select(
        *FACT_KEY, action.alias("merge_action")
    )
    merged_df = fact.read(spark)
    affected_df = lookup_join(
        merged_df.filter(partition_filter), changes_df, FACT_KEY, hot_keys
    )
    unaffected_df = merged_df.filter(~partition_filter.eqNullSafe(True))
    return affected_df.unionByName(unaffected_df, allowMissingColumns=True).fillna(
        {"merge_action": "kept"}
    )
