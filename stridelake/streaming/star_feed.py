"""Incrementally load the star schema from streams.

The target tables serve as the deduplication state: a row is new if it is not already in its partition. A stream can
therefore resume from a batch load, and replaying a micro-batch is idempotent. Dimensions are always written before
facts, so referential integrity holds even after a crash.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stridelake.operators import star
from stridelake.operators.cleaning import deduplicate_reports
from stridelake.operators.sleep import aggregate_daily_sleep
from stridelake.plans.merging import extend_calendar, note_facts, note_users
from stridelake.plans.warehouse import Warehouse, create_tables
from stridelake.schemas import ACTIVITY_COLUMNS, USER_DAY
from stridelake.session import run_concurrently
from stridelake.sources.scratch import cached, temporary_table
from stridelake.streaming.lake import (
    Lake,
    ingest_backlog,
    start_bronze,
    start_lake_silver,
)
from stridelake.streaming.runtime import AVAILABLE_NOW, Layer, StreamGroup
from stridelake.streaming.sleep_feed import start_sleep


def _extend_dimensions(user_days_df: DataFrame, warehouse: Warehouse) -> None:
    run_concurrently(
        user_days_df.sparkSession,
        partial(extend_calendar, warehouse.table(star.DIM_DATE), user_days_df),
        partial(
            note_users,
            warehouse.table(star.DIM_USER),
            star.build_user_dimension(user_days_df),
        ),
    )


def add_reports(bronze: DataFrame, warehouse: Warehouse) -> None:
    """Insert new user-days into the activity fact table, and add their users and dates to the dimensions."""
    fact_table = warehouse.table(star.FACT_ACTIVITY)
    with cached(star.build_activity_fact(deduplicate_reports(bronze))) as candidates_df:
        existing_df = fact_table.read_for_update(
            bronze.sparkSession, fact_table.in_partitions_of(candidates_df)
        )
        _extend_dimensions(star.with_activity_date(candidates_df), warehouse)
        fact_table.append(
            candidates_df.join(existing_df, list(star.FACT_KEY), "left_anti")
        )


def start_star_feed(bronze: DataFrame, layer: Layer) -> StreamingQuery:
    """Incrementally load the activity fact table and both dimensions of the warehouse at `layer.path`."""
    return layer.for_each_batch(
        bronze, lambda batch_df, _: add_reports(batch_df, Warehouse(layer.path))
    )


def refresh_user_days(
    user_days_df: DataFrame, lake: Lake, warehouse: Warehouse
) -> None:
    """Refresh all five tables for the given user-days from the lake's current Silver and sleep data.

    Daily sleep totals are recomputed from source records rather than incremented, so the refresh is idempotent.
    """
    spark = user_days_df.sparkSession
    # Unlike a written table, cached keys stay partitioned by user-day, so neither join shuffles them again.
    with cached(user_days_df.distinct()) as keys_df:
        dates = [
            date for (date,) in keys_df.select("activity_date").distinct().collect()
        ]
        silver_df = lake.read_silver(spark).filter(col("activity_date").isin(dates))
        sleep_df = lake.read_sleep(spark).filter(col("sleep_date").isin(dates))
        # The keys are distinct. A semi join would run twice, for Silver's date partitions and for its shared files.
        activity_df = silver_df.join(keys_df, list(USER_DAY)).select(*ACTIVITY_COLUMNS)
        # Spark pushes this join below the aggregation if the keys are small enough to broadcast.
        daily_sleep_df = aggregate_daily_sleep(sleep_df).join(
            keys_df, list(USER_DAY), "left_semi"
        )
        with temporary_table(activity_df) as activity_df, temporary_table(
            daily_sleep_df
        ) as daily_sleep_df:
            _extend_dimensions(keys_df, warehouse)
            run_concurrently(
                spark,
                partial(
                    note_facts,
                    warehouse.table(star.FACT_ACTIVITY),
                    star.build_activity_fact(activity_df),
                ),
                partial(
                    note_facts,
                    warehouse.table(star.FACT_SLEEP),
                    star.build_sleep_fact(daily_sleep_df),
                ),
                partial(
                    note_facts,
                    warehouse.table(star.FACT_WELLNESS),
                    star.build_wellness_fact(activity_df, daily_sleep_df),
                ),
            )


def start_full_star_feed(
    spark: SparkSession, lake: Lake, database: str | None = None
) -> StreamingQuery:
    """Load the lake's `star` from Silver and sleep. Days are scored immediately and rescored when sleep data arrives.

    If `database` is set, tables are registered in the catalog at startup, and new partitions after every micro-batch.
    """
    layer = lake.layer("star")
    sleep_df = lake.tail_sleep(spark).withColumnRenamed("sleep_date", "activity_date")

    def register_tables() -> None:
        if database:
            create_tables(spark, Warehouse(layer.path), database)

    def refresh_tables(user_days_df: DataFrame, _: int) -> None:
        refresh_user_days(user_days_df, lake, Warehouse(layer.path))
        register_tables()

    register_tables()
    return layer.for_each_batch(
        star.union_user_dates(lake.tail_silver(spark), sleep_df), refresh_tables
    )


def run_star(
    messages: DataFrame,
    sleep_csv_dir: str,
    lake: Lake,
    database: str | None = None,
    *,
    decoded: DataFrame | None = None,
    multiline: bool = False,
) -> Warehouse:
    """Load the lake's star schema from a message stream, via Bronze and Silver, and from incoming sleep files.

    Terminates like `run_lake` and returns the warehouse. `decoded` is an additional stream with the Bronze schema.
    """
    spark = messages.sparkSession
    ingest_backlog(messages, lake, decoded)
    with StreamGroup(one_by_one=lake.trigger == AVAILABLE_NOW) as streams:
        streams.add("bronze", start_bronze(messages, lake.layer("bronze"), decoded))
        streams.add("silver", start_lake_silver(spark, lake))
        streams.add("sleep", start_sleep(spark, sleep_csv_dir, lake, multiline))
        streams.add("star", start_full_star_feed(spark, lake, database))
        streams.wait()
    return Warehouse(lake.layer("star").path)


def join_activity_dimensions(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Left join the activity fact table to the user and date dimensions."""
    tables = (star.FACT_ACTIVITY, star.DIM_USER, star.DIM_DATE)
    fact_df, users_df, dates_df = (
        warehouse.table(table).read(spark) for table in tables
    )
    return fact_df.join(users_df, "user_id", "left").join(dates_df, "date_key", "left")
