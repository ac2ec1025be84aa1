"""Load, validate and register the star schema tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from stridelake.errors import StrideLakeError
from stridelake.functions.aggregates import total, sum_if
from stridelake.functions.dates import date_from_key
from stridelake.operators import star
from stridelake.operators.cleaning import (
    deduplicate_reports,
    deduplicate_fact,
    filter_valid_reports,
)
from stridelake.operators.keys import union_tables
from stridelake.operators.sleep import aggregate_daily_sleep, filter_dated_sleep
from stridelake.operators.star import (
    DIM_DATE,
    DIM_USER,
    FACT_ACTIVITY,
    FACT_SLEEP,
    FACT_WELLNESS,
    StarTable,
)
from stridelake.plans.merging import extend_calendar, note_users, upsert_fact
from stridelake.schemas import MEASURES, SLEEP_MEASURES, USER_BUCKET
from stridelake.session import run_concurrently
from stridelake.sources import files
from stridelake.sources.parquet_table import ParquetTable
from stridelake.sources.scratch import materialize
from stridelake.sources.staged_writes import replace_parquet

log = logging.getLogger(__name__)

_CONTROL_MEASURES = {
    FACT_ACTIVITY: "total_steps",
    FACT_SLEEP: "total_minutes_asleep",
    FACT_WELLNESS: "wellness_score",
}
_DIMENSION_DATES = {DIM_USER: "first_seen_date", DIM_DATE: "full_date"}


@dataclass(frozen=True)
class Warehouse:
    """The five star schema tables, each stored as a Parquet directory under `root`.

    Facts are partitioned by `date_key` and users by a hash of their ID, so updates rewrite only affected partitions.
    """

    root: str

    def table(self, table: StarTable) -> ParquetTable:
        """Return the `ParquetTable` that defines the table's path, schema and partitioning."""
        path = f"{self.root}/{table.name}"
        if table == DIM_USER:
            return ParquetTable(path, table.schema, "user_bucket", USER_BUCKET)
        return ParquetTable(path, table.schema, "date_key" if table.is_fact else None)

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Read the current contents of all five tables, keyed by table name."""
        dfs = run_concurrently(
            spark,
            *[partial(self.table(table).read, spark) for table in star.STAR_TABLES],
        )
        return {table.name: df for table, df in zip(star.STAR_TABLES, dfs)}


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_location(spark: SparkSession, path: str) -> str:
    return (
        "'"
        + files.qualified_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )


def _register_table(spark: SparkSession, stored: ParquetTable, name: str) -> None:
    columns = [
        (
            f"{field.name} varchar({star.TEXT_WIDTHS[field.name]})"
            if field.name in star.TEXT_WIDTHS
            else f"{field.name} {field.dataType.simpleString()}"
        )
        for field in StructType.fromDDL(stored.stored_schema)
    ]
    partition_clause = (
        f"PARTITIONED BY ({stored.partition_by})" if stored.partition_by else ""
    )
    files.make_folder(spark, stored.path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(columns)}) "
        f"USING parquet {partition_clause} LOCATION {_quote_location(spark, stored.path)}"
    )
    spark.sql(
        f"REPAIR TABLE {name} SYNC PARTITIONS"
        if stored.partition_by
        else f"REFRESH TABLE {name}"
    )


def create_tables(spark: SparkSession, warehouse: Warehouse, database: str) -> None:
    """Register the five tables in the catalog if they do not exist, and sync their partition metadata."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_location(spark, warehouse.root)}"
    )
    db_location = files.qualified_path(
        spark,
        unquote(spark.catalog.getDatabase(_quote_identifier(database)).locationUri),
    )
    if db_location != files.qualified_path(spark, warehouse.root):
        raise StrideLakeError(
            f"database {database} belongs to the warehouse at {db_location}"
        )
    registrations = [
        partial(
            _register_table,
            spark,
            warehouse.table(table),
            f"{_quote_identifier(database)}.{table.name}",
        )
        for table in star.STAR_TABLES
    ]
    run_concurrently(spark, *registrations)


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view under its unqualified name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _overwrite_star(
    warehouse: Warehouse,
    user_days: DataFrame,
    sleep_days: DataFrame,
    *other_sightings: DataFrame,
) -> None:
    """Overwrite all five tables from activity and sleep inputs that each have one row per user-day.

    Activity is computed once, to write its fact table. The other tables read the few columns they need from that table.
    """
    spark = user_days.sparkSession

    def load_activity() -> DataFrame:
        warehouse.table(FACT_ACTIVITY).replace(star.build_activity_fact(user_days))
        return star.with_activity_date(warehouse.table(FACT_ACTIVITY).read(spark))

    def load_sleep() -> DataFrame:
        sleep_totals = materialize(sleep_days)
        warehouse.table(FACT_SLEEP).replace(star.build_sleep_fact(sleep_totals))
        return sleep_totals

    activity_df, sleep_df = run_concurrently(spark, load_activity, load_sleep)
    users_df = star.build_user_dimension(
        star.union_user_dates(activity_df, sleep_df, *other_sightings)
    )
    run_concurrently(
        spark,
        partial(warehouse.table(DIM_USER).replace, users_df),
        partial(
            warehouse.table(DIM_DATE).replace,
            star.build_date_dimension(star.union_user_dates(activity_df, sleep_df)),
        ),
        partial(
            warehouse.table(FACT_WELLNESS).replace,
            star.build_wellness_fact(activity_df, sleep_df),
        ),
    )


def load_star(bronze: DataFrame, sleep_rows: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild all five tables from the source feeds. Rows whose ID is too long are quarantined in `oversized_ids`."""
    quarantine_dir = f"{warehouse.root}/oversized_ids"
    id_too_long = ~star.is_valid_id_length()
    run_concurrently(
        bronze.sparkSession,
        partial(
            _overwrite_star,
            warehouse,
            deduplicate_reports(bronze),
            aggregate_daily_sleep(sleep_rows),
        ),
        partial(
            replace_parquet,
            filter_valid_reports(bronze.filter(id_too_long)),
            f"{quarantine_dir}/activity",
        ),
        partial(
            replace_parquet,
            filter_dated_sleep(sleep_rows.filter(id_too_long)),
            f"{quarantine_dir}/sleep",
        ),
    )
    log.info("loaded the star at %s", warehouse.root)


def repair_star(
    users: DataFrame, activity: DataFrame, sleep: DataFrame, warehouse: Warehouse
) -> None:
    """Build a valid star schema from a user dimension and two fact tables, stored elsewhere, that have key violations.

    Duplicate user-days are merged using each measure's maximum finite value, and row IDs are regenerated. Users found
    only in the facts are added, and first-seen dates are backdated to the earliest fact. Rows with a null or oversized
    ID or an invalid date key are quarantined in `beyond_repair`.
    """
    quarantine_dir = f"{warehouse.root}/beyond_repair"
    invalid_id = col("user_id").isNull() | ~star.is_valid_id_length()
    invalid_key = invalid_id | date_from_key(col("date_key")).isNull()
    first_seen = users.withColumnRenamed("first_seen_date", "activity_date")
    run_concurrently(
        users.sparkSession,
        partial(
            _overwrite_star,
            warehouse,
            deduplicate_fact(activity, MEASURES),
            deduplicate_fact(sleep, SLEEP_MEASURES),
            first_seen,
        ),
        partial(replace_parquet, users.filter(invalid_id), f"{quarantine_dir}/users"),
        partial(
            replace_parquet, activity.filter(invalid_key), f"{quarantine_dir}/activity"
        ),
        partial(replace_parquet, sleep.filter(invalid_key), f"{quarantine_dir}/sleep"),
    )
    log.info("wrote the repaired star to %s", warehouse.root)


def update_star(bronze: DataFrame, sleep_rows: DataFrame, warehouse: Warehouse) -> None:
    """Upsert new data into an existing star schema by user-day, rewriting only the affected date partitions.

    Dimensions are updated first to preserve referential integrity. Wellness scores are recomputed from the merged
    facts, because sleep data may arrive long after the activity for the same date.
    """
    spark = bronze.sparkSession
    activity, sleep, wellness = (
        warehouse.table(fact) for fact in (FACT_ACTIVITY, FACT_SLEEP, FACT_WELLNESS)
    )
    user_days = materialize(deduplicate_reports(bronze))
    sleep_days = materialize(aggregate_daily_sleep(sleep_rows))
    user_dates = star.union_user_dates(user_days, sleep_days)
    run_concurrently(
        spark,
        partial(
            note_users, warehouse.table(DIM_USER), star.build_user_dimension(user_dates)
        ),
        partial(extend_calendar, warehouse.table(DIM_DATE), user_dates),
    )
    run_concurrently(
        spark,
        partial(upsert_fact, activity, star.build_activity_fact(user_days)),
        partial(upsert_fact, sleep, star.build_sleep_fact(sleep_days)),
    )

    partition_filter = wellness.in_partitions_of(star.with_date_key(user_dates))
    activity_df = deduplicate_fact(
        activity.read(spark).filter(partition_filter), ["total_steps"]
    )
    sleep_df = deduplicate_fact(
        sleep.read(spark).filter(partition_filter), ["total_minutes_asleep"]
    )
    wellness.replace_partitions(star.build_wellness_fact(activity_df, sleep_df))
    log.info("updated the star at %s", warehouse.root)


def _explode_keys(table: StarTable, df: DataFrame) -> DataFrame:
    """Explode each row into one per key `role`: 'row' for the primary key, plus 'user_id' and 'date_key' if present."""
    amount = col(_CONTROL_MEASURES[table]) if table.is_fact else lit(None)
    date = lit(None) if table.is_fact else col(_DIMENSION_DATES[table])
    keys = {"row": col(table.primary_key) if table.primary_key else lit(None)}
    keys |= {name: col(name) for name in star.FACT_KEY if name in df.columns}
    key_structs = [
        struct(lit(role).alias("role"), key.cast("string").alias("key"))
        for role, key in keys.items()
    ]
    value_columns = amount.cast("double").alias("amount"), date.cast("date").alias(
        "date"
    )
    return df.select(*value_columns, inline(array(*key_structs)))


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, user count, date range, source reconciliation total and key violation count.

    Each table is scanned once. Rows are counted per key first, then the keys are matched across facts and dimensions.
    """
    table_name, role, key, row_count = (
        col(column) for column in ("table_name", "role", "key", "rows")
    )
    key_counts = (
        union_tables(
            {
                table.name: _explode_keys(table, tables[table.name])
                for table in star.STAR_TABLES
            }
        )
        .groupBy(table_name, role, key)
        .agg(
            total("weight").alias("rows"),
            F.sum("amount").alias("amount"),
            F.min("date"),
            F.max("date"),
        )
        .withColumn(
            "known",
            bool_or(table_name.isin(DIM_USER.name, DIM_DATE.name)).over(
                Window.partitionBy(role, key)
            ),
        )
    )
    fact_date = when(
        (role == "date_key") & (table_name != DIM_DATE.name),
        date_from_key(key.try_cast("int"), first_year=1),
    )
    pk_violations = sum_if(
        (role == "row") & (table_name != FACT_WELLNESS.name),
        row_count - key.isNotNull().cast("int"),
    )
    fk_violations = sum_if((role != "row") & key.isNotNull() & ~col("known"), row_count)
    return key_counts.groupBy(table_name).agg(
        sum_if(role == "row", row_count).alias("row_count"),
        when(table_name != DIM_DATE.name, count(when(role == "user_id", key))).alias(
            "user_count"
        ),
        F.min(coalesce(fact_date, "min(date)")).alias("first_date"),
        F.max(coalesce(fact_date, "max(date)")).alias("last_date"),
        F.sum(when(role == "row", col("amount"))).alias("control_total"),
        (pk_violations + fk_violations).alias("key_violations"),
    )


def publish_star(spark: SparkSession, warehouse: Warehouse, database: str) -> DataFrame:
    """Register the star schema tables in `database` and as temporary views, and return their control totals."""
    tables, _ = run_concurrently(
        spark,
        partial(warehouse.read, spark),
        partial(create_tables, spark, warehouse, database),
    )
    register_views(tables)
    return compute_control_totals(tables)
