"""Data quality audits that detect unparseable, late, duplicate, dropped and missing records in the feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    length,
    lit,
    struct,
    unix_micros,
    when,
)

from stridelake.functions.aggregates import total, sum_if
from stridelake.functions.csv_text import split_fields
from stridelake.functions.dates import arrival_lag_days, utc_date
from stridelake.functions.parsing import non_empty, parse_as, parse_sender_clock
from stridelake.functions.scores import composite_score
from stridelake.operators.cleaning import (
    has_user_day,
    build_arrival_order_struct,
    cast_activity_column,
    cast_activity,
    filter_valid_reports,
    get_rejection_reason,
)
from stridelake.operators.ranks import quantile, count_values, with_ranks
from stridelake.operators.sleep import filter_dated_sleep
from stridelake.schemas import ACTIVITY_COLUMNS, ACTIVITY_FIELDS, USER_DAY
from stridelake.sources.scratch import materialize
from stridelake.sources.tables import create_small_table

_LATENESS_THRESHOLDS = {"over_1_day": 1, "over_7_days": 7, "over_30_days": 30}


def find_dropped_corrections(bronze: DataFrame) -> DataFrame:
    """Find user-days whose first valid report, which Silver keeps, differs from the latest in steps or calories."""
    valid_df = filter_valid_reports(bronze.drop("ingestion_timestamp"))
    report = build_arrival_order_struct(valid_df)
    user_days = valid_df.groupBy(*USER_DAY).agg(
        count("*").alias("valid_rows"),
        F.min(report).alias("kept"),
        F.max(report).alias("latest"),
    )
    fields = {"at": "kafka_timestamp", "steps": "total_steps", "calories": "calories"}
    comparison_columns = [
        col(prefix)[field].alias(f"{prefix}_{name}")
        for prefix in ("kept", "latest")
        for name, field in fields.items()
    ]
    return (
        user_days.select(*USER_DAY, "valid_rows", *comparison_columns)
        .withColumn("missed_steps", col("latest_steps") - col("kept_steps"))
        .filter(
            (col("missed_steps") != 0)
            | (col("latest_calories") != col("kept_calories"))
        )
    )


def find_double_counted_sleep(sleep_df: DataFrame) -> DataFrame:
    """Find user-days with exact duplicate sleep rows and compute how much they inflate the composite score."""
    distinct_df = (
        filter_dated_sleep(sleep_df)
        .groupBy(*sleep_df.columns, "activity_date")
        .agg(count("*").alias("copies"))
    )
    duplicate_minutes = col("minutes_asleep_all") - col("minutes_asleep_distinct")
    return (
        distinct_df.groupBy("user_id", col("activity_date").alias("sleep_date"))
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            total(col("copies") * col("total_minutes_asleep")).alias(
                "minutes_asleep_all"
            ),
            total("total_minutes_asleep").alias("minutes_asleep_distinct"),
        )
        .filter(col("row_count") > col("distinct_rows"))
        .withColumn(
            "score_inflation", composite_score(lit(0), lit(0), duplicate_minutes)
        )
    )


def reconcile(export: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count user-days per date that are only in the export, only in Bronze, or in both with equal or different steps.

    Unioning the sources takes one aggregation instead of two aggregations and a full outer join.
    """
    sources = [
        cast_activity(df.select(*USER_DAY, "total_steps"))
        .filter(has_user_day())
        .withColumn("exported", lit(flag))
        for df, flag in ((export, True), (bronze, False))
    ]
    is_export = col("exported")
    steps = col("total_steps")
    outcome = (
        when(bool_and(is_export), "export_only")
        .when(~bool_or(is_export), "bronze_only")
        .when(
            F.max(when(is_export, steps)).eqNullSafe(F.max(when(~is_export, steps))),
            "same_steps",
        )
        .otherwise("other_steps")
    )
    user_days = (
        sources[0]
        .unionByName(sources[1])
        .groupBy(*USER_DAY)
        .agg(outcome.alias("outcome"))
    )
    outcomes = ("export_only", "bronze_only", "same_steps", "other_steps")
    counts = [count_if(col("outcome") == name).alias(name) for name in outcomes]
    return user_days.groupBy("activity_date").agg(*counts)


def profile_column_quality(raw_df: DataFrame) -> DataFrame:
    """Profile each raw activity column: missing, unparseable, negative, zero and distinct counts, and maximum length.

    Raw values are grouped first, so each distinct value is parsed only once.
    """
    value_counts = (
        raw_df.unpivot([], list(ACTIVITY_COLUMNS), "column_name", "text")
        .groupBy("column_name", "text")
        .agg(count("*").alias("rows"))
    )
    columns_df = create_small_table(
        raw_df.sparkSession,
        [(name,) for name in ACTIVITY_COLUMNS],
        "column_name string",
    )
    text, row_count = col("text"), col("rows")

    def has_type(*sql_types: str) -> Column:
        return col("column_name").isin(
            [field.column for field in ACTIVITY_FIELDS if field.sql_type in sql_types]
        )

    numeric_value = when(has_type("int"), parse_as("int", text)).when(
        has_type("double"), parse_as("double", text)
    )
    is_parseable = (
        has_type("string")
        | col("number").isNotNull()
        | (has_type("date") & parse_as("date", text).isNotNull())
    )
    return (
        value_counts.unionByName(columns_df, allowMissingColumns=True)
        .withColumn("number", numeric_value)
        .groupBy("column_name")
        .agg(
            total(row_count).alias("row_count"),
            sum_if(non_empty(text).isNull(), row_count).alias("missing_count"),
            sum_if((text != "") & ~is_parseable, row_count).alias("unreadable_count"),
            when(has_type("int", "double"), sum_if(col("number") < 0, row_count)).alias(
                "negative_count"
            ),
            when(
                has_type("int", "double"), sum_if(col("number") == 0, row_count)
            ).alias("zero_count"),
            count(non_empty(text)).alias("distinct_count"),
            F.max(length(text)).alias("max_length"),
        )
    )


def compute_arrival_lateness(bronze: DataFrame) -> DataFrame:
    """Summarize the lag in days between activity date and arrival, per arrival date."""
    arrival = col("kafka_timestamp")
    lags = bronze.select(
        utc_date(arrival).alias("arrival_date"),
        arrival_lag_days(arrival, cast_activity_column("activity_date")).alias("lag"),
    ).dropna(subset="lag")
    return (
        with_ranks(count_values(lags, ["arrival_date"], col("lag")), ["arrival_date"])
        .groupBy("arrival_date")
        .agg(
            F.sum("weight").alias("row_count"),
            quantile(0.5).alias("median_lag_days"),
            quantile(0.95).alias("p95_lag_days"),
            F.max("value").alias("max_lag_days"),
            *[
                sum_if(col("value") > days, col("weight")).alias(name)
                for name, days in _LATENESS_THRESHOLDS.items()
            ],
        )
    )


def compute_delivery_latency(bronze: DataFrame) -> DataFrame:
    """Summarize producer-to-Kafka latency in whole milliseconds, per arrival date.

    Rows whose producer timestamp is missing, unparseable or later than their arrival are counted but have no latency.
    """
    arrival = col("kafka_timestamp")
    latency_millis = col("elapsed")
    latency_micros = unix_micros(arrival) - unix_micros(
        parse_sender_clock(col("ingestion_timestamp"))
    )
    latency_counts = (
        bronze.select(
            utc_date(arrival).alias("arrival_date"),
            floor(latency_micros / 1000).alias("elapsed"),
        )
        .groupBy(
            "arrival_date", when(latency_millis >= 0, latency_millis).alias("value")
        )
        .agg(
            count("*").alias("rows"),
            count(latency_millis).alias("stamped"),
            count_if(latency_millis >= 0).alias("weight"),
        )
    )
    return (
        with_ranks(materialize(latency_counts), ["arrival_date"])
        .groupBy("arrival_date")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.sum("stamped")).alias("unstamped_rows"),
            (F.sum("stamped") - F.sum("weight")).alias("fast_clock_rows"),
            quantile(0.5).alias("median_millis"),
            quantile(0.99).alias("p99_millis"),
            F.max("value").alias("max_millis"),
        )
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report how each CSV file differs from the expected schema. `lines` has `file_path`, `position` and `line`.

    Lines are pre-aggregated by file and field count before any shuffle, so large files do not cause skew.
    """
    line = col("line")
    field_counts = lines.groupBy(
        "file_path", array_size(split_fields(line)).alias("width")
    ).agg(
        count(line).alias("lines"),
        F.min(when(line.isNotNull(), struct("position", "line"))).alias("first"),
    )
    header_line = F.min("first").over(Window.partitionBy("file_path"))["line"]
    file_stats = (
        field_counts.withColumn("header_line", header_line)
        .withColumn("header", coalesce(split_fields(col("header_line")), array()))
        .groupBy("file_path", "header")
        .agg(
            greatest(F.sum("lines") - 1, lit(0)).alias("record_count"),
            sum_if(col("width") < array_size("header"), col("lines")).alias(
                "short_records"
            ),
            sum_if(col("width") > array_size("header"), col("lines")).alias(
                "long_records"
            ),
        )
    )
    expected = lit([field.header for field in ACTIVITY_FIELDS])
    return file_stats.select(
        "file_path",
        array_join(array_except(expected, "header"), ",").alias("missing_columns"),
        array_join(
            F.filter("header", lambda name: ~array_contains(expected, name)), ","
        ).alias("extra_columns"),
        (
            array_intersect("header", expected) != array_intersect(expected, "header")
        ).alias("reordered"),
        "record_count",
        "short_records",
        "long_records",
    )


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Break down Bronze row counts per arrival date into rejected, duplicate and Silver rows, with Gold step totals."""
    arrival_date = utc_date(col("kafka_timestamp")).alias("arrival_date")
    bronze_totals = bronze.groupBy(arrival_date).agg(
        count("*").alias("bronze_rows"),
        count(get_rejection_reason()).alias("rejected_rows"),
    )
    gold_days = gold.groupBy(*USER_DAY).agg(F.sum("total_steps").alias("gold_steps"))
    silver_totals = (
        silver.join(gold_days, list(USER_DAY), "left")
        .groupBy(arrival_date)
        .agg(count("*").alias("silver_rows"), F.sum("gold_steps").alias("gold_steps"))
    )
    duplicate_count = col("bronze_rows") - col("rejected_rows") - col("silver_rows")
    return (
        bronze_totals.join(silver_totals, "arrival_date", "full")
        .fillna(0)
        .withColumn("duplicate_rows", duplicate_count)
        .select(
            "arrival_date",
            "bronze_rows",
            "rejected_rows",
            "duplicate_rows",
            "silver_rows",
            "gold_steps",
        )
    )
