"""Daily wellness metrics: the Gold KPIs, the dashboard extract and the daily trend by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from stridelake.errors import MissingInputError
from stridelake.functions.aggregates import coalesce_zero
from stridelake.functions.labels import coalesce_unknown
from stridelake.functions.scores import activity_score, composite_score
from stridelake.operators.ranks import quantile, count_values, with_ranks
from stridelake.operators.segments import compute_step_segments
from stridelake.operators.skew import HotKeys
from stridelake.operators.sleep import NIGHT_MEASURES
from stridelake.schemas import ACTIVITY_FIELDS, SLEEP_FIELDS, USER_DAY, Field
from stridelake.session import default_settings
from stridelake.sources.scratch import materialize

_FEED_FIELDS = {field.column: field for field in (*ACTIVITY_FIELDS, *SLEEP_FIELDS)}

# The columns of the dashboard extract, in file order.
EXTRACT_FIELDS = (
    _FEED_FIELDS["user_id"],
    _FEED_FIELDS["activity_date"],
    _FEED_FIELDS["total_steps"],
    _FEED_FIELDS["calories"],
    _FEED_FIELDS["very_active_minutes"],
    _FEED_FIELDS["lightly_active_minutes"],
    _FEED_FIELDS["sedentary_minutes"],
    Field("total_minutes_asleep", "TotalMinutesAsleep", "bigint"),
    Field("total_time_in_bed", "TotalTimeInBed", "bigint"),
    Field("user_segment", "UserSegment", "string"),
    Field("wellness_score", "WellnessScore", "double"),
)

# Required to compute the segment and score; all other activity columns are optional.
_REQUIRED_COLUMNS = (*USER_DAY, "total_steps", "very_active_minutes")

# Lets the extract's join on user and date reuse the partitioning by user, which avoids a shuffle of all activity rows.
# Do not set this session-wide: other joins could end up partitioned by a low-cardinality subset of their join keys.
COPARTITION_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Maps each Gold total to its source Silver measure and SQL type.
_KPI_SOURCES = {
    "total_steps": ("total_steps", "long"),
    "total_calories": ("calories", "double"),
    "very_active_minutes": ("very_active_minutes", "long"),
    "sedentary_minutes": ("sedentary_minutes", "long"),
}
KPI_MEASURES = tuple(measure for measure, _ in _KPI_SOURCES.values())


def compute_row_kpis(user_days_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute the Gold KPIs for rows that are already unique per user-day. Requires no shuffle or state."""
    totals = [
        col(measure).cast(sql_type).alias(name)
        for name, (measure, sql_type) in _KPI_SOURCES.items()
    ]
    score = activity_score(col("total_steps"), col("sedentary_minutes"))
    return user_days_df.select(
        *USER_DAY, *totals, score.alias("wellness_score"), *extra_columns
    )


def daily_kpi(silver: DataFrame) -> DataFrame:
    """Compute the Gold KPIs by summing the measures per user-day and deriving the activity score from the totals."""
    return compute_row_kpis(
        silver.groupBy(*USER_DAY).agg(
            *[F.sum(measure).alias(measure) for measure in KPI_MEASURES]
        )
    )


def _select_extract_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *[field.column for field in EXTRACT_FIELDS if field.column in df.columns]
    )


def select_extract_inputs(activity_df: DataFrame) -> DataFrame:
    """Select the activity columns used in the extract. Raises `MissingInputError` if a required column is missing."""
    if missing_headers := [
        _FEED_FIELDS[name].header
        for name in _REQUIRED_COLUMNS
        if name not in activity_df.columns
    ]:
        raise MissingInputError(
            f"the activity input has no column {', '.join(missing_headers)}"
        )
    return _select_extract_columns(activity_df)


def build_wellness_extract(
    activity_df: DataFrame,
    daily_sleep_df: DataFrame | None,
    score_cap: float | None = None,
) -> DataFrame:
    """Enrich each typed activity row with daily sleep (0 if missing), the user's segment and the composite score.

    Rows are not validated or deduplicated. Optional columns missing from the input are omitted. The segmentation
    pass also identifies hot user IDs, including the null ID, so that both joins can be salted to mitigate skew.
    """
    activity_df = select_extract_inputs(activity_df)
    users_df = materialize(compute_step_segments(activity_df, keep_missing_id=True))
    hot_keys = HotKeys.among(users_df, ["user_id"])
    user_join_keys = hot_keys.salted(["user_id"])
    segments_df = hot_keys.copied(users_df.select("user_id", "user_segment"))
    enriched_df = hot_keys.dealt(activity_df).join(segments_df, user_join_keys, "left")
    if daily_sleep_df is None:
        enriched_df = enriched_df.withColumns(
            {measure: lit(0).cast("long") for measure in NIGHT_MEASURES}
        )
    else:
        sleep_df = daily_sleep_df.select(*USER_DAY, *NIGHT_MEASURES)
        if hot_keys.pieces:
            # Repartition so that the join cannot inherit the unsalted partitioning of the sleep aggregation.
            sleep_df = hot_keys.copied(sleep_df).repartition(*user_join_keys)
        enriched_df = enriched_df.join(sleep_df, hot_keys.salted(USER_DAY), "left")
        enriched_df = enriched_df.withColumns(
            {measure: coalesce_zero(measure) for measure in NIGHT_MEASURES}
        )
    inputs = (
        col(name)
        for name in ("total_steps", "very_active_minutes", "total_minutes_asleep")
    )
    return _select_extract_columns(
        enriched_df.withColumn(
            "wellness_score", composite_score(*inputs, cap=score_cap)
        )
    )


def compute_daily_trend_by_segment(extract_df: DataFrame) -> DataFrame:
    """Aggregate the extract by date and segment: row and user counts, mean steps and sleep, mean and median score."""
    group_keys = ["activity_date", "user_segment"]
    with default_settings(extract_df.sparkSession, COPARTITION_SETTINGS):
        input_df = materialize(
            extract_df.dropna(subset="activity_date")
            .withColumn("user_segment", coalesce_unknown(col("user_segment")))
            .select(
                *group_keys,
                "user_id",
                "total_steps",
                "total_minutes_asleep",
                "wellness_score",
            )
        )
    stats_df = input_df.groupBy(*group_keys).agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("user_count"),
        avg("total_steps").alias("mean_steps"),
        avg("total_minutes_asleep").alias("mean_minutes_asleep"),
        avg("wellness_score").alias("mean_score"),
    )
    ranked_scores_df = with_ranks(
        count_values(input_df, group_keys, col("wellness_score")), group_keys
    )
    return stats_df.join(
        ranked_scores_df.groupBy(*group_keys).agg(quantile(0.5).alias("median_score")),
        group_keys,
    )
