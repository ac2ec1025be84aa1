"""Build the exploratory report: the data for the daily activity summary table and three charts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stridelake.errors import MissingInputError
from stridelake.operators.cleaning import cast_activity
from stridelake.operators.scatter import scatter_points
from stridelake.operators.statistics import (
    Distribution,
    correlation_matrix,
    histogram,
    kernel_density,
    count_measure_values,
    summarize,
)
from stridelake.schemas import ACTIVITY_FIELDS, HEADLINE_MEASURES, MEASURES
from stridelake.session import run_concurrently
from stridelake.sources.csv_export import read_activity_csv, with_all_fields
from stridelake.sources.scratch import materialize
from stridelake.sources.staged_writes import replace_parquet

log = logging.getLogger(__name__)

_SUMMARY_ITEMS = {
    "count": "value_count",
    "mean": "mean_value",
    "std": "std_value",
    "min": "min_value",
    "p25": "p25",
    "p50": "p50",
    "p75": "p75",
    "max": "max_value",
}


def write_charts(activity_df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write one Parquet directory per chart from typed activity rows, and return the written tables by name."""
    spark = activity_df.sparkSession

    def write_chart(
        name: str, build_chart: Callable[..., DataFrame], *args: object
    ) -> tuple[str, DataFrame]:
        return name, replace_parquet(build_chart(*args), f"{output_dir}/{name}")

    def write_distributions() -> list[tuple[str, DataFrame]]:
        counts_df = materialize(count_measure_values(activity_df, MEASURES))
        steps_distribution = Distribution.of(
            counts_df.filter(col("measure") == "total_steps")
        )
        return run_concurrently(
            spark,
            partial(write_chart, "summary", summarize, counts_df, ["measure"]),
            partial(write_chart, "histogram", histogram, steps_distribution),
            partial(write_chart, "density", kernel_density, steps_distribution),
        )

    distribution_charts, *other_charts = run_concurrently(
        spark,
        write_distributions,
        partial(
            write_chart,
            "correlation",
            correlation_matrix,
            activity_df,
            HEADLINE_MEASURES,
        ),
        partial(write_chart, "scatter", scatter_points, activity_df),
    )
    return dict([*distribution_charts, *other_charts])


def build_report_metrics(charts: dict[str, DataFrame]) -> DataFrame:
    """Union the charts in long format (`section`, `subject`, `item`, `figure`); scatter reports only its row count."""

    def build_section(
        name: str, df: DataFrame, subject: Column, item: Column, value_column: str
    ) -> DataFrame:
        return df.select(
            lit(name).alias("section"),
            subject.alias("subject"),
            item.cast("string").alias("item"),
            col(value_column).cast("double").alias("figure"),
        )

    summary_columns = [
        col(column).cast("double").alias(item)
        for item, column in _SUMMARY_ITEMS.items()
    ]
    summary_df = charts["summary"].unpivot("measure", summary_columns, "item", "figure")
    steps_label = lit("total_steps")
    sections = [
        build_section("summary", summary_df, col("measure"), col("item"), "figure"),
        build_section(
            "histogram", charts["histogram"], steps_label, col("bin_index"), "row_count"
        ),
        build_section(
            "density", charts["density"], steps_label, col("point_index"), "density"
        ),
        build_section(
            "correlation",
            charts["correlation"],
            col("measure_a"),
            col("measure_b"),
            "correlation",
        ),
        build_section(
            "scatter",
            charts["scatter"].groupBy().count(),
            steps_label,
            lit("points"),
            "count",
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def explore(activity_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the chart data for typed activity rows, raw or cleaned, and return the report metrics."""
    # Three charts scan the input, so materialize it to avoid repeating the parsing or cleaning for each.
    metrics_df = build_report_metrics(
        write_charts(materialize(activity_df.select(*MEASURES)), output_dir)
    )
    log.info("wrote the report to %s", output_dir)
    return metrics_df


def explore_export(
    spark: SparkSession, activity_csv: str, output_dir: str, *, multiline: bool = False
) -> DataFrame | None:
    """Run `explore` on the activity export. If the export is missing, log a warning and return None."""
    try:
        raw_df = read_activity_csv(spark, activity_csv, multiline=multiline)
    except MissingInputError as error:
        log.warning("%s; skipping the report", error)
        return None
    return explore(cast_activity(with_all_fields(raw_df, ACTIVITY_FIELDS)), output_dir)
