"""Named queries that compute exact and approximate statistics for the activity measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stridelake.operators import scatter, sketches, statistics
from stridelake.operators.ranks import count_values
from stridelake.operators.segments import with_user_segment
from stridelake.plans.exploration import explore
from stridelake.queries import inputs
from stridelake.queries import sql_parts as sql
from stridelake.schemas import HEADLINE_MEASURES, MEASURES
from stridelake.sources.scratch import materialize, new_run_folder
from stridelake.sources.tables import read_table


def _summary_sql(source: str, measures: Sequence[str], group_by: str = "") -> str:
    return " UNION ALL ".join(f"""
        SELECT {group_by and f"{group_by}, "}'{measure}' AS measure, count(x) AS value_count, avg(x) AS mean_value,
            stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
            quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT *, {measure}::DOUBLE AS x FROM {source}) {group_by and f"GROUP BY {group_by}"}
        """ for measure in measures)


def activity_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute summary statistics for each measure in the export.

    Uses all parseable values, including duplicates and negatives. Returns one row per measure with the count, mean,
    sample standard deviation, min, max and exact, linearly interpolated quartiles.
    """
    return statistics.describe(
        inputs.load_exported_activity(spark, tables_dir), MEASURES
    )


SUMMARY_STATS_SQL = f"WITH {sql.EXPORT} {_summary_sql('export', MEASURES)}"


def silver_stats_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute summary statistics per step segment on cleaned data.

    Returns the same statistics as `activity_summary_stats` for each segment and headline measure, using the first valid
    Bronze report per user-day.
    """
    segmented_df = with_user_segment(inputs.load_cleaned_bronze(spark, tables_dir))
    return statistics.describe(segmented_df, HEADLINE_MEASURES, ["user_segment"])


SILVER_STATS_BY_SEGMENT_SQL = f"""
WITH {sql.SILVER},
segmented AS (SELECT *, {sql.USER_SEGMENT} AS user_segment FROM silver)
{_summary_sql("segmented", HEADLINE_MEASURES, "user_segment")}
"""


def _compute_step_distribution(
    spark: SparkSession, tables_dir: str
) -> statistics.Distribution:
    counts_df = count_values(
        inputs.load_exported_activity(spark, tables_dir), [], col("total_steps")
    )
    return statistics.Distribution.of(materialize(counts_df))


_STEPS = f"{sql.EXPORT}, steps AS (SELECT total_steps::BIGINT AS x FROM export WHERE x IS NOT NULL)"


def steps_histogram(
    spark: SparkSession, tables_dir: str, bins: int = statistics.HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of daily steps.

    Returns `bins` equal-width bins from the export's minimum to its maximum step count, including empty bins. Each bin
    includes its lower edge; only the last also includes its upper edge.
    """
    return statistics.histogram(_compute_step_distribution(spark, tables_dir), bins)


STEPS_HISTOGRAM_SQL = f"""
WITH {_STEPS},
binned AS (
    SELECT CASE WHEN max(x) OVER () = min(x) OVER () THEN 15
        ELSE least(30 * (x - min(x) OVER ()) // (max(x) OVER () - min(x) OVER ()), 29) END AS bin
    FROM steps),
bins AS (
    SELECT unnest(range(30))::INTEGER AS bin_index, (min(x) = max(x))::INTEGER / 2 AS margin,
        min(x) - margin AS lo, max(x) + margin AS hi
    FROM steps HAVING count(*) > 0)
SELECT bin_index, lo + bin_index * (hi - lo) / 30 AS bin_from, lo + (bin_index + 1) * (hi - lo) / 30 AS bin_to,
    count(bin) AS row_count
FROM bins LEFT JOIN binned ON bin = bin_index GROUP BY ALL
"""


def steps_kernel_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the kernel density estimate (KDE) to overlay on the step histogram.

    Returns a Gaussian KDE with Scott's bandwidth at 200 evenly spaced points, also scaled to the counts of a 30-bin
    histogram. Returns no rows if the export has fewer than two distinct step counts.
    """
    density_df = statistics.kernel_density(
        _compute_step_distribution(spark, tables_dir)
    )
    return density_df.withColumnRenamed("grid_value", "grid_steps")


STEPS_DENSITY_SQL = f"""
WITH {_STEPS},
terms AS (
    SELECT x, count(*) OVER () AS n, min(x) OVER () AS lo, max(x) OVER () AS hi,
        stddev_samp(x) OVER () * pow(n, -0.2) AS h, unnest(range(200))::INTEGER AS point_index
    FROM steps),
curve AS (
    SELECT point_index, n, lo, hi, lo + point_index * (hi - lo) / 199 AS grid_steps,
        sum(exp(-pow((lo + point_index * (hi - lo) / 199 - x) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS estimate
    FROM terms WHERE lo < hi GROUP BY 1, 2, 3, 4)
SELECT point_index, grid_steps, CASE WHEN estimate < 1e-30 THEN 0 ELSE estimate END AS density,
    density * n * (hi - lo) / 30 AS scaled_count
FROM curve
"""


def activity_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the correlation matrix of the five headline measures for the heat map.

    Returns Pearson's r for all 25 ordered pairs, each over the export rows where both measures are non-null. The
    correlation is null if either measure is constant over those rows.
    """
    return statistics.correlation_matrix(
        inputs.load_exported_activity(spark, tables_dir), HEADLINE_MEASURES
    )


CORRELATION_MATRIX_SQL = f"WITH {sql.EXPORT} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS pair_count, {sql.pearson_sql(a, b)} AS correlation
    FROM export WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in HEADLINE_MEASURES
    for b in HEADLINE_MEASURES
)


def steps_calories_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select all points for the scatter plot of steps against calories.

    Returns the export rows with non-null steps, calories and very active minutes (used to colour the points).
    """
    return scatter.scatter_points(inputs.load_exported_activity(spark, tables_dir))


SCATTER_POINTS_SQL = f"""
WITH {sql.EXPORT}
SELECT total_steps, calories, very_active_minutes FROM export
WHERE total_steps IS NOT NULL AND calories IS NOT NULL AND very_active_minutes IS NOT NULL
"""


def steps_calories_grid(
    spark: SparkSession,
    tables_dir: str,
    cell_steps: int = 500,
    cell_calories: float = 100.0,
) -> DataFrame:
    """Bin the scatter points into a 2D grid so that datasets of any size can be plotted.

    Returns one row per non-empty cell of `cell_steps` by `cell_calories`, with its lower bounds, point count and mean
    very active minutes.
    """
    return scatter.build_scatter_grid(
        inputs.load_exported_activity(spark, tables_dir), cell_steps, cell_calories
    )


SCATTER_GRID_SQL = f"""
SELECT (floor(total_steps / 500) * 500)::BIGINT AS steps_from, floor(calories / 100) * 100 AS calories_from,
    count(*) AS point_count, avg(very_active_minutes) AS mean_very_active_minutes
FROM ({SCATTER_POINTS_SQL}) GROUP BY ALL
"""


def silver_exploration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the exploratory charts from validated, deduplicated data.

    Writes the summary, histogram, density, correlations and scatter plot to a report folder, using the first valid
    Bronze report per user-day. Returns their statistics as one long-format table.
    """
    return explore(
        inputs.load_cleaned_bronze(spark, tables_dir), new_run_folder(spark, "report")
    )


CHART_FIGURES = f"""
SELECT 'summary' AS section, measure AS subject,
    unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']) AS item,
    unnest([value_count::DOUBLE, mean_value, std_value, min_value, p25, p50, p75, max_value]) AS figure
FROM ({SUMMARY_STATS_SQL})
UNION ALL SELECT 'histogram', 'total_steps', bin_index::VARCHAR, row_count FROM ({STEPS_HISTOGRAM_SQL})
UNION ALL SELECT 'density', 'total_steps', point_index::VARCHAR, density FROM ({STEPS_DENSITY_SQL})
UNION ALL SELECT 'correlation', measure_a, measure_b, correlation FROM ({CORRELATION_MATRIX_SQL})
UNION ALL SELECT 'scatter', 'total_steps', 'points', count(*) FROM ({SCATTER_POINTS_SQL})
"""

# Shadow `activity_rows` with Silver cast to strings, so the export queries can be reused.
SILVER_CHART_FIGURES_SQL = f"""
WITH {sql.SILVER}, activity_rows AS (SELECT COLUMNS(*)::VARCHAR FROM silver) {CHART_FIGURES}
"""


def scatter_stratified_sample(
    spark: SparkSession, tables_dir: str, per_level: int = 500, seed: int = 0
) -> DataFrame:
    """Downsample the scatter points, stratifying by activity level to preserve the rarer levels.

    Returns `per_level` uniformly sampled points per level, along with the level's total count. The sample is
    deterministic for a given `seed`, regardless of row order or partitioning.
    """
    return scatter.stratified_sample(
        inputs.load_exported_activity(spark, tables_dir), per_level, seed
    )


def approx_summary_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate quartiles of the export in a single pass.

    Returns one row per measure with its exact count, min and max, and quartiles with a relative rank error below
    0.001.
    """
    return sketches.approximate_quartiles(
        inputs.load_exported_activity(spark, tables_dir), MEASURES
    )


def approx_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate active user counts without shuffling user IDs.

    Returns every export date on which any user took steps, with the approximate distinct count of such users in the
    1-, 7- and 28-day windows ending on that date. The standard error is below 1%.
    """
    return sketches.estimate_active_users(
        inputs.load_exported_activity(spark, tables_dir)
    )


def approx_heavy_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find heavy hitters in Bronze to detect shared or runaway accounts.

    Returns every user ID that accounts for at least 1% of the rows with an ID, with its estimated row count and the
    exact total. IDs clearly below that threshold are excluded.
    """
    return sketches.find_heavy_hitters(read_table(spark, tables_dir, "bronze_activity"))
