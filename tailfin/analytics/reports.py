"""Report exports and chart data derived from the analysis views."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailfin.analytics.views import publish_fleet, evaluate_view
from tailfin.functions.formats import percent_text, short_count, spaced_integer
from tailfin.functions.sql_text import percentage
from tailfin.functions.text import has_text
from tailfin.session import run_concurrently
from tailfin.sources.tables import read_table
from tailfin.sources.workspace import Workspace

REGION_VIEW = "v_modernity_by_region"
CATEGORY_VIEW = "v_modernity_by_aircraft_category"
OEM_VIEW = "v_modernity_by_oem_commercial"
AIRLINE_VIEW = "v_modernity_score_by_airline"

_EXTRACT_COLUMNS = (
    "report",
    "label",
    "region",
    "country",
    "aircraft_count",
    "aircraft_with_year",
    "avg_entry_year",
    "pct_modern_2015",
    "pct_modern_2010",
    "modernity_score",
    "coverage_pct",
)


def year_coverage_pct() -> Column:
    """Return the percentage of an OEM's aircraft that have an actual or estimated entry year."""
    return F.expr(percentage("aircraft_with_year", "aircraft_count_total"))


def export_reports(workspace: Workspace) -> DataFrame:
    """Export the four published report views as CSV and return their union with ``report`` and ``label`` columns."""
    spark = workspace.spark
    views = {
        name: spark.table(name)
        for name in (REGION_VIEW, CATEGORY_VIEW, OEM_VIEW, AIRLINE_VIEW)
    }
    views[REGION_VIEW] = views[REGION_VIEW].filter(has_text("region"))
    exports = [partial(workspace.publish, name, df) for name, df in views.items()]
    regions, categories, oems, airlines = run_concurrently(spark, *exports)
    oems = oems.withColumns(
        {
            "coverage_pct": year_coverage_pct(),
            "aircraft_count": F.col("aircraft_count_total"),
        }
    )
    extracts = [
        df.withColumnRenamed(label_col, "label").withColumn("report", F.lit(report))
        for report, df, label_col in (
            ("region", regions, "region"),
            ("category", categories, "aircraft_category"),
            ("oem", oems, "oem"),
            ("airline", airlines, "airline_name"),
        )
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), extracts
    ).select(*_EXTRACT_COLUMNS)


def build_chart_series(
    regions: DataFrame, categories: DataFrame, oems: DataFrame
) -> DataFrame:
    """Build the four bar chart series, ranked by descending value. Drop unlabelled bars and all-zero charts."""
    bars = reduce(
        DataFrame.union,
        [
            _unpivot_chart_series(
                regions,
                "region",
                ("region_pct_modern_2015", F.col("pct_modern_2015"), percent_text),
            ),
            _unpivot_chart_series(
                categories,
                "aircraft_category",
                ("category_counts", F.col("aircraft_count"), spaced_integer),
            ),
            _unpivot_chart_series(
                oems,
                "oem",
                ("oem_total_count", F.col("aircraft_count_total"), short_count),
                ("oem_coverage_pct", year_coverage_pct(), percent_text),
            ),
        ],
    )
    rank_window = Window.partitionBy("chart").orderBy(F.desc("bar_value"), "label")
    return (
        bars.filter(has_text("label") & F.col("bar_value").isNotNull())
        .withColumn("bar_no", F.row_number().over(rank_window))
        .withColumn("longest", F.first("bar_value").over(rank_window))
        .filter(F.col("longest") > 0)
        .select("chart", "bar_no", "label", "bar_value", "bar_text")
    )


def _unpivot_chart_series(
    view: DataFrame,
    label_col: str,
    *chart_specs: tuple[str, Column, Callable[[Column], Column]]
) -> DataFrame:
    bar_structs = [
        F.struct(
            F.lit(chart).alias("chart"),
            value.cast("double").alias("bar_value"),
            formatter(value).alias("bar_text"),
        )
        for chart, value, formatter in chart_specs
    ]
    return view.select(F.col(label_col).alias("label"), F.inline(F.array(*bar_structs)))


def report_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the region, category, OEM and airline score views, and add each OEM's year coverage."""
    publish_fleet(read_table(spark, data_dir, "fleet_records"))
    return export_reports(Workspace(spark, out_dir))


def report_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranked, labelled series for the report's four bar charts."""
    fleet = read_table(spark, data_dir, "fleet_records")
    return build_chart_series(
        *[evaluate_view(fleet, name) for name in (REGION_VIEW, CATEGORY_VIEW, OEM_VIEW)]
    )


def report_score_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report's scatter plot data: each airline's modernity score against its log-scaled fleet size."""
    scores = evaluate_view(read_table(spark, data_dir, "fleet_records"), AIRLINE_VIEW)
    log_fleet_size = F.log10("aircraft_count").alias("log10_aircraft_count")
    return scores.select(
        "airline_name",
        "region",
        "country",
        "aircraft_count",
        log_fleet_size,
        "modernity_score",
    )
