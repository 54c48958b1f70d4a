"""Tests for views, reports, features, quality checks, estimates and the dashboard beyond their default output."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tailfin.analytics import (
    check_sql,
    dashboard,
    features,
    quality,
    reports,
    rule_usage,
    sketches,
    views,
)
from tailfin.errors import MissingColumnsError
from tailfin.fleet.loading import fleet_table_load
from tailfin.functions.check_sql import trim_sql
from tailfin.sources.tables import read_table
from tailfin.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    read_export,
    read_report,
    run_sql,
    to_sorted_tuples,
    write_tables,
)


def write_fleet_records(
    tmp_path, years: list[int | None], **constant_columns: str
) -> str:
    rows = [
        {"id": row_id, "entry_year": year, **constant_columns}
        for row_id, year in enumerate(years)
    ]
    return write_tables(tmp_path, fleet_records=rows)


@pytest.mark.parametrize(
    ("since_2015", "since_2010", "size", "score"),
    [
        (1, 1, 28, 5.36),
        (4, 4, 28, 21.44),
        (0, 2, 57, 1.76),
        (21, 21, 38, 82.89),
        (10, 10, 10, 150.0),
    ],
)
def test_scores_round_half_up(spark, tmp_path, since_2015, since_2010, size, score):
    years = (
        [2015] * since_2015
        + [2010] * (since_2010 - since_2015)
        + [2009] * (size - since_2010)
    )
    assert (
        views.modernity_score_by_airline(spark, write_fleet_records(tmp_path, years))
        .first()
        .modernity_score
        == score
    )


def test_current_year_is_configurable(spark, tmp_path):
    past_year = date.today().year - 1
    future_year = date.today().year + 2
    data_dir = write_fleet_records(tmp_path, [2000, past_year, future_year])
    assert [
        row[-1] for row in to_sorted_tuples(views.fleet_base(spark, data_dir, 2000))
    ] == [2000, None, None]
    assert [
        row[-1] for row in to_sorted_tuples(views.fleet_base(spark, data_dir, None))
    ] == [2000, past_year, None]


@pytest.mark.parametrize("temporary", [True, False])
def test_published_views_reflect_table_updates(
    spark, tiny_dir, odd_dir, out_dir, temporary
):
    session = spark.newSession()
    fleet_table_load(session, tiny_dir, out_dir, table="followed")
    views.publish_views(session, "followed", temporary=temporary)
    views.publish_views(session, "followed", temporary=temporary)
    fleet_table_load(session, odd_dir, out_dir, table="followed")
    session.sql("INSERT INTO followed (id, region, entry_year) VALUES (0, 'Ñew', 2020)")
    assert (
        session.sql(
            "SELECT aircraft_count FROM v_modernity_by_region WHERE region = 'Ñew'"
        ).first()[0]
        == 1
    )
    for name in views.VIEWS:
        assert_same_rows(
            session.table(name), views.evaluate_view(session.table("followed"), name)
        )


def test_shadowed_rule_matches_but_is_never_applied(spark, tmp_path):
    data_dir = write_fleet_records(
        tmp_path, [2000, None], model_key="A319", manufacturer="Airbus Hélicopters"
    )
    matched_rules = rule_usage.view_rule_usage(spark, data_dir).filter("n_matched > 0")
    assert to_sorted_tuples(matched_rules.drop("rule_no", "pattern")) == [
        ("category", "Commercial Jet", 2, 0),
        ("category", "Helicopter", 2, 2),
        ("family_year", "1988", 2, 2),
        ("oem", "Airbus", 2, 2),
    ]


def test_each_report_view_is_exported_with_its_own_columns(spark, odd_dir, out_dir):
    row_counts = dict(
        reports.report_extracts(spark, odd_dir, out_dir)
        .groupBy("report")
        .count()
        .collect()
    )
    views_by_report = {
        "region": reports.REGION_VIEW,
        "category": reports.CATEGORY_VIEW,
        "oem": reports.OEM_VIEW,
        "airline": reports.AIRLINE_VIEW,
    }
    for report, view in views_by_report.items():
        header, rows = read_export(out_dir, view)
        assert header == spark.table(view).columns and len(rows) == row_counts[report]


def test_all_zero_charts_are_omitted(spark, tmp_path):
    data_dir = write_fleet_records(
        tmp_path, [2000] * 1250, region="North", manufacturer="Airbus"
    )
    assert [
        (row[0], row[4])
        for row in to_sorted_tuples(reports.report_chart_series(spark, data_dir))
    ] == [
        ("category_counts", "1 250"),
        ("oem_coverage_pct", "100.00%"),
        ("oem_total_count", "1.3k"),
    ]


def test_features_report_dropped_row_counts(spark, data_dir, out_dir):
    features_df = features.airline_features(spark, data_dir, out_dir)
    n_read, n_with_year, n_with_geo, n_kept, _ = (
        row[2]
        for row in to_sorted_tuples(run_sql(check_sql.FEATURE_FILTER_COUNTS, data_dir))
    )
    assert read_report(out_dir, "airline_features") == {
        "dropped_no_year": n_read - n_with_year,
        "dropped_no_geography": n_with_year - n_with_geo,
        "dropped_no_airline": n_with_geo - n_kept,
        "rows_kept": n_kept,
    }
    header, rows = read_export(out_dir, "airline_features")
    assert header == features_df.columns and len(rows) == features_df.count()


def test_diversity_falls_back_to_model_key_then_zero(spark, out_dir):
    rows = [(1, "2015.0", "T", "k1"), (2, "1999", "T", "k2"), (3, "?", "U", "k3")]
    constant_columns = dict.fromkeys(["airline_name", "country", "region"], F.lit("A"))
    fleet = spark.createDataFrame(
        rows, ["id", "entry_year", "aircraft_type", "model_key"]
    ).withColumns(constant_columns)
    workspace = Workspace(spark, out_dir)
    variants = [
        fleet,
        fleet.drop("aircraft_type"),
        fleet.drop("aircraft_type", "model_key"),
    ]
    assert [
        features.build_features(variant, workspace).first().diversity_score
        for variant in variants
    ] == [1, 2, 0]
    with pytest.raises(MissingColumnsError, match=r"\['region'\].*airline_name"):
        features.build_features(fleet.drop("region"), workspace)


def test_scoring_casts_strings_leniently_and_is_idempotent(spark, out_dir):
    rows = [
        (1, "5", " 0.5"),
        (2, "9.0", "high"),
        (3, "12", "7"),
        (4, "many", "1"),
        (5, "4", "1"),
    ]
    df = spark.createDataFrame(rows, ["id", "fleet_size", "modernity_index"])
    scores = features.build_scores(df, Workspace(spark, out_dir))
    assert to_sorted_tuples(scores.drop("fleet_size")) == [(1, 0.5), (2, 0.0), (3, 1.0)]
    assert read_report(out_dir, "airline_scores") == {
        "min_fleet": 5,
        "rows_before": 5,
        "rows_after": 3,
    }
    assert_same_rows(features.score_airlines(scores), scores)
    with pytest.raises(MissingColumnsError, match="modernity_index"):
        features.score_airlines(df.drop("modernity_index"))


def test_quality_report_exports_detail_tables(spark, odd_dir, out_dir):
    quality.quality_report(spark, odd_dir, out_dir)
    detail_jobs = [
        quality.top_airlines_by_volume,
        quality.region_row_counts,
        quality.year_coverage_by_type,
        quality.year_coverage_by_airline,
    ]
    for job in detail_jobs:
        expected = [list(map(str, row)) for row in job(spark, odd_dir).collect()]
        assert sorted(read_export(out_dir, job.__name__)[1]) == sorted(expected)
    with pytest.raises(MissingColumnsError, match="region"):
        quality.run_quality_checks(
            read_table(spark, odd_dir, "fleet_records").drop("region"),
            Workspace(spark, out_dir),
        )


def test_dashboard_filters(spark, odd_dir):
    count_sql = "SELECT count(*) FROM airline_profiles WHERE region IN ('North', '') AND fleet_size >= 200"
    [(expected_count,)] = to_sorted_tuples(run_sql(count_sql, odd_dir))
    assert (
        dashboard.dashboard_kpis(spark, odd_dir, ["North", ""], 200).first().n_airlines
        == expected_count
    )
    assert (
        dashboard.dashboard_airline_list(spark, odd_dir, ["North", ""], 200).count()
        == expected_count
    )
    assert (
        dashboard.dashboard_region_ranking(spark, odd_dir, ["North", ""], 200).count()
        == 2
    )
    assert to_sorted_tuples(dashboard.dashboard_kpis(spark, odd_dir, [])) == [
        (0, None, 0, None, None)
    ]


def test_estimates_are_exact_for_small_fleets(spark, data_dir):
    diversity_sql = f"SELECT airline_name, fleet_size, diversity_score FROM ({check_sql.AIRLINE_FEATURES})"
    assert to_sorted_tuples(
        sketches.approx_airline_diversity(spark, data_dir)
    ) == to_sorted_tuples(run_sql(diversity_sql, data_dir))
    distinct_counts_sql = """
        SELECT if(grouping(label) = 1, 'all', 'region'), label, count(*), count(DISTINCT airline_name),
            count(DISTINCT aircraft_type), count(DISTINCT registration)
        FROM (SELECT *, coalesce(region, 'Unknown') AS label FROM fleet_records) GROUP BY ROLLUP (label)"""
    assert to_sorted_tuples(
        sketches.approx_distinct_counts(spark, data_dir)
    ) == to_sorted_tuples(run_sql(distinct_counts_sql, data_dir))
    frequent_types_sql = f"""
        SELECT {trim_sql("aircraft_type")} AS code, count(*) FROM fleet_records
        WHERE code <> '' AND coalesce(entry_year, 0) NOT BETWEEN 1950 AND 2026
        GROUP BY code QUALIFY count(*) >= 0.0075 * sum(count(*)) OVER ()"""
    assert to_sorted_tuples(
        sketches.approx_frequent_types(spark, data_dir)
    ) == to_sorted_tuples(run_sql(frequent_types_sql, data_dir))


def test_estimates_stay_within_tolerance_at_high_cardinality(spark):
    id_col = F.col("id")
    type_code = (
        F.when(id_col % 100 == 0, "ONE")
        .when(id_col % 250 == 1, "FEW")
        .otherwise(id_col.cast("string"))
    )
    constant_columns = {
        name: F.lit("x") for name in ("airline_name", "country", "region")
    }
    columns = {
        **constant_columns,
        "aircraft_type": type_code,
        "registration": id_col.cast("string"),
        "entry_year": F.lit(1800),
    }
    fleet = spark.range(300_000).withColumns(columns)
    counts = to_sorted_tuples(sketches.estimate_distinct_counts(fleet))
    assert counts[0][3:] == pytest.approx((1, 295_802, 300_000), rel=0.03)
    counts_with_duplicates = to_sorted_tuples(
        sketches.estimate_distinct_counts(fleet.union(fleet).repartition(5))
    )
    assert [row[3:] for row in counts_with_duplicates] == [row[3:] for row in counts]
    assert sketches.estimate_diversity(
        fleet
    ).first().diversity_estimate == pytest.approx(295_802, rel=0.03)
    assert to_sorted_tuples(sketches.estimate_top_types_missing_year(fleet)) == [
        ("ONE", pytest.approx(3000, abs=300))
    ]
