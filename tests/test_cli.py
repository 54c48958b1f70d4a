"""Tests for the CLI, run in-process against the shared test SparkSession."""

import pyarrow.parquet as pq
import pytest

from tailfin import cli
from tailfin.analytics.check_sql import MODERNITY_BY_REGION
from tailfin.analytics.views import modernity_by_region
from tailfin.ml.points import FEATURES
from tailfin.sources.web import HttpFetcher
from tests.support import assert_matches_sql, read_report, run_sql, to_sorted_tuples


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for command in cli.COMMANDS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([command.__name__, "--help"])
        assert exc_info.value.code == 0
        assert command.__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_into_job_arguments():
    parse = cli.build_parser().parse_args
    args = parse(["preparation_run", "in", "--no-resume", "--fetch", "fleet team"])
    assert (args.data_dir, args.out_dir, args.resume, args.fetch) == (
        "in",
        None,
        False,
        HttpFetcher("fleet team"),
    )
    assert parse(
        ["fleet_clean", "in", "--forced", '{"Owner": "airline_name"}']
    ).forced == {"Owner": "airline_name"}


def test_job_writes_to_out_dir_and_saves_result(spark, tiny_dir, out_dir, tmp_path):
    save_path = str(tmp_path / "scores")
    assert (
        cli.main(
            [
                "airline_scores",
                tiny_dir,
                "--out-dir",
                out_dir,
                "--min-fleet",
                "20",
                "--save",
                save_path,
            ]
        )
        == 0
    )
    expected = run_sql(
        "SELECT profile_id FROM airline_profiles WHERE fleet_size >= 20", tiny_dir
    )
    assert to_sorted_tuples(
        pq.read_table(save_path, columns=["profile_id"])
    ) == to_sorted_tuples(expected)
    assert read_report(out_dir, "airline_scores")["rows_after"] == len(expected)


def test_views_can_be_queried(spark, tiny_dir, capsys):
    assert (
        cli.main(
            [
                "query_views",
                tiny_dir,
                "SELECT max(oem) FROM v_modernity_by_oem_commercial",
            ]
        )
        == 0
    )
    assert "Embraer" in capsys.readouterr().out


def test_loaded_fleet_can_be_saved_as_view_input(spark, tiny_dir, out_dir, tmp_path):
    records_path = str(tmp_path / "fleet_records.parquet")
    assert (
        cli.main(
            ["fleet_table_load", tiny_dir, "--out-dir", out_dir, "--save", records_path]
        )
        == 0
    )
    regions = modernity_by_region(spark, str(tmp_path))
    assert not regions.isEmpty()
    assert_matches_sql(regions, MODERNITY_BY_REGION, str(tmp_path))


def test_single_prediction_from_saved_model_matches_batch(
    spark, sample_dir, out_dir, tmp_path
):
    batch_path = str(tmp_path / "everyone")
    single_path = str(tmp_path / "one")
    cli.main(
        ["segment_new_airlines", sample_dir, "--out-dir", out_dir, "--save", batch_path]
    )
    unassigned = run_sql(
        "FROM airline_profiles WHERE cluster_label IS NULL ORDER BY fleet_size DESC",
        sample_dir,
    )
    airline = unassigned.select(["profile_id", *FEATURES]).drop_null().to_pylist()[0]
    cli.main(
        [
            "predict_segment",
            out_dir,
            *[str(airline[name]) for name in FEATURES],
            "--save",
            single_path,
        ]
    )
    [(*_, prediction, votes)] = to_sorted_tuples(pq.read_table(single_path))
    assert (airline["profile_id"], prediction, votes) in to_sorted_tuples(
        pq.read_table(batch_path)
    )


def test_missing_input_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    assert cli.main(["fleet_clean", str(tmp_path)]) == 1
    assert "neither fleet_raw.parquet nor fleet_raw.csv" in caplog.text
