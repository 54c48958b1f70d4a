"""Tests that streaming results match batch results regardless of arrival order, failures and restarts."""

from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tailfin.analytics.check_sql import MODERNITY_BY_REGION
from tailfin.errors import ChangedInputError, MissingColumnsError
from tailfin.fleet.check_sql import FLEET_CLEAN
from tailfin.ml.profiles import feature_standardise, segment_new_airlines
from tailfin.plans.runs import analysis_run
from tailfin.sources.stored import VersionedTable
from tailfin.sources.tables import read_table
from tailfin.streaming import check_sql, entities, intake, modernity, segments
from tests.support import (
    make_input_table,
    assert_matches_sql,
    assert_same_rows,
    job_name,
    write_tables,
)

STREAMS = [
    (intake.stream_fleet_clean, "fleet_raw", FLEET_CLEAN),
    (intake.stream_fleet_enrich, "fleet_raw", check_sql.ENRICHED_FEED),
    (intake.stream_intake_by_day, "fleet_raw", check_sql.INTAKE_BY_DAY),
    (modernity.stream_modernity_by_region, "fleet_records", MODERNITY_BY_REGION),
    (modernity.stream_airline_scores, "fleet_records", check_sql.LIVE_AIRLINE_SCORES),
    (entities.stream_entity_years, "lookup_responses", check_sql.LIVE_ENTITY_YEARS),
]
WRITERS = {"parquet": pq.write_table, "csv": pyarrow.csv.write_csv}


@pytest.fixture
def rough_ride(spark, odd_dir, tmp_path, out_dir, monkeypatch):
    """Return a runner that streams five files in descending id order, with restarts and an injected failure."""

    def run_with_restarts(job, table: str, file_format: str = "parquet"):
        for lookup_file in ("aircraft_models.parquet", "country_regions.parquet"):
            (tmp_path / lookup_file).write_bytes(
                Path(odd_dir, lookup_file).read_bytes()
            )
        source_dir = tmp_path / f"{table}.{file_format}"
        source_dir.mkdir()
        rows = pq.read_table(f"{odd_dir}/{table}.parquet")
        rows, rows_per_file = (
            rows.sort_by([(rows.column_names[0], "descending")]),
            len(rows) // 5 + 1,
        )

        def add_files_and_run(*file_indices: int):
            for index in file_indices:
                WRITERS[file_format](
                    rows.slice(index * rows_per_file, rows_per_file),
                    source_dir / f"{index}.{file_format}",
                )
            return job(spark, str(tmp_path), out_dir)

        original_write = VersionedTable._write

        def write_and_crash(*args):
            original_write(*args)
            raise RuntimeError("crashed before the batch was committed")

        assert add_files_and_run().isEmpty()
        assert not add_files_and_run(0, 1).isEmpty()
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="crashed"
        ):
            patched.setattr(VersionedTable, "_write", write_and_crash)
            add_files_and_run(2, 3)
        add_files_and_run(4)
        return add_files_and_run()

    return run_with_restarts


@pytest.mark.parametrize(
    ("job", "table", "sql"), STREAMS, ids=[job_name(job) for job, _, _ in STREAMS]
)
def test_stream_processes_rows_exactly_once(rough_ride, odd_dir, job, table, sql):
    assert_matches_sql(rough_ride(job, table), sql, odd_dir)


@pytest.mark.parametrize(
    ("job", "table", "sql"), STREAMS, ids=[job_name(job) for job, _, _ in STREAMS]
)
def test_stream_reads_all_files_in_csv_directory(
    spark, rough_ride, tmp_path, job, table, sql
):
    streamed_df = rough_ride(job, table, "csv")
    # CSV cannot distinguish nulls from literal null markers, so run the reference SQL on the batch reader's output.
    read_table(spark, str(tmp_path), table).write.parquet(
        str(tmp_path / f"{table}.parquet")
    )
    assert_matches_sql(streamed_df, sql, str(tmp_path))


def test_stream_scores_profiles_with_saved_model(spark, rough_ride, odd_dir, out_dir):
    expected_df = segment_new_airlines(spark, odd_dir, out_dir)
    assert_same_rows(
        rough_ride(segments.stream_segment_scoring, "airline_profiles"), expected_df
    )


def test_csv_stream_scoring_matches_batch_scoring(
    spark, rough_ride, odd_dir, tmp_path, out_dir
):
    segment_new_airlines(spark, odd_dir, out_dir)
    streamed_df = rough_ride(segments.stream_segment_scoring, "airline_profiles", "csv")
    assert_same_rows(
        streamed_df, segment_new_airlines(spark, str(tmp_path), out_dir, train=False)
    )


def test_jobs_sharing_output_dir_keep_separate_models(
    spark, sample_dir, tiny_dir, out_dir
):
    baseline = segment_new_airlines(spark, sample_dir, out_dir).toArrow()
    analysis_run(spark, tiny_dir, out_dir)
    feature_standardise(spark, sample_dir, out_dir)
    assert_same_rows(
        segments.stream_segment_scoring(spark, sample_dir, out_dir), baseline
    )
    assert_same_rows(
        segment_new_airlines(spark, sample_dir, out_dir, train=False), baseline
    )


def test_stream_keeps_original_model_after_retraining(spark, tmp_path, out_dir):
    def train_and_stream_profile(profile_id: int, label: int):
        training_row = {"profile_id": 0, "fleet_size": 9, "cluster_label": label}
        segment_new_airlines(
            spark, write_tables(tmp_path, airline_profiles=[training_row]), out_dir
        )
        pq.write_table(
            make_input_table("airline_profiles", [{"profile_id": profile_id}]),
            source_dir / f"{profile_id}.parquet",
        )
        return segments.stream_segment_scoring(spark, str(source_dir.parent), out_dir)

    source_dir = tmp_path / "arrivals" / "airline_profiles.parquet"
    source_dir.mkdir(parents=True)
    train_and_stream_profile(1, label=7)
    assert sorted(train_and_stream_profile(2, label=8).collect()) == [
        (1, 7, 1),
        (2, 7, 1),
    ]


def test_stream_fails_when_single_file_source_changes(spark, tmp_path, out_dir):
    intake.stream_intake_by_day(
        spark, write_tables(tmp_path, fleet_raw=[{"row_id": 1}]), out_dir
    )
    with pytest.raises(ChangedInputError, match="fleet_raw has changed"):
        intake.stream_intake_by_day(
            spark,
            write_tables(tmp_path, fleet_raw=[{"row_id": 1}, {"row_id": 2}]),
            out_dir,
        )


def test_stream_trains_model_if_none_is_saved(spark, data_dir):
    assert_same_rows(
        segments.stream_segment_scoring(spark, data_dir),
        segment_new_airlines(spark, data_dir),
    )


@pytest.mark.parametrize(
    "file", ["fleet_records.parquet", "fleet_records.parquet/first.parquet"]
)
def test_stream_reports_missing_columns(spark, tiny_dir, tmp_path, file):
    (tmp_path / file).parent.mkdir(exist_ok=True)
    pq.write_table(
        pq.read_table(f"{tiny_dir}/fleet_records.parquet").drop_columns("region"),
        tmp_path / file,
    )
    with pytest.raises(MissingColumnsError, match="region"):
        modernity.stream_modernity_by_region(spark, str(tmp_path))


def test_single_file_is_processed_once_across_multiple_micro_batches(
    spark, tiny_dir, out_dir
):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    for _ in range(2):
        assert_matches_sql(
            intake.stream_intake_by_day(spark, tiny_dir, out_dir),
            check_sql.INTAKE_BY_DAY,
            tiny_dir,
        )
        assert (
            len(
                list(
                    Path(out_dir, "streams", "live_intake_by_day", "commits").glob(
                        "[0-9]*"
                    )
                )
            )
            == 3
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert not spark.streams.active
