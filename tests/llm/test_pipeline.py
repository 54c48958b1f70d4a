"""Test end to end that each corpus pipeline stage consumes the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tailfin.sources.workspace import Workspace
from tests.llm.corpora import (
    make_df,
    make_low_quality_text,
    make_edge_case_rows,
    make_prose,
)


def run_pipeline_and_collect_ids(
    spark, data_dir, rows: list[tuple]
) -> dict[str, Counter]:
    """Run the pipeline and return ``doc_id`` counts per stage, counting only first pieces for the packing stage."""
    documents_df = make_df(spark, rows)
    documents_df.write.parquet(str(data_dir / "documents.parquet"))
    pieces_df = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    stage_dfs = {
        name: Workspace(spark, str(data_dir / "out")).table(name).read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs.values())
    stage_dfs["packing"] = pieces_df.filter("piece = 0")
    return {
        name: Counter(row.doc_id for row in df.select("doc_id").collect())
        for name, df in stage_dfs.items()
    }


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, make_prose(n, 200, lang), lang)
        for n in range(100)
        for lang in ["en" if n % 8 else "de"]
    ]
    rows_to_drop = [
        (100, make_low_quality_text(0), "en"),
        (101, clean_rows[1][1].replace(" ", "  "), "en"),
        (102, f"{clean_rows[2][1]} End.", "en"),
    ]
    ids_by_stage = run_pipeline_and_collect_ids(
        spark, tmp_path, [*clean_rows, *rows_to_drop, *make_edge_case_rows()]
    )
    deduplicated_ids = Counter([*range(100), None, 9005, 9005, 2**62])
    assert ids_by_stage["quality_rules"] == deduplicated_ids + Counter([101, 102, 9005])
    assert ids_by_stage["exact_dedup"] == deduplicated_ids + Counter([102])
    assert ids_by_stage["near_dedup"] == deduplicated_ids
    assert set(ids_by_stage["mixing"]) < set(deduplicated_ids) and all(
        ids_by_stage["mixing"][n] > 1 for n in range(0, 100, 8)
    )
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]


def test_empty_input(spark, tmp_path):
    assert not any(run_pipeline_and_collect_ids(spark, tmp_path, []).values())
