"""Tests for the side effects and edge cases of type resolution, the year cache, patches and classification."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tailfin.catalogue import (
    check_sql,
    classification,
    inventory,
    names,
    patches,
    resolution,
    responses,
)
from tailfin.errors import MissingColumnsError, MissingInputError
from tailfin.sources.tables import read_csv, read_table
from tailfin.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    read_export,
    read_report,
    run_sql,
    to_sorted_tuples,
    write_tables,
)


def make_response_log(*entries: tuple[str, str, dict]) -> list[dict]:
    common_fields = {"http_status": 200, "fetched_at": datetime(2026, 3, 1, tzinfo=UTC)}
    return [
        {
            "response_id": response_id,
            "lookup_kind": kind,
            "request_key": key,
            "response_text": json.dumps(body),
            **common_fields,
        }
        for response_id, (kind, key, body) in enumerate(entries)
    ]


@pytest.fixture
def family_dir(tmp_path) -> str:
    """Write input tables with four types of one model and one type of another, in descending order of frequency.

    T1 has no search result, T2 has a year in an article summary, and T3 has a different year in an entity claim.
    """
    models = {
        "T1": "Jet (a)",
        "T2": "Jet (b)",
        "T3": "Jet (c)",
        "T4": "Jet (a)",
        "T5": "Prop",
    }
    claims = {"P729": [{"mainsnak": {"datavalue": {"value": {"time": "+2016-01-01"}}}}]}
    return write_tables(
        tmp_path,
        type_inventory=[
            {"aircraft_type": code, "n_rows": 9 - index // 2}
            for index, code in enumerate(models)
        ],
        type_patches=[
            {"line_no": line_no, "aircraft_type": code, "model_name_manual": name}
            for line_no, (code, name) in enumerate(models.items())
        ],
        lookup_responses=make_response_log(
            ("search", "Jet (b)", {"search": [{"id": "E1"}]}),
            ("search", "Jet (c)", {"search": [{"id": "E2"}]}),
            ("search", "Prop", {"search": [{"id": "E2"}]}),
            (
                "entity",
                "E1",
                {"entities": {"E1": {"sitelinks": {"enwiki": {"title": "The Jet"}}}}},
            ),
            ("entity", "E2", {"entities": {"E2": {"claims": claims}}}),
            ("summary", "The_Jet", {"extract": "It first flew in 1987."}),
        ),
    )


def collect_entry_years(models) -> list[tuple]:
    return to_sorted_tuples(
        models.select("aircraft_type", "entry_year", "source", "outcome")
    )


def test_resolved_year_is_a_cache_hit_only_for_later_types(spark, family_dir, out_dir):
    assert collect_entry_years(
        resolution.type_metadata_resolve(spark, family_dir, out_dir)
    ) == [
        ("T1", None, None, "no_entity"),
        ("T2", 1987, "wikipedia:lead", "found_lead"),
        ("T3", 1987, "wikipedia:lead", "cache_hit"),
        ("T4", 1987, "wikipedia:lead", "cache_hit"),
        ("T5", 2016, "wikidata:P729", "found_claim"),
    ]
    assert read_report(out_dir, "type_resolution")["year_coverage"] == 0.8
    header, rows = read_export(out_dir, "aircraft_models")
    assert (
        header
        == ["aircraft_type", "model_name", "manufacturer", "entry_year", "source"]
        and len(rows) == 5
    )


def test_resolution_reuses_cached_years_after_failure(
    spark, family_dir, out_dir, monkeypatch
):
    def raise_error(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patcher, pytest.raises(RuntimeError, match="stopped"):
        patcher.setattr(resolution, "add_lead_years", raise_error)
        resolution.type_metadata_resolve(spark, family_dir, out_dir)
    cache = resolution.get_cache_table(Workspace(spark, out_dir))
    assert to_sorted_tuples(cache.read()) == [("Prop", 2016, "wikidata:P729")]

    resumed = collect_entry_years(
        resolution.type_metadata_resolve(spark, family_dir, out_dir)
    )
    assert resumed[1] == ("T2", 1987, "wikipedia:lead", "found_lead")
    assert resumed[4] == ("T5", 2016, "wikidata:P729", "cache_hit")
    write_tables(Path(family_dir), lookup_responses=[])
    assert {
        row[3]
        for row in collect_entry_years(
            resolution.type_metadata_resolve(spark, family_dir, out_dir)
        )
    } == {"cache_hit"}


def test_year_cache_upsert_is_idempotent(spark, odd_dir, out_dir):
    first_run = resolution.year_cache_upsert(spark, odd_dir, out_dir).toArrow()
    assert set(first_run["change_kind"].to_pylist()) == {"kept", "inserted", "updated"}
    assert_same_rows(resolution.year_cache_upsert(spark, odd_dir, out_dir), first_run)


def test_resolution_raises_on_missing_inventory_or_invalid_patch_schema(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, lookup_responses=[])
    with pytest.raises(
        MissingInputError, match="neither type_inventory nor fleet_records"
    ):
        resolution.type_metadata_resolve(spark, data_dir)
    (tmp_path / "type_inventory.csv").write_text(
        "aircraft_type,count\nB738,3\n B738,4\n"
    )
    assert to_sorted_tuples(inventory.read_inventory(spark, data_dir)) == [("B738", 7)]
    assert collect_entry_years(resolution.type_metadata_resolve(spark, data_dir)) == [
        ("B738", None, None, "no_model")
    ]
    (tmp_path / "type_patches.csv").write_text("aircraft_type,name\nB738,Boeing\n")
    with pytest.raises(MissingColumnsError, match="model_name_manual"):
        resolution.type_metadata_resolve(spark, data_dir)


def test_exclusion_list_is_optional_and_falls_back_to_first_column(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path, fleet_records=[{"id": 1, "aircraft_type": "b738"}]
    )
    assert to_sorted_tuples(inventory.types_to_resolve(spark, data_dir)) == [
        ("b738", 1, 1)
    ]
    (tmp_path / "type_exclusions.csv").write_text("code,note\n B738 ,old\n")
    assert to_sorted_tuples(inventory.types_to_resolve(spark, data_dir, out_dir)) == []
    assert read_report(out_dir, "types_to_resolve") == {"types": 1, "removed": 1}


def test_unnamed_models_are_exported_as_csv_and_text(spark, sample_dir, out_dir):
    codes = [
        code
        for code, _ in to_sorted_tuples(
            inventory.models_missing_name(spark, sample_dir, out_dir)
        )
    ]
    assert read_export(out_dir, "models_missing_name") == (
        ["aircraft_type"],
        [[code] for code in codes],
    )
    part_files = sorted(
        Path(out_dir, "exports", "models_missing_name.txt").glob("part-*")
    )
    assert "".join(path.read_text() for path in part_files).splitlines() == codes


def test_malformed_name_files_are_reported(spark, tmp_path, out_dir):
    # Synthetic data: only the first and last files are valid JSON arrays.
    texts = [
        '[1, {"icaoCode": " b738", "description": "Jet"}]',
        None,
        "[{",
        "{}",
        '"[]"',
        "[]",
    ]
    files = [
        {"file_id": file_id, "file_kind": "json", "file_text": text}
        for file_id, text in enumerate(texts)
    ]
    type_names = names.type_names_from_json(
        spark, write_tables(tmp_path, type_name_files=files), out_dir
    )
    assert to_sorted_tuples(type_names) == [("B738", "Jet", 0)]
    assert sorted(read_export(out_dir, "name_files_unreadable")[1]) == [
        ["1"],
        ["2"],
        ["3"],
        ["4"],
    ]


def test_oversized_json_element_does_not_drop_other_elements(spark, tmp_path):
    # Synthetic data: valid elements that exceed typical JSON parser limits, plus two invalid ones.
    elements = [
        f'"{"x" * 21_000_000}"',
        "9" * 5000,
        "[" * 50_000 + "]" * 50_000,
        f'{{"{"k" * 60_000}": 1}}',
    ]
    elements += [",".join(["{}"] * 50_000), "NaN", "[" * 50_000]
    files = [
        {
            "file_id": n,
            "file_kind": "json",
            "file_text": f'[{text}, {{"icaoCode": "A0{n}", "description": "Jet"}}]',
        }
        for n, text in enumerate(elements)
    ]
    type_names = names.type_names_from_json(
        spark, write_tables(tmp_path, type_name_files=files)
    )
    assert to_sorted_tuples(type_names) == [
        (f"A0{file_id}", "Jet", file_id) for file_id in range(5)
    ]


def test_response_with_oversized_json_field_is_still_parsed(spark, tmp_path):
    # Synthetic data: valid JSON fields that the variant parser rejects.
    field_values = [
        f'"{"x" * 21_000_000}"',
        "9" * 1001,
        "[" * 999 + "]" * 999,
        '1, "note": 2',
    ]
    claims = {
        "P606": [{"mainsnak": {"datavalue": {"value": {"time": 1950}}}}],
        "P729": {"time": "+1960"},
    }
    claims["P571"] = [{"mainsnak": {"datavalue": {"value": {"time": "+1997-07-31"}}}}]
    log = make_response_log(
        *[
            ("entity", f"E{n}", {"entities": {f"E{n}": {"claims": claims}}})
            for n in range(4)
        ]
    )
    for response, value in zip(log, field_values):
        response["response_text"] = (
            f'{{"note": {value}, {response["response_text"][1:]}'
        )
    claim_years = responses.entity_claim_years(
        spark, write_tables(tmp_path, lookup_responses=log)
    )
    assert to_sorted_tuples(claim_years) == [
        (f"E{n}", True, 1997, "P571", "") for n in range(4)
    ]


def test_rowspans_and_nested_tables_do_not_misalign_columns(spark):
    # Synthetic HTML page.
    page = """<table><tr><th>Maker<th>ICAO<th>Model<th>Notes
        <tr><td rowspan=3>One<td>A318<td rowspan="2">Small jet<td><table><tr><td>flag</table>
        <tr><td>A319<td>retired
        <tr><td>B738<td>Large jet</table>"""
    type_names = names.extract_names_from_pages(
        spark.createDataFrame([(1, page)], "page_id long, html string")
    )
    assert to_sorted_tuples(type_names) == [
        ("A318", "Small jet", 1),
        ("A319", "Small jet", 1),
        ("B738", "Large jet", 1),
    ]


def test_names_are_extracted_from_best_table_of_each_saved_page(spark, tmp_path):
    render_table = "<table><tr><th>ICAO<th>Model{}</table>".format
    pages_dir = tmp_path / "type_pages"
    pages_dir.mkdir()
    (pages_dir / "a.html").write_text(
        render_table("<tr><td>A320<td>Aside")
        + render_table("<tr><td>B738<td>Jet<tr><td>AT72<td>Prop")
    )
    (pages_dir / "b.htm").write_text(
        render_table("<tr><td>B738<td>Later<tr><td>R44<td>Rotor")
    )
    type_names = names.type_names_from_pages(spark, str(tmp_path))
    assert to_sorted_tuples(type_names) == [
        ("AT72", "Prop", 1),
        ("B738", "Jet", 1),
        ("R44", "Rotor", 2),
    ]


def test_patch_apply_writes_fleet_and_reports_fill_counts(spark, odd_dir, out_dir):
    n_filled = sum(
        row[3] for row in to_sorted_tuples(patches.patch_apply(spark, odd_dir, out_dir))
    )
    fleet = read_table(spark, odd_dir, "fleet_records")
    n_missing = sum(
        not (name or "").strip()
        for [name] in to_sorted_tuples(fleet.select("model_name"))
    )
    expected_counts = {
        "missing_before": n_missing,
        "fillable": n_filled,
        "missing_after": n_missing - n_filled,
    }
    assert read_report(out_dir, "patch_apply") == expected_counts
    unnamed_types = sorted(
        to_sorted_tuples(run_sql(check_sql.TYPES_STILL_UNNAMED, odd_dir)),
        key=lambda row: -row[1],
    )
    assert read_export(out_dir, "types_still_unnamed")[1] == [
        [code, str(count)] for code, count in unnamed_types
    ]

    patched_fleet = Workspace(spark, out_dir).table("fleet_patched").read()
    assert patched_fleet.columns == [*fleet.columns, "was_filled"]
    repatched_fleet = patches.fill_names(
        patched_fleet,
        patches.get_first_name_per_type(read_table(spark, odd_dir, "type_patches")),
    )
    assert repatched_fleet.filter("was_filled").isEmpty()


def test_duplicate_patch_rows_keep_first_on_apply_and_last_on_merge(spark):
    rows = [
        (1, "H25B", "First"),
        (2, " H25B", "Last"),
        (3, "H25B", " "),
        (4, "BE36", "Bonanza"),
    ]
    patch = spark.createDataFrame(
        rows, ["line_no", "aircraft_type", "model_name_manual"]
    )
    fleet = spark.createDataFrame([("H25B",), ("be36",), ("UH1",)], ["aircraft_type"])
    filled = patches.fill_names(fleet, patches.get_first_name_per_type(patch))
    assert to_sorted_tuples(filled) == [
        ("H25B", "First", True),
        ("UH1", None, False),
        ("be36", None, False),
    ]
    merged = patches.merge_patches(patch, patches.propose_names(fleet))
    assert to_sorted_tuples(merged) == [
        ("BE36", "Bonanza", "manual"),
        ("H25B", "Last", "manual"),
        ("UH1", "Bell helicopter", "autogen"),
    ]
    assert_same_rows(patches.merge_patches(patch, merged), merged)


def test_patch_cycle_exports_valid_exclusion_list(spark, odd_dir, out_dir):
    progress = patches.patch_cycle_run(spark, odd_dir, out_dir)
    workspace = Workspace(spark, out_dir)
    unnamed_types = patches.count_unnamed(workspace.table("fleet_patched").read())
    assert to_sorted_tuples(unnamed_types) == to_sorted_tuples(
        progress.filter("missing_after > 0").select("aircraft_type", "missing_after")
    )
    exclusions = read_csv(spark, workspace.export_path("types_still_unnamed.csv"))
    assert (
        inventory.flag_excluded(unnamed_types, exclusions)
        .filter("NOT is_excluded")
        .isEmpty()
    )
    for name, sql in [
        ("patch_autogen", check_sql.PATCH_AUTOGEN),
        ("patch_merged", check_sql.PATCH_MERGE),
    ]:
        assert sorted(map(tuple, read_export(out_dir, name)[1])) == to_sorted_tuples(
            run_sql(sql, odd_dir)
        )


def test_classification_exports(spark, sample_dir, out_dir):
    classified = classification.type_classification(
        spark, sample_dir, out_dir
    ).collect()
    sorted_rows = sorted(classified, key=lambda row: (-row.n_rows, row.aircraft_type))
    unnamed_rows = [row for row in sorted_rows if not row.has_model_name]
    assert [row[0] for row in read_export(out_dir, "type_classification")[1]] == [
        row[0] for row in sorted_rows
    ]
    assert [row[0] for row in read_export(out_dir, "types_unnamed")[1]] == [
        row[0] for row in unnamed_rows
    ]
    assert [row[1] for row in read_export(out_dir, "types_unnamed_top")[1]] == [
        row[0] for row in unnamed_rows[:60]
    ]
    assert read_export(out_dir, "type_mapping_template") == (
        ["aircraft_type", "n_rows", "guess_category", "model_name_suggested", "notes"],
        [
            [row.aircraft_type, str(row.n_rows), row.guess_category, "", ""]
            for row in unnamed_rows
        ],
    )
    summary = classification.classification_summary(spark, sample_dir).first()
    assert read_report(out_dir, "type_classification") == summary.asDict()


def test_classification_succeeds_without_model_table(spark, tmp_path):
    fleet = [
        {"id": row_id, "aircraft_type": "B738" if row_id else "R44"}
        for row_id in range(1001)
    ]
    classified = classification.type_classification(
        spark, write_tables(tmp_path, fleet_records=fleet)
    )
    actions = {
        row.aircraft_type: row.suggested_action.split(":")[0]
        for row in classified.collect()
    }
    assert actions == {"B738": "PRIORITY", "R44": "LOW/MED"}
