"""Parse model names for type codes from downloaded lists and resolve them by source priority."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailfin.catalogue.inventory import count_types, drop_excluded
from tailfin.catalogue.patches import clean_patch_lines
from tailfin.functions.rules import contains_any
from tailfin.functions.text import is_type_code, strip
from tailfin.operators.columns import (
    evaluate_once,
    require_columns,
    select_existing_columns,
)
from tailfin.operators.dedupe import keep_first
from tailfin.session import checkpoint
from tailfin.sources.delimited import split_lines, split_fields_lenient
from tailfin.sources.html_tables import extract_html_tables
from tailfin.sources.json_arrays import extract_string_fields
from tailfin.sources.tables import read_optional_table, read_optional_tables, read_table
from tailfin.sources.whole_files import read_page_files
from tailfin.sources.workspace import Workspace

# Heading keywords that identify the code and name columns of a web table.
CODE_HEADING_WORDS = ("icao", "designator")
NAME_HEADING_WORDS = ("aircraft", "model", "type", "name")

_MAX_ID = 2**63 - 1
# Large JSON files are repartitioned across tasks in chunks of this many consecutive elements.
_ELEMENTS_PER_CHUNK = 10_000


@dataclass(frozen=True)
class NameSources:
    """Model name sources: the manual patch, downloaded files and web tables."""

    patch: DataFrame
    files: DataFrame
    web_tables: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "NameSources":
        """Read the sources from ``data_dir``, treating missing tables as empty."""
        return cls(
            *read_optional_tables(
                spark, data_dir, "type_patches", "type_name_files", "type_web_tables"
            )
        )

    def with_downloads(self, responses: DataFrame) -> "NameSources":
        """Return a copy that includes the response log's type lists, ranked after the existing files and pages."""
        successful_responses = responses.filter(F.col("http_status") == 200)
        kind = F.col("lookup_kind")
        text = F.col("response_text")
        # Subtract from the maximum ID so downloads sort after other documents, newest first.
        document_id = _MAX_ID - F.col("response_id")
        files = successful_responses.filter(kind.isin("json", "lines")).select(
            document_id.alias("file_id"),
            kind.alias("file_kind"),
            text.alias("file_text"),
        )
        pages = successful_responses.filter(kind == "page").select(
            document_id.alias("page_id"), text.alias("html")
        )
        return NameSources(
            self.patch,
            self.files.unionByName(files, allowMissingColumns=True),
            self.web_tables.unionByName(
                extract_html_tables(pages), allowMissingColumns=True
            ),
        )


def parse_json_entries(files: DataFrame) -> DataFrame:
    """Parse the JSON files, keeping elements with a well-formed ``icaoCode`` and a non-blank ``description``."""
    return _extract_valid_entries(_parse_json_files(files))


def parse_line_entries(files: DataFrame) -> DataFrame:
    """Parse headerless ``"name","short code","type code"`` files, keeping lines that have a type code."""
    lines = _filter_by_file_kind(files, "lines").select(
        "file_id", F.posexplode(split_lines("file_text")).alias("entry_no", "line")
    )
    lines = evaluate_once(lines, "fields", split_fields_lenient("line"))
    name, short_code, type_code = (F.get("fields", index) for index in range(3))
    return lines.filter(type_code != "").select(
        type_code.alias("aircraft_type"),
        name.alias("model_name"),
        short_code.alias("iata_code"),
        "file_id",
        "entry_no",
    )


def parse_web_table_entries(tables: DataFrame) -> DataFrame:
    """Extract the valid rows from the table with the most distinct type codes on each page."""
    require_columns(
        tables, ["table_id", "page_id", "headings", "cells"], "The table of web tables"
    )
    is_code_heading = F.transform(
        "headings", lambda heading: contains_any(F.lower(heading), CODE_HEADING_WORDS)
    )
    is_name_heading = F.transform(
        "headings",
        lambda heading, index: contains_any(F.lower(heading), NAME_HEADING_WORDS)
        & (index != F.col("code_at")),
    )

    def parse_entry(cells: Column) -> Column:
        code = F.get(cells, "code_at")
        name = F.get(cells, "name_at")
        return F.struct(
            strip(code).alias("aircraft_type"), strip(name).alias("model_name")
        )

    def is_valid_entry(entry: Column) -> Column:
        return is_type_code(entry["aircraft_type"]) & entry["model_name"].isNotNull()

    tables = evaluate_once(
        tables, "code_at", F.array_position(is_code_heading, True).cast("int") - 1
    )
    tables = evaluate_once(
        tables, "name_at", F.array_position(is_name_heading, True).cast("int") - 1
    )
    tables = tables.select(
        "page_id",
        "table_id",
        F.filter(F.transform("cells", parse_entry), is_valid_entry).alias("entries"),
    )
    tables = tables.withColumn(
        "n_codes", F.array_size(F.array_distinct("entries.aircraft_type"))
    )
    best_tables = keep_first(
        tables, ["page_id"], [-F.coalesce("n_codes", F.lit(0)), "table_id"]
    )
    entries = best_tables.select(
        "page_id", "table_id", F.posexplode("entries").alias("entry_no", "entry")
    )
    return entries.select("entry.*", "table_id", "page_id", "entry_no")


def extract_names_from_pages(pages: DataFrame) -> DataFrame:
    """Extract one model name per type code from pages (``page_id``, ``html``), with the first page that lists it."""
    return _deduplicate_entries(
        parse_web_table_entries(extract_html_tables(pages)).drop("table_id"), "page_id"
    )


def resolve_type_names(types: DataFrame, sources: NameSources) -> DataFrame:
    """Add ``model_name`` and ``name_source`` from the highest-priority source that lists each type.

    Within a source, the first entry wins. All entries are deduplicated in one aggregation, so only
    one join is needed and duplicate entries cannot cause fan-out.
    """
    sources_by_priority = (
        (
            "manual",
            clean_patch_lines(sources.patch).select(
                "aircraft_type", "model_name_manual", "line_no", F.lit(0)
            ),
        ),
        ("json", parse_json_entries(sources.files)),
        ("lines", parse_line_entries(sources.files).drop("iata_code")),
        ("web", parse_web_table_entries(sources.web_tables).drop("table_id")),
    )
    entries = reduce(
        DataFrame.union,
        [
            df.select("*", F.lit(priority), F.lit(source))
            for priority, (source, df) in enumerate(sources_by_priority)
        ],
    ).toDF(
        "aircraft_type", "model_name", "document_no", "entry_no", "trust", "name_source"
    )
    names = keep_first(entries, ["aircraft_type"], ["trust", "document_no", "entry_no"])
    return types.join(
        names.select("aircraft_type", "model_name", "name_source"),
        "aircraft_type",
        "left",
    )


def _filter_by_file_kind(files: DataFrame, kind: str) -> DataFrame:
    require_columns(
        files, ["file_id", "file_kind", "file_text"], "The table of name files"
    )
    return files.filter(F.col("file_kind") == kind)


def _parse_json_files(files: DataFrame) -> DataFrame:
    """Parse JSON files into ``elements``, (code, name) pairs; null if a file is null, malformed or not an array."""
    return _filter_by_file_kind(files, "json").withColumn(
        "elements", extract_string_fields("file_text", "icaoCode", "description")
    )


def _extract_valid_entries(json_files: DataFrame) -> DataFrame:
    elements = json_files.select(
        "file_id", F.posexplode_outer("elements").alias("entry_no", "element")
    )
    repartitioned = elements.repartition(
        "file_id", F.floor(F.col("entry_no") / _ELEMENTS_PER_CHUNK)
    )
    code, name = (strip(F.get("element", index)) for index in range(2))
    normalized_entry = F.struct(
        F.upper(code).alias("aircraft_type"), name.alias("model_name")
    )
    entries = evaluate_once(repartitioned, "entry", normalized_entry).select(
        "entry.*", "file_id", "entry_no"
    )
    return entries.filter(is_type_code("aircraft_type") & (F.col("model_name") != ""))


def _deduplicate_entries(entries: DataFrame, document_id_column: str) -> DataFrame:
    return keep_first(
        entries, ["aircraft_type"], [document_id_column, "entry_no"]
    ).drop("entry_no")


def type_names_from_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read one model name per type code from the JSON files, and export the IDs of unreadable files."""
    files = checkpoint(
        _parse_json_files(read_table(spark, data_dir, "type_name_files")).drop(
            "file_text"
        )
    )
    unreadable = select_existing_columns(
        files.filter(F.col("elements").isNull()), ["file_id", "path"]
    )
    Workspace(spark, out_dir).export_csv("name_files_unreadable", unreadable)
    return _deduplicate_entries(_extract_valid_entries(files), "file_id")


def type_names_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one model name and short code per type code from the CSV files."""
    return _deduplicate_entries(
        parse_line_entries(read_table(spark, data_dir, "type_name_files")), "file_id"
    )


def type_names_from_web_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one model name per type code, using the table with the most distinct type codes on each page."""
    return _deduplicate_entries(
        parse_web_table_entries(read_table(spark, data_dir, "type_web_tables")),
        "page_id",
    ).drop("page_id")


def type_names_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one model name per type code from the tables of the saved web pages in ``type_pages/``."""
    return extract_names_from_pages(read_page_files(spark, f"{data_dir}/type_pages"))


def type_names_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve one name per non-excluded fleet type, in source priority order: manual, JSON, lines, web."""
    inventory = count_types(read_table(spark, data_dir, "fleet_records"))
    types = drop_excluded(
        inventory, read_optional_table(spark, data_dir, "type_exclusions")
    )
    return resolve_type_names(
        types.select("aircraft_type"), NameSources.read(spark, data_dir)
    )
