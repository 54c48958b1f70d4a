"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "fleet_raw": _build_schema(
        row_id=LONG,
        carrier=TEXT,
        country_name=TEXT,
        aircraft_model=TEXT,
        tail_number=TEXT,
        serial_number=TEXT,
        nb_aircraft=TEXT,
        company=TEXT,
        remarks=TEXT,
        scraped_at=TIME,
    ),
    "fleet_sheets": _build_schema(sheet_id=LONG, csv_text=TEXT),
    "fleet_workbooks": _build_schema(sheet_id=LONG, content=BinaryType()),
    "fleet_records": _build_schema(
        id=LONG,
        airline_name=TEXT,
        country=TEXT,
        region=TEXT,
        aircraft_type=TEXT,
        registration=TEXT,
        total_fleet_size=INT,
        cleaned_at=TEXT,
        model_key=TEXT,
        manufacturer=TEXT,
        entry_year=ShortType(),
        model_name=TEXT,
    ),
    "airline_profiles": _build_schema(
        profile_id=LONG,
        airline_name=TEXT,
        country=TEXT,
        region=TEXT,
        fleet_size=INT,
        diversity_score=INT,
        modernity_index=DOUBLE,
        new_gen_share=DOUBLE,
        cluster_label=INT,
    ),
    "country_regions": _build_schema(country=TEXT, region=TEXT),
    "aircraft_models": _build_schema(
        aircraft_type=TEXT,
        model_name=TEXT,
        manufacturer=TEXT,
        entry_year=INT,
        source=TEXT,
    ),
    "type_inventory": _build_schema(aircraft_type=TEXT, n_rows=LONG),
    "type_patches": _build_schema(
        line_no=LONG, aircraft_type=TEXT, model_name_manual=TEXT
    ),
    "type_exclusions": _build_schema(aircraft_type=TEXT, noted_rows=INT),
    "type_name_files": _build_schema(file_id=LONG, file_kind=TEXT, file_text=TEXT),
    "type_web_tables": _build_schema(
        table_id=LONG,
        page_id=LONG,
        headings=ArrayType(TEXT),
        cells=ArrayType(ArrayType(TEXT)),
    ),
    "year_cache": _build_schema(model_name_norm=TEXT, entry_year=INT, source=TEXT),
    "lookup_responses": _build_schema(
        response_id=LONG,
        lookup_kind=TEXT,
        request_key=TEXT,
        http_status=INT,
        fetched_at=TIME,
        response_text=TEXT,
    ),
}

# The column that defines each table's row order. If missing, it is derived from file order.
ORDER_COLUMNS = {
    "fleet_raw": "row_id",
    "fleet_sheets": "sheet_id",
    "fleet_records": "id",
    "airline_profiles": "profile_id",
    "type_patches": "line_no",
    "type_name_files": "file_id",
}
