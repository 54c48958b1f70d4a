"""DuckDB reference queries for pipeline outputs, excluding segments and PCA coordinates, which SQL cannot express."""

from tailfin.analytics.check_sql import AIRLINE_FEATURES, airline_features_sql
from tailfin.catalogue.check_sql import resolve_models_sql
from tailfin.fleet.check_sql import FLEET_CLEAN, enrich_fleet_sql
from tailfin.functions.check_sql import trim_sql

PREPARED_FLEET = f"SELECT * EXCLUDE (manufacturer) FROM ({enrich_fleet_sql(FLEET_CLEAN, resolve_models_sql(FLEET_CLEAN))})"

ANALYSED_AIRLINES = f"""
SELECT airline_name, region, fleet_size, diversity_score, modernity_index, modernity_index AS new_gen_share
FROM ({AIRLINE_FEATURES}) WHERE fleet_size >= 5"""

_FIRST_ROW_ORDER = f"row_id, {trim_sql('f.region')}"
REFRESHED_AIRLINES = f"SELECT * FROM ({airline_features_sql(PREPARED_FLEET, _FIRST_ROW_ORDER)}) WHERE fleet_size >= 5"
