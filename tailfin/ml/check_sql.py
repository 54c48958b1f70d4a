"""DuckDB reference SQL for feature standardisation. The other jobs in this package are validated by brute force."""

from tailfin.analytics.check_sql import FEATURE_MATRIX


def _standardise_sql(feature: str) -> str:
    return f"""if(min({feature}) OVER () = max({feature}) OVER (), 0,
        ({feature} - avg({feature}) OVER ()) / stddev_pop({feature}) OVER ()) AS z_{feature}"""


FEATURE_STANDARDISE = f"""
SELECT profile_id, {_standardise_sql("fleet_size")}, {_standardise_sql("diversity_score")},
    {_standardise_sql("modernity_index")}, {_standardise_sql("new_gen_share")}
FROM ({FEATURE_MATRIX})"""
