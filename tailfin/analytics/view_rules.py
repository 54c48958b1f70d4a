"""Rules the analysis views use to estimate entry years and classify aircraft. The first match in each list applies."""

from typing import NamedTuple

from tailfin.functions.sql_text import first_match, fold_latin

# The year each model family entered service, by model key prefix (case- and accent-insensitive).
FAMILY_YEARS = (
    (("A21N", "A20N"), 2016),
    (("Airbus A32", "A319"), 1988),
    (("A332", "Airbus A33"), 1994),
    (("Airbus A359",), 2015),
    (("A343", "A346"), 1993),
    (("Airbus A400",), 2009),
    (("Airbus A310",), 1983),
    (("Airbus A318",), 2003),
    (("B78",), 2011),
    (("B748",), 2012),
    (("B77",), 1995),
    (("B76",), 1982),
    (("B75",), 1983),
    (("B739",), 2000),
    (("B73",), 1998),
    (("CRJ",), 1992),
    (("Embraer E17", "Embraer E19"), 2004),
    (("ATR 72",), 1989),
    (("MD11",), 1990),
    (("MD8",), 1980),
    (("Learjet 45",), 1997),
    (("Learjet 60",), 1993),
    (("Learjet 75",), 2013),
)

# Category regexes, anchored to the start of the uppercased model key. The military pattern takes
# precedence over commercial jets, so bare Boeing codes such as B738 are classified as military.
CATEGORY_PATTERNS = {
    "Helicopter": r"EC|AS|AW|UH|MI|KA|SA|H[0-9]",
    "Military / State": r"(U2|HAWK|DC10)\z|F|C[0-9]{2}|B[0-9]",
    "Commercial Jet": r"A(19|[23][0-9])|E(17|18|19|90|95)",
    "Commercial Turboprop": r"AT|DH|Q4|SF",
    "General Aviation": r"[CPZ][0-9]|PA|PC|TB|SR|DA|BE|CL|LJ|GL|MU|TOBA|CRUZ",
}

# Major commercial OEMs, matched by manufacturer name prefix (case- and accent-insensitive).
OEMS = ("Airbus", "Boeing", "Embraer", "Bombardier", "ATR")


class Rule(NamedTuple):
    """A pattern, the SQL predicate that tests for it, and the value returned on a match."""

    pattern: str
    condition: str
    value: str | int


# SQL select list that derives the rule conditions' input columns from a fleet table.
RULE_INPUTS = f"""
    {fold_latin("model_key")} AS family_key,
    upper(model_key) AS code_key,
    {fold_latin("manufacturer")} AS maker_key"""

RULE_LISTS = {
    "family_year": [
        Rule(prefix, f"startswith(family_key, '{prefix}')", year)
        for prefixes, year in FAMILY_YEARS
        for prefix in map(str.lower, prefixes)
    ],
    "category": [
        Rule("helicopter", "contains(maker_key, 'helicopter')", "Helicopter"),
        *[
            Rule(pattern, f"code_key RLIKE r'^(?:{pattern})'", name)
            for name, pattern in CATEGORY_PATTERNS.items()
        ],
    ],
    "oem": [
        Rule(name.lower(), f"startswith(maker_key, '{name.lower()}')", name)
        for name in OEMS
    ],
}


def first_matching_rule_sql(rule_list_name: str, default: str | None = None) -> str:
    """Build SQL over :data:`RULE_INPUTS` for the value of the first matching rule in a :data:`RULE_LISTS` entry."""
    return first_match(
        [(rule.condition, rule.value) for rule in RULE_LISTS[rule_list_name]], default
    )
