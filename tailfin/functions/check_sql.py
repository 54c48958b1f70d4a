"""SQL fragments for the DuckDB reference queries that define each job's expected output independently of Spark."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def trim_sql(text: str) -> str:
    """Build SQL that removes leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace_sql(text: str) -> str:
    """Build SQL that collapses each run of whitespace to one space and trims the result."""
    return f"trim(regexp_replace({text}, '{_WHITESPACE_PATTERN}+', ' ', 'g'))"


def is_blank_sql(text: str) -> str:
    """Build a SQL predicate that matches null, empty or whitespace-only text."""
    return f"(coalesce({trim_sql(text)}, '') = '')"


def fold_case_and_accents_sql(text: str) -> str:
    """Build SQL that lowercases text and strips accents."""
    return f"strip_accents(lower({text}))"


def normalize_label_sql(text: str) -> str:
    """Build SQL that normalizes a label. DuckDB lacks NFKC, so it is emulated for spaces and full-width ASCII only."""
    ascii_codes = "range(33, 127)"
    from_chars = f"array_to_string([chr((code + 65248)::INT) FOR code IN {ascii_codes}], '') || '–—'"
    to_chars = (
        f"array_to_string([chr(code::INT) FOR code IN {ascii_codes}], '') || '--'"
    )
    return collapse_whitespace_sql(
        f"nfc_normalize(translate({text}, {from_chars}, {to_chars}))"
    )


def rounded_ratio_sql(numerator: str, denominator: str, places: int) -> str:
    """Build SQL for the exact ratio of two integers, rounded half up."""
    scale = 10**places
    return f"((2 * {scale} * ({numerator})::HUGEINT + {denominator}) // nullif(2 * {denominator}, 0) / {scale}::DOUBLE)"
