"""DuckDB SQL equivalents of the parsing rules, shared by the reference queries used in tests."""

from quayside.operators.words import STOP_WORDS_SQL


def parse_long_date(expr: str) -> str:
    """Build SQL that parses a date like "March 5, 2019", returning null for invalid input."""
    matches_format = (
        f"regexp_full_match(trim({expr}, ' '), '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}')"
    )
    parsed_date = f"try_strptime(trim({expr}, ' '), '%B %d, %Y')::DATE"
    return f"CASE WHEN {matches_format} AND NOT contains({expr}, '0000') THEN {parsed_date} END"


def parse_integer(expr: str, data_type: str = "INTEGER") -> str:
    """Build SQL that parses an optionally signed integer, returning null for invalid input."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def parse_digits(expr: str, max_digits: int) -> str:
    """Build SQL that parses an unsigned integer of at most ``max_digits`` digits, returning null for invalid input."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,{max_digits}}}') THEN try_cast({expr} AS BIGINT) END"


def list_items(expr: str) -> str:
    """Build SQL that splits a comma-separated string into distinct, trimmed, non-empty items."""
    return f"list_distinct([trim(item, ' ') FOR item IN string_split({expr}, ',') IF trim(item, ' ') <> ''])"


def json_member(expr: str, path: str) -> str:
    """Build SQL that extracts the value at ``path`` as a string, or null if the input is not a valid JSON object."""
    valid_json = f"CASE WHEN json_valid({expr}) THEN {expr} END"
    return f"CASE WHEN json_type({valid_json}) = 'OBJECT' THEN json_extract_string({valid_json}, '{path}') END"


AMOUNT = """CASE WHEN regexp_full_match(transaction_value, '-?[0-9]{1,12}([.][0-9]{1,2})?')
    THEN try_cast(transaction_value AS DECIMAL(14, 2)) END"""

PAID_AT = """CASE WHEN strftime(try_cast(transaction_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = transaction_time
    AND transaction_time >= '0001' THEN try_cast(transaction_time AS TIMESTAMP) END"""

REVIEW_DAY = (
    f"DATE '1970-01-01' + (({parse_digits('review_time', 10)}) // 86400)::INTEGER"
)

VALID_SCORE = "CASE WHEN score BETWEEN 1 AND 5 THEN score END"

CLEAN_TEXT = "regexp_replace(regexp_replace(review_text, '<[^>]*>|[^a-zA-z ]', '', 'g'), ' +', ' ', 'g')"

WORDS = f"CASE WHEN {CLEAN_TEXT} <> ' ' THEN string_split(lower(rtrim({CLEAN_TEXT}, ' ')), ' ') ELSE [] END"

FILTERED_WORDS = (
    f"[token FOR token IN ({WORDS}) IF NOT list_contains([{STOP_WORDS_SQL}], token)]"
)
