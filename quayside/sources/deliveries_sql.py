"""DuckDB subqueries that parse records from delivered files."""

from collections.abc import Sequence

from quayside.schemas import TABLES


def _split_fields_sql(record_expr: str) -> str:
    raw_fields = (
        f"""regexp_extract_all({record_expr} || ',', '((?:"[^"]*")*[^,]*),', 1)"""
    )
    return (
        f"""[if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN {raw_fields}]"""
    )


CSV_FILES = rf"""(
    SELECT *, {_split_fields_sql("lower(lines[1])")} AS header
    FROM (SELECT *, regexp_extract_all(file_text, '(?:"[^"]*"|[^"\r\n])+') AS lines FROM csv_files)
)"""

CSV_RECORDS = f"""(
    SELECT *, {_split_fields_sql("line")} AS fields
    FROM (
        SELECT file_id, dataset, file_name, arrived_at, header,
               unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM {CSV_FILES}
    )
    WHERE line_number > 1
)"""

JSON_FILES = r"""(
    SELECT *, coalesce(len([o FOR o IN objects IF json_type(o) = 'OBJECT']) = len(objects), false) AS sound
    FROM (
        SELECT *, CASE json_type(document)
                      WHEN 'OBJECT' THEN [document] WHEN 'ARRAY' THEN json_extract(document, '$[*]')
                  END AS objects
        FROM (SELECT *, try_cast(file_text AS JSON) AS document FROM json_files)
    )
)"""


def records_by_position_sql(dataset: str, passthrough_columns: str = "file_id") -> str:
    """Build a subquery for a dataset's CSV files that match the declared header, mapping columns by position."""
    column_names = TABLES[dataset].names
    select_list = ", ".join(
        f"nullif(fields[{position}], '') AS {name}"
        for position, name in enumerate(column_names, 1)
    )
    return f"""(
        SELECT {passthrough_columns}, {select_list}, CASE WHEN len(fields) <> len(header) THEN line END AS corrupt_record
        FROM {CSV_RECORDS} WHERE dataset = '{dataset}' AND header = {column_names}
    )"""


def title_records_by_name_sql(column_names: Sequence[str]) -> str:
    """Build a subquery for the records of all title CSV files, mapping columns by header name."""
    select_list = ", ".join(
        f"nullif(nullif(fields[list_position(header, '{n}')], ''), 'null') AS {n}"
        for n in column_names
    )
    return f"(SELECT file_id, arrived_at, line_number, {select_list} FROM {CSV_RECORDS} WHERE dataset = 'titles')"


def json_objects_sql(dataset: str) -> str:
    """Build a subquery that returns each object in a dataset's valid JSON files as ``item``."""
    return f"(SELECT unnest(objects) AS item FROM {JSON_FILES} WHERE sound AND dataset = '{dataset}')"


def text_field_sql(json_expr: str, field_name: str) -> str:
    """Build an expression that extracts a string or numeric JSON field as a string. Other types yield null."""
    allowed_types = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN json_type({json_expr}, '$.{field_name}') IN {allowed_types} THEN json_extract_string({json_expr}, '$.{field_name}') END"
