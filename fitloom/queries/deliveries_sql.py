"""SQL queries that parse and validate raw CSV records."""

from fitloom.functions.values import MISSING_MARKERS
from fitloom.sources.houses import HOUSE_TYPES, get_numeric_columns
from fitloom.sources.income import INCOME_TYPES


def _split_records(table: str, padding_pattern: str = "") -> str:
    """Return a subquery that adds unquoted ``fields`` and the file's header ``names`` to each record."""
    raw_fields = f"""regexp_extract_all(raw_text || ',', '{padding_pattern}("(?:[^"]|"")*"|[^,]*),', 1)"""
    unquote_expr = """CASE WHEN f LIKE '"%"' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END"""
    return f"""(
        SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY record_no) AS names
        FROM (SELECT *, list_transform({raw_fields}, lambda f: {unquote_expr}) AS fields FROM {table}))"""


def _valid_records(table: str, padding_pattern: str = "") -> str:
    is_valid = "record_no > 0 AND raw_text <> '' AND len(fields) <= len(names)"
    return f"(SELECT * FROM {_split_records(table, padding_pattern)} WHERE {is_valid})"


def _field(position: str) -> str:
    return f"CASE WHEN {position} IS NOT NULL THEN coalesce(fields[{position}], '') END"


def _parse_bigint(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]{{1,18}} *') THEN trim({text})::BIGINT END"


def _parse_double(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def _null_if_missing(text: str) -> str:
    return f"CASE WHEN {text} NOT IN {MISSING_MARKERS} THEN {text} END"


def _typed_columns(
    column_types: dict[str, str], header_column: str, parsers: dict
) -> str:
    fields = {
        name: _field(f"list_position({header_column}, '{name}')")
        for name in column_types
    }
    return ", ".join(
        f"{parsers.get(dtype, str)(fields[name])} AS {name}"
        for name, dtype in column_types.items()
    )


INCOME_RECORDS = f"""
    SELECT * FROM (
        SELECT file_id, record_no, split, {_typed_columns(INCOME_TYPES, "names", {"bigint": _parse_bigint})}
        FROM {_valid_records("income_csv", " *")})
    WHERE id IS NOT NULL AND age IS NOT NULL AND hours IS NOT NULL"""

_HOUSE_PARSERS = {
    "bigint": _parse_bigint,
    "double": _parse_double,
    "string": _null_if_missing,
}

HOUSE_RECORDS = f"""
    SELECT * FROM (
        SELECT file_id, record_no, split, {_typed_columns(HOUSE_TYPES, "lowered", _HOUSE_PARSERS)}
        FROM (SELECT *, list_transform(names, lambda n: lower(n)) AS lowered FROM {_valid_records("house_csv")}))
    WHERE id IS NOT NULL"""

_HOUSE_FIELDS = f"""(
    SELECT file_id, record_no, split, column_name, {_null_if_missing("field")} AS field
    FROM (SELECT *, unnest(names) AS column_name, unnest(fields) AS field FROM {_valid_records("house_csv")}))"""

HOUSE_SCHEMA = f"""
    SELECT column_name, count(field) AS n_present, count(record_no) - count(field) AS n_missing,
           CASE WHEN count({_parse_bigint("field")}) = count(record_no) THEN 'bigint'
                WHEN count({_parse_double("field")}) = count(field) THEN 'double' ELSE 'string' END AS inferred_type,
           CASE WHEN column_name = 'Id' THEN 'id' WHEN column_name = 'SalePrice' THEN 'target'
                WHEN column_name = 'MSSubClass' OR inferred_type = 'string' THEN 'categorical'
                ELSE 'numeric' END AS column_role
    FROM (SELECT file_id, unnest(names) AS column_name FROM {_split_records("house_csv")}
          WHERE record_no = 0 AND split = 'train')
    LEFT JOIN {_HOUSE_FIELDS} USING (file_id, column_name) GROUP BY column_name"""

HOUSE_COERCION_REPORT = f"""
    SELECT file_id, lower(column_name) AS column_name, count(*) AS n_present, count_if(bad)::BIGINT AS n_bad,
           min(record_no) FILTER (bad) AS first_record_no, arg_min(field, record_no) FILTER (bad) AS first_bad_value
    FROM (SELECT *, {_parse_double("field")} IS NULL AS bad FROM {_HOUSE_FIELDS})
    WHERE field IS NOT NULL AND lower(column_name) IN {tuple(get_numeric_columns(HOUSE_TYPES))}
    GROUP BY 1, 2 HAVING n_bad > 0"""

_REVIEWS = f"""(
    SELECT *, coalesce(list_position(names, 'id'), 1) AS id_at,
           coalesce(list_position(names, 'sentence'), list_position(names, 'words'), 2) AS text_at,
           coalesce(list_position(names, 'label'), list_position(names, 'target'), 3) AS label_at,
           {_parse_bigint("fields[id_at]")} AS id, {_null_if_missing("fields[text_at]")} AS sentence
    FROM {_valid_records("review_csv")})"""

LABELLED_REVIEWS = f"""
    SELECT file_id, record_no, split, id, sentence, CASE WHEN fields[label_at] = '+' THEN 1 ELSE -1 END AS y
    FROM {_REVIEWS} WHERE split IN ('train', 'dev') AND label_at <= len(names) AND id IS NOT NULL"""

UNLABELLED_REVIEWS = f"""
    SELECT file_id, record_no, id, names[text_at] AS text_column, sentence
    FROM {_REVIEWS} WHERE split = 'test' AND id IS NOT NULL"""

REVIEW_FILE_CHECK = f"""
    WITH records AS (
        SELECT *, list_filter(CASE WHEN split = 'test' THEN ['id', 'sentence'] ELSE ['id', 'sentence', 'target'] END,
                              lambda name: NOT list_contains(names, name)) AS lacking
        FROM {_split_records("review_csv")})
    SELECT file_id, split, len(lacking) = 0 AS accepted, coalesce(array_to_string(lacking, ','), '') AS absent_columns,
           count(*) - 1 AS n_records, count_if(raw_text = '')::BIGINT AS n_blank,
           count_if(raw_text <> '' AND len(fields) < len(names))::BIGINT AS n_short,
           count_if(len(fields) > len(names))::BIGINT AS n_overlong
    FROM records GROUP BY file_id, split, lacking"""
