"""DuckDB reference queries for the landing jobs."""

from terrace.plans.common_sql import (
    BLOCK_COLUMNS,
    CSV_LINES,
    CSV_ROWS,
    INTEGER_PATTERN,
    MEASURE_NAMES,
    NUMBER_PATTERN,
    format_per_measure,
)

CSV_TO_LANDING = f"SELECT delivery_id, {BLOCK_COLUMNS} FROM {CSV_ROWS}"

CSV_QUARANTINE = f"""
SELECT delivery_id, file_name, line_no, CASE
    WHEN line_text = header_text THEN 'repeated_header'
    WHEN len(fields) <> len(names) THEN 'field_count'
    WHEN id IS NULL THEN 'bad_id'
    WHEN {format_per_measure("({m}_text <> '' AND {m} IS NULL)", " OR ")} THEN 'bad_number'
END AS reason, line_text
FROM {CSV_ROWS} WHERE reason IS NOT NULL
"""

_NARROWEST_TYPE = f"""CASE
    WHEN count(text) = 0 THEN 'string'
    WHEN count(text) = count(try_cast(whole AS INT)) THEN 'int'
    WHEN count(text) = count(try_cast(whole AS BIGINT)) THEN 'bigint'
    WHEN bool_and(regexp_full_match(text, {NUMBER_PATTERN})) THEN 'double'
    ELSE 'string'
END"""

INFERRED_COLUMN_TOTALS = f"""
WITH lines AS (
    SELECT *, line_text <> header_text AND trim(line_text, ' ') <> '' AS is_data,
        count(*) FILTER (is_data) OVER (PARTITION BY delivery_id) AS row_count
    FROM {CSV_LINES}
)
SELECT delivery_id, column_name, {_NARROWEST_TYPE} AS stored_type, row_count,
    count(text) AS value_count,
    IF(stored_type = 'string', NULL, sum(try_cast(text AS DOUBLE))) AS number_sum,
    IF(stored_type = 'string', coalesce(sum(characters), 0), NULL)::BIGINT AS text_length
FROM (
    SELECT delivery_id, row_count, names[place] AS column_name,
        CASE WHEN is_data THEN nullif(fields[place], '') END AS text,
        CASE WHEN regexp_full_match(text, {INTEGER_PATTERN}) THEN text END AS whole,
        CASE WHEN text IS NOT NULL THEN length(padded_fields[place]) END AS characters
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM lines)
)
WHERE column_name <> '' GROUP BY delivery_id, column_name, row_count
"""

CSV_SCHEMA_INFERENCE = f"""
SELECT delivery_id, file_name, place::INT AS position, column_name, {_NARROWEST_TYPE} inferred_type
FROM (
    SELECT delivery_id, file_name, place, names[place] AS column_name,
        CASE WHEN line_no > header_no THEN nullif(fields[place], '') END AS text,
        CASE WHEN regexp_full_match(text, {INTEGER_PATTERN}) THEN text END AS whole
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM {CSV_LINES})
)
GROUP BY delivery_id, file_name, place, column_name
"""


def _json_number(name: str) -> str:
    path = (
        f"'$.location.{name}'" if name in ("longitude", "latitude") else f"'$.{name}'"
    )
    is_number = f"json_type(item, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"IF({is_number}, json_extract_string(item, {path}), NULL)::DOUBLE AS {name}"


API_TO_LANDING = f"""
WITH good AS (
    SELECT page_id, json_extract(IF(json_valid(body), body, NULL), '$.items[*]') AS items
    FROM housing_api WHERE http_status = 200
)
SELECT page_id, item_no::INT AS item_no,
    CASE WHEN json_type(item, '$.id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(item, '$.id') AS BIGINT) END AS id,
    {", ".join(map(_json_number, MEASURE_NAMES))}
FROM (SELECT page_id, generate_subscripts(items, 1) AS item_no, unnest(items) AS item FROM good)
"""

LANDING_VALIDATION = f"""
SELECT DISTINCT row_id, batch_id, id, [reason FOR reason IN [
    CASE WHEN id IS NULL THEN 'no_id' END,
    CASE WHEN coalesce(isnan(housing_median_age), true) THEN 'no_age' END,
    CASE WHEN coalesce(isnan(longitude), true) THEN 'no_longitude' END,
    CASE WHEN least({", ".join(MEASURE_NAMES[2:])}) < 0 THEN 'negative' END,
    CASE WHEN total_bedrooms > total_rooms AND NOT isnan(total_bedrooms)
        THEN 'bedrooms_over_rooms' END
] IF reason IS NOT NULL] AS reasons
FROM housing_landing WHERE len(reasons) > 0
"""
