"""DuckDB SQL fragments shared by the reference queries.

The queries are kept simple and independent of the Spark code, constants included, so that tests
comparing the two can catch a bug in either.
"""

MEASURE_NAMES = (
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
    "median_house_value",
)


def format_per_measure(template: str, separator: str = ", ") -> str:
    """Format ``template`` with each measure name as ``{m}`` and join the results."""
    return separator.join(template.format(m=name) for name in MEASURE_NAMES)


MEASURE_COLUMNS = format_per_measure("{m}")
BLOCK_COLUMNS = f"id, {MEASURE_COLUMNS}"

AGE_BAND = """CASE WHEN housing_median_age < 18 THEN 'de_0_ate_18'
    WHEN housing_median_age < 29 THEN 'ate_29'
    WHEN housing_median_age < 37 THEN 'ate_37' ELSE 'acima_37' END"""
REGION = "CASE WHEN longitude < -119 THEN 'norte' ELSE 'sul' END"
LABELS = f"{AGE_BAND} AS age, {REGION} AS california_region"
GOLD_AGGREGATES = (
    "sum(population) AS s_population, avg(median_house_value) AS m_median_house_value"
)
CELL = """CASE WHEN abs(longitude) <= 180 THEN try_cast(floor(longitude * 64) AS BIGINT) END cell_x,
    CASE WHEN abs(latitude) <= 180 THEN try_cast(floor(latitude * 64) AS BIGINT) END cell_y"""


def measures_differ(left: str, right: str) -> str:
    """Build a null-safe predicate that is true when two rows differ in any measure."""
    return (
        "("
        + format_per_measure(f"{left}.{{m}} IS DISTINCT FROM {right}.{{m}}", " OR ")
        + ")"
    )


def unpivot_measures(relation: str) -> str:
    """Build a subquery that unpivots measures to column_name, raw and value (null if non-finite)."""
    return f"""(
        SELECT *, CASE WHEN isfinite(raw) THEN raw END AS value FROM (
            SELECT *, unnest([{format_per_measure("'{m}'")}]) AS column_name, unnest([{MEASURE_COLUMNS}]) AS raw
            FROM {relation}
        )
    )"""


def deduplicate_by_id(relation: str, order_by: str) -> str:
    """Build a subquery that keeps the first row per id by ``order_by``, plus all null-id rows."""
    return f"""(
        SELECT * FROM {relation}
        QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY {order_by}) = 1
    )"""


# The initial snapshot as inserts that predate all changes, plus the change feed without preimages.
EVENTS = """(
    SELECT *, 'insert' AS _change_type FROM housing_blocks
    UNION ALL BY NAME SELECT * FROM housing_changes WHERE _change_type <> 'update_preimage'
)"""
LATEST_CHANGE_ORDER = "_commit_version DESC NULLS LAST, change_id DESC"

# The initial snapshot as rows that predate all batches, plus the landing rows.
LANDED = (
    "(SELECT * FROM housing_blocks UNION ALL BY NAME SELECT * FROM housing_landing)"
)
LATEST_ROW_ORDER = "batch_id DESC NULLS LAST, row_id DESC"


def blocks_as_of(cutoffs_query: str, cutoff_column: str) -> str:
    """Build a subquery for the blocks as of each ``mark``, an inclusive ``cutoff_column`` bound."""
    return f"""(
        SELECT * FROM (
            SELECT * FROM ({cutoffs_query}) JOIN {EVENTS} ON coalesce({cutoff_column} <= mark, true)
            QUALIFY row_number() OVER (PARTITION BY mark, id ORDER BY {LATEST_CHANGE_ORDER}) = 1
        ) WHERE _change_type <> 'delete'
    )"""


FINAL_BLOCKS = f"(FROM {deduplicate_by_id(EVENTS, LATEST_CHANGE_ORDER)} WHERE _change_type <> 'delete')"
BLOCKS_BY_VERSION = blocks_as_of(
    "SELECT DISTINCT _commit_version AS mark FROM housing_changes", "_commit_version"
)

# One row per update that has both a preimage and a postimage, as the structs pre and post.
UPDATES = f"""(
    WITH images AS (
        SELECT *, {LABELS} FROM housing_changes QUALIFY row_number() OVER (
            PARTITION BY id, _commit_version, _change_type ORDER BY change_id DESC
        ) = 1
    )
    SELECT id, _commit_version, pre, post
    FROM images pre JOIN images post USING (id, _commit_version)
    WHERE pre._change_type = 'update_preimage' AND post._change_type = 'update_postimage'
)"""

INTEGER_PATTERN = "'[+-]?[0-9]+'"
NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# Every CSV line with its unquoted fields and its header's line number, text and column names.
CSV_LINES = """(
    SELECT *, first(line_no) OVER file AS header_no, first(line_text) OVER file AS header_text,
        [lower(name) FOR name IN first(fields) OVER file] AS names
    FROM (
        SELECT *, [
            IF(trim(f, ' ') LIKE '"%"', replace(trim(f, ' ')[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)
        ] AS padded_fields, [trim(f, ' ') FOR f IN padded_fields] AS fields FROM housing_csv
    )
    WINDOW file AS (PARTITION BY delivery_id, file_name ORDER BY line_no)
)"""

# Every data line with the raw text and parsed value of each column.
CSV_ROWS = f"""(
    SELECT *, IF(regexp_full_match(id_text, {INTEGER_PATTERN}), try_cast(id_text AS BIGINT), NULL) AS id,
        {format_per_measure(f"IF({{m}}_text SIMILAR TO {NUMBER_PATTERN}, {{m}}_text, NULL)::DOUBLE AS {{m}}")}
    FROM (
        SELECT *, fields[list_position(names, 'id')] AS id_text,
            {format_per_measure("fields[list_position(names, '{m}')] AS {m}_text")}
        FROM {CSV_LINES} WHERE line_no > header_no AND trim(line_text, ' ') <> ''
    )
)"""
LATEST_LINE_ORDER = "delivery_id DESC, file_name DESC, line_no DESC"
