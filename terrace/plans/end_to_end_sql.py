"""DuckDB reference queries for the expected results of the report and the four-layer pipelines."""

from terrace.plans.common_sql import (
    BLOCK_COLUMNS,
    CSV_ROWS,
    GOLD_AGGREGATES,
    LABELS,
    MEASURE_COLUMNS,
    LATEST_LINE_ORDER,
    LATEST_ROW_ORDER,
    deduplicate_by_id,
)


def _merged_rows_by_batch(
    relation: str, table: str, batch_column: str, order_by: str
) -> str:
    """Build a subquery for the merged rows as of each batch in ``table``, identified by ``mark``."""
    return f"""(
        SELECT * FROM (SELECT DISTINCT {batch_column} AS mark FROM {table}) JOIN {relation} ON {batch_column} <= mark
        QUALIFY id IS NULL OR row_number() OVER (PARTITION BY mark, id ORDER BY {order_by}) = 1
    )"""


SUMMARY_EXTRACT = f"""
SELECT {LABELS}, total_rooms, total_bedrooms, population, households, median_house_value
FROM housing_blocks
"""

SUMMARY_REPORT = f"SELECT {LABELS}, {GOLD_AGGREGATES} FROM {CSV_ROWS} GROUP BY ALL"

CSV_TO_GOLD = f"""
SELECT mark AS delivery_id, {LABELS}, {GOLD_AGGREGATES}
FROM {_merged_rows_by_batch(CSV_ROWS, "housing_csv", "delivery_id", LATEST_LINE_ORDER)} GROUP BY ALL
"""

GOLD_BY_CONTENT_AFTER_EACH_LOAD = f"""
WITH deliveries AS (SELECT DISTINCT delivery_id AS mark FROM housing_csv),
    loads AS (FROM deliveries UNION ALL SELECT max(mark) FROM deliveries),
    blocks AS (SELECT {MEASURE_COLUMNS}, min(delivery_id) AS since FROM {CSV_ROWS} GROUP BY ALL)
SELECT load_no, {LABELS}, count(*) AS block_count, {GOLD_AGGREGATES}
FROM (SELECT mark, (row_number() OVER (ORDER BY mark))::INT AS load_no FROM loads)
JOIN blocks ON since <= mark GROUP BY ALL
"""

_REVISED = "(FROM housing_blocks UNION ALL BY NAME FROM housing_revisions)"

WIDENED_SILVER = f"""
SELECT {BLOCK_COLUMNS}, {LABELS}, revision_id, median_rent, remarks
FROM {deduplicate_by_id(_REVISED, "revision_id DESC NULLS LAST")}
"""

LAYER_TOTALS_BY_BATCH = f"""
WITH merged AS {_merged_rows_by_batch("housing_landing", "housing_landing", "batch_id", LATEST_ROW_ORDER)}
SELECT batch_id, 'landing' AS layer, count(*) AS row_count, sum(population) AS total_population
FROM housing_landing GROUP BY batch_id
UNION ALL
SELECT mark, unnest(['bronze', 'silver']), count(*), sum(population) FROM merged GROUP BY mark
UNION ALL
SELECT mark, 'gold', count(*), sum(s_population)
FROM (SELECT mark, {LABELS}, {GOLD_AGGREGATES} FROM merged GROUP BY ALL) GROUP BY mark
"""
