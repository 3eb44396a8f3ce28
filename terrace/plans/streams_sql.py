"""DuckDB reference queries for the final results of the streaming jobs."""

from terrace.plans.common_sql import (
    BLOCK_COLUMNS,
    CSV_ROWS,
    GOLD_AGGREGATES,
    FINAL_BLOCKS,
    LABELS,
    LANDED,
    LATEST_LINE_ORDER,
    LATEST_ROW_ORDER,
    REGION,
    UPDATES,
    deduplicate_by_id,
)

STREAM_CSV_TO_BRONZE = (
    f"SELECT {BLOCK_COLUMNS} FROM {deduplicate_by_id(CSV_ROWS, LATEST_LINE_ORDER)}"
)

STREAM_LANDING_TO_BRONZE = f"""
SELECT {BLOCK_COLUMNS}, batch_id, row_id FROM {deduplicate_by_id("housing_landing", LATEST_ROW_ORDER)}
"""

STREAM_BRONZE_TO_SILVER = f"""
SELECT {BLOCK_COLUMNS}, {LABELS}, _commit_version AS last_version FROM {FINAL_BLOCKS}
"""

STREAM_LANDING_TO_GOLD = f"""
SELECT {LABELS}, count(*) AS block_count, {GOLD_AGGREGATES}
FROM {deduplicate_by_id(LANDED, LATEST_ROW_ORDER)} GROUP BY ALL
"""

STREAM_DISTRICT_GOLD = f"""
SELECT district_id, count(*) AS block_count, {GOLD_AGGREGATES}
FROM {FINAL_BLOCKS} LEFT JOIN block_sites USING (id) GROUP BY ALL
"""

STREAM_HOURLY_UPDATES = f"""
SELECT date_trunc('hour', updated_at) AS hour_start, {REGION} AS california_region,
    count(*) AS update_count, count(*) - count(id) AS null_id_count,
    max(updated_at) AS last_updated_at
FROM (SELECT DISTINCT * FROM housing_landing) WHERE updated_at IS NOT NULL GROUP BY ALL
"""

STREAM_GROUP_MOVES = f"""
SELECT id, _commit_version, pre.age AS old_age, pre.california_region AS old_region,
    post.age AS new_age, post.california_region AS new_region
FROM {UPDATES} WHERE old_age <> new_age OR old_region <> new_region
"""

STREAM_LATE_ROWS = """
WITH cutoffs AS (
    SELECT batch_id, max(max(updated_at)) OVER (
        ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 24 HOUR AS cutoff
    FROM housing_landing GROUP BY batch_id
)
SELECT DISTINCT row_id, batch_id, id, updated_at, cutoff
FROM housing_landing JOIN cutoffs USING (batch_id) WHERE updated_at < cutoff
"""
