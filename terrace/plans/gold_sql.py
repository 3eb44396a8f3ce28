"""DuckDB reference queries for the gold jobs."""

from terrace.plans.common_sql import (
    AGE_BAND,
    BLOCKS_BY_VERSION,
    CELL,
    GOLD_AGGREGATES,
    FINAL_BLOCKS,
    LABELS,
    REGION,
)

BAND_REGION_SUMMARY = (
    f"SELECT {LABELS}, {GOLD_AGGREGATES} FROM housing_blocks GROUP BY ALL"
)

SILVER_TO_GOLD = f"SELECT {LABELS}, {GOLD_AGGREGATES} FROM {FINAL_BLOCKS} GROUP BY ALL"

GRID_GOLD_REFRESH = f"""
SELECT {CELL}, count(*) AS block_count, {GOLD_AGGREGATES} FROM {FINAL_BLOCKS} GROUP BY ALL
"""

CELL_VALUE_RANGES = f"""
SELECT {CELL}, count(*) AS block_count,
    min(median_house_value) FILTER (isfinite(median_house_value)) AS min_value,
    max(median_house_value) FILTER (isfinite(median_house_value)) AS max_value
FROM {FINAL_BLOCKS} GROUP BY ALL
"""

SNAPSHOT_TO_GOLD = f"""
WITH sides AS (
    SELECT *, count(*) OVER (PARTITION BY id) = 2 AS in_both,
        count(*) OVER (PARTITION BY id, age, california_region) = 2 AS stayed
    FROM (
        SELECT *, {LABELS}, false AS is_new FROM housing_blocks
        UNION ALL SELECT *, {LABELS}, true FROM housing_snapshot
    )
)
SELECT age, california_region,
    count(*) FILTER (NOT is_new) AS old_blocks,
    count(*) FILTER (is_new AND NOT in_both) AS inserted,
    count(*) FILTER (NOT is_new AND NOT in_both) AS deleted,
    count(*) FILTER (is_new AND in_both AND NOT stayed) AS moved_in,
    count(*) FILTER (NOT is_new AND in_both AND NOT stayed) AS moved_out,
    count(*) FILTER (is_new) AS new_blocks,
    sum(population) FILTER (is_new) AS s_population,
    avg(median_house_value) FILTER (is_new) AS m_median_house_value
FROM sides GROUP BY ALL
"""

GOLD_HISTORY = f"""
SELECT mark AS _commit_version, {LABELS}, count(*) AS block_count, {GOLD_AGGREGATES}
FROM {BLOCKS_BY_VERSION} GROUP BY ALL
"""

GOLD_DELTAS = f"""
SELECT _commit_timestamp::DATE AS commit_date, {LABELS}, sum(weight)::BIGINT AS block_delta,
    coalesce(fsum(weight * population) FILTER (isfinite(population)), 0) AS population_delta,
    coalesce(fsum(weight * median_house_value) FILTER (has_value), 0) AS value_delta,
    coalesce(sum(weight) FILTER (has_value), 0)::BIGINT AS value_count_delta
FROM (
    SELECT DISTINCT *, IF(_change_type IN ('insert', 'update_postimage'), 1, -1) AS weight,
        isfinite(median_house_value) AS has_value
    FROM housing_changes
    WHERE _change_type IN ('insert', 'update_postimage', 'delete', 'update_preimage')
) GROUP BY ALL
"""

GOLD_SUBTOTALS = f"""
SELECT coalesce(band, 'all') AS age, coalesce(region, 'all') AS california_region,
    count(*) AS block_count, {GOLD_AGGREGATES},
    median(median_house_value) FILTER (isfinite(median_house_value)) AS median_value
FROM (SELECT *, {AGE_BAND} AS band, {REGION} AS region FROM housing_blocks) GROUP BY CUBE (band, region)
"""

DISTRICT_GOLD = f"""
SELECT *, block_count / sum(block_count) OVER (PARTITION BY district_id) AS block_share FROM (
    SELECT district_id, {AGE_BAND} AS age, count(*) AS block_count, {GOLD_AGGREGATES}
    FROM housing_blocks LEFT JOIN block_sites USING (id) GROUP BY ALL
)
"""

QUARTILE_AGE_BANDS = f"""
SELECT band, california_region, edges[band - 1] AS lower_edge, edges[band] AS upper_edge,
    count(*) AS block_count, {GOLD_AGGREGATES}
FROM (
    SELECT *, {REGION} AS california_region, CASE
        WHEN housing_median_age < edges[1] THEN 1
        WHEN housing_median_age < edges[2] THEN 2
        WHEN housing_median_age < edges[3] THEN 3 ELSE 4
    END AS band
    FROM (
        SELECT *, (
            SELECT quantile_disc(housing_median_age, [0.25, 0.5, 0.75])
            FROM housing_blocks WHERE isfinite(housing_median_age)
        ) AS edges FROM housing_blocks
    )
) GROUP BY ALL
"""
