"""DuckDB reference queries for the expected results of the exploration jobs."""

from terrace.plans.common_sql import LABELS, format_per_measure, unpivot_measures

# The all-null row affects no aggregate, but gives every measure a result row if the table is empty.
_BLOCK_VALUES = unpivot_measures(
    "(FROM housing_blocks UNION ALL BY NAME SELECT NULL AS id)"
)
_NAMES = "[" + format_per_measure("'{m}'") + "]"

COLUMN_STDDEV = f"""
SELECT column_name, count(raw) FILTER (NOT isnan(raw)) AS value_count, CASE
    WHEN value_count < 2 THEN NULL
    WHEN bool_or(isinf(raw)) THEN 'NaN'::DOUBLE
    ELSE stddev_samp(value)
END AS stddev
FROM {_BLOCK_VALUES} GROUP BY column_name
"""

MOST_DISPERSED_COLUMN = f"""
SELECT column_name, stddev FROM ({COLUMN_STDDEV}) WHERE NOT isnan(stddev)
ORDER BY stddev DESC, list_position({_NAMES}, column_name) LIMIT 1
"""

COLUMN_MIN_MAX = f"""
SELECT column_name, min(raw) FILTER (NOT isnan(raw)) AS min_value,
    max(raw) FILTER (NOT isnan(raw)) AS max_value
FROM {_BLOCK_VALUES} GROUP BY column_name
"""

TABLE_EXTREMES = f"""
SELECT min(min_value) AS min_value, max(max_value) AS max_value FROM ({COLUMN_MIN_MAX})
"""

COLUMN_CORRELATIONS = f"""
SELECT column_a, column_b, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
        IF(b.value IS NULL, NULL, a.value) AS x, IF(a.value IS NULL, NULL, b.value) AS y
    FROM {_BLOCK_VALUES} a JOIN {_BLOCK_VALUES} b ON a.id IS NOT DISTINCT FROM b.id
    WHERE list_position({_NAMES}, a.column_name) < list_position({_NAMES}, b.column_name)
) GROUP BY column_a, column_b
"""

BATCH_PROFILE = f"""
SELECT batch_id, column_name, count(*) - count(raw) AS null_count,
    count(raw) - count(value) AS nonfinite_count, count(value) AS value_count, avg(value) AS mean,
    stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value
FROM {unpivot_measures("housing_landing")} GROUP BY ALL
"""

BATCH_DRIFT = f"""
WITH batches AS (SELECT DISTINCT batch_id FROM housing_landing), sides AS (
    SELECT *, true AS in_batch FROM housing_landing WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id, id ORDER BY row_id DESC) = 1
    UNION ALL BY NAME
    SELECT *, unnest((SELECT list(batch_id) FROM batches)) AS batch_id, false AS in_batch
    FROM housing_blocks
    UNION ALL BY NAME FROM batches
), ranked AS (
    SELECT batch_id, column_name,
        count(value) FILTER (in_batch) OVER whole AS batch_values,
        count(value) FILTER (NOT in_batch) OVER whole AS table_values,
        count(value) FILTER (in_batch) OVER (whole ORDER BY value) AS batch_rank,
        count(value) FILTER (NOT in_batch) OVER (whole ORDER BY value) AS table_rank
    FROM {unpivot_measures("sides")} WINDOW whole AS (PARTITION BY batch_id, column_name)
)
SELECT batch_id, column_name, batch_values, table_values,
    max(abs(batch_rank / nullif(batch_values, 0) - table_rank / nullif(table_values, 0))) distance
FROM ranked GROUP BY ALL
"""

GROUP_OUTLIERS = f"""
SELECT id, column_name, age, california_region, value,
    (value - avg(value) OVER peers) / nullif(stddev_samp(value) OVER peers, 0) AS z_score
FROM (SELECT *, {LABELS} FROM {_BLOCK_VALUES})
WHERE column_name IN ('population', 'median_house_value')
WINDOW peers AS (PARTITION BY column_name, age, california_region)
QUALIFY abs(z_score) > 3
"""
