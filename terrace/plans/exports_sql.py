"""DuckDB reference queries for the expected results of the export jobs."""

from terrace.plans.common_sql import GOLD_AGGREGATES, LABELS

LAYERS_AFTER_EXPORT = f"""
SELECT layer, n AS stored_rows, n AS expected_rows, true AS agrees FROM (
    SELECT unnest(['bronze', 'silver']) AS layer, count(*) AS n FROM housing_snapshot
    UNION ALL SELECT 'gold', count(*) FROM (SELECT DISTINCT {LABELS} FROM housing_snapshot)
)
"""

GOLD_CHANGE_FEED = f"""
WITH old AS (SELECT {LABELS}, count(*) AS block_count, {GOLD_AGGREGATES} FROM housing_blocks GROUP BY ALL),
    new AS (SELECT {LABELS}, count(*) AS block_count, {GOLD_AGGREGATES} FROM housing_snapshot GROUP BY ALL),
    kept AS (SELECT age, california_region FROM old JOIN new USING (age, california_region))
SELECT gone.*, IF(kept.age IS NULL, 'delete', 'update_preimage') AS _change_type,
    1::BIGINT AS _commit_version
FROM (FROM old EXCEPT FROM new) gone LEFT JOIN kept USING (age, california_region)
UNION ALL
SELECT came.*, IF(kept.age IS NULL, 'insert', 'update_postimage'), 1
FROM (FROM new EXCEPT FROM old) came LEFT JOIN kept USING (age, california_region)
"""
