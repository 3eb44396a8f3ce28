"""DuckDB reference queries for the expected results of the bronze jobs."""

from terrace.plans.common_sql import (
    BLOCK_COLUMNS,
    LANDED,
    LATEST_ROW_ORDER,
    deduplicate_by_id,
)
from terrace.plans.exploration_sql import BATCH_DRIFT

BRONZE_FIRST_LOAD = "SELECT * FROM housing_landing"

LANDING_TO_BRONZE = (
    f"SELECT {BLOCK_COLUMNS} FROM {deduplicate_by_id(LANDED, LATEST_ROW_ORDER)}"
)

DATASETS_TO_BRONZE = """
SELECT * FROM (VALUES
    (1, 'housing/blocks', 'bronze.housing_blocks', 'first_load',
        (SELECT count(*) FROM housing_blocks)),
    (2, 'block/sites', 'bronze.block_sites', 'first_load', (SELECT count(*) FROM block_sites)),
    (3, 'block/absent', 'bronze.block_absent', 'failed', NULL),
    (4, 'block/contacts', 'bronze.block_contacts', 'first_load',
        (SELECT count(*) FROM block_contacts)),
    (5, 'housing/blocks', 'bronze.housing_blocks', 'merge',
        (SELECT count(*) FROM housing_blocks FULL JOIN housing_snapshot USING (id)))
) calls(call_no, folder, table_name, action, row_count)
"""

BATCH_LEDGER_REPLAY = f"""
SELECT run_id, coalesce(batch_id > earlier, true) AS applied,
    (SELECT count(*) FROM housing_landing l
        WHERE l.batch_id <= runs.batch_id AND coalesce(l.batch_id > earlier, true)) AS rows_read,
    last_batch_id,
    (SELECT count(DISTINCT id) + count(*) - count(id) FROM {LANDED} l
        WHERE coalesce(l.batch_id <= last_batch_id, true)) AS bronze_rows
FROM (
    SELECT *, max(batch_id) OVER (ORDER BY run_id) AS last_batch_id,
        max(batch_id) OVER (
            ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM run_schedule
) runs
"""

# The latest row per batch and id, plus all null-id rows, each paired with the row it replaces.
_WRITES = f"""(
    SELECT batch_id, id, struct_pack({BLOCK_COLUMNS}) AS written, CASE WHEN id IS NOT NULL THEN
        lag(struct_pack({BLOCK_COLUMNS})) OVER (PARTITION BY id ORDER BY batch_id NULLS FIRST) END replaced
    FROM (
        SELECT * FROM {LANDED}
        QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id, batch_id ORDER BY row_id DESC) = 1
    )
    QUALIFY batch_id IS NOT NULL
)"""

MERGE_CHANGE_FEED = f"""
WITH changed AS (FROM {_WRITES} WHERE replaced IS DISTINCT FROM written)
SELECT batch_id, written.*, IF(replaced IS NULL, 'insert', 'update_postimage') AS _change_type
FROM changed
UNION ALL SELECT batch_id, replaced.*, 'update_preimage' FROM changed WHERE replaced IS NOT NULL
"""

MERGE_METRICS = f"""
SELECT batch_id, rows_read, null_id_rows, rows_read - writes AS superseded,
    inserted, updated, unchanged
FROM (
    SELECT batch_id, count(*) AS rows_read, count(*) - count(id) AS null_id_rows
    FROM housing_landing GROUP BY batch_id
) JOIN (
    SELECT batch_id, count(*) AS writes,
        count(id) FILTER (replaced IS NULL) AS inserted,
        count(replaced) FILTER (replaced IS DISTINCT FROM written) AS updated,
        count(replaced) FILTER (replaced IS NOT DISTINCT FROM written) AS unchanged
    FROM {_WRITES} GROUP BY batch_id
) USING (batch_id)
"""

MERGE_CONFLICTS = f"""
SELECT batch_id, id, count(*) AS row_count, count(DISTINCT struct_pack({BLOCK_COLUMNS})) AS versions,
    id IN (SELECT id FROM housing_blocks) AS matched
FROM housing_landing WHERE id IS NOT NULL GROUP BY batch_id, id HAVING count(*) > 1
"""

_UNDRIFTED = f"""(
    FROM {LANDED} ANTI JOIN (
        FROM ({BATCH_DRIFT}) WHERE distance > 0.5 + 1.36 * sqrt(1 / batch_values + 1 / table_values)
    ) USING (batch_id)
)"""

DRIFT_GATED_MERGE = (
    f"SELECT {BLOCK_COLUMNS} FROM {deduplicate_by_id(_UNDRIFTED, LATEST_ROW_ORDER)}"
)
