"""DuckDB reference queries for the expected results of the change-feed jobs."""

from terrace.plans.common_sql import (
    BLOCK_COLUMNS,
    BLOCKS_BY_VERSION,
    EVENTS,
    FINAL_BLOCKS,
    MEASURE_COLUMNS,
    UPDATES,
    blocks_as_of,
    measures_differ,
    format_per_measure,
    unpivot_measures,
)

SNAPSHOT_DIFF = """
SELECT *, IF(id IN (SELECT id FROM housing_snapshot), 'update_preimage', 'delete') AS _change_type
FROM (FROM housing_blocks EXCEPT FROM housing_snapshot)
UNION ALL
SELECT *, IF(id IN (SELECT id FROM housing_blocks), 'update_postimage', 'insert')
FROM (FROM housing_snapshot EXCEPT FROM housing_blocks)
"""

DAY_CHANGES = """
SELECT DISTINCT * FROM housing_changes
WHERE _change_type <> 'update_preimage'
    AND _commit_timestamp >= (SELECT max(_commit_timestamp)::DATE FROM housing_changes)
"""

LATEST_CHANGE_PER_BLOCK = """
SELECT *, count(DISTINCT change_id) OVER (PARTITION BY id) AS change_count
FROM housing_changes WHERE _change_type <> 'update_preimage'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _commit_version DESC, change_id DESC) = 1
"""

TABLE_AS_OF = f"""
SELECT {BLOCK_COLUMNS}, _commit_version AS last_version
FROM {blocks_as_of("SELECT TIMESTAMP '2024-03-06 00:00:00' AS mark", "_commit_timestamp")}
"""

NET_CHANGES = f"""
WITH latest AS (SELECT {BLOCK_COLUMNS} FROM {FINAL_BLOCKS})
SELECT *, IF(id IN (SELECT id FROM housing_blocks), 'update', 'insert') AS net_change
FROM (FROM latest EXCEPT FROM housing_blocks)
UNION ALL SELECT *, 'delete' FROM housing_blocks ANTI JOIN latest USING (id)
"""

BLOCK_HISTORY = f"""
SELECT id, count(*) FILTER (_change_type <> 'delete') OVER life AS version_no, {MEASURE_COLUMNS},
    _commit_timestamp AS valid_from, lead(_commit_timestamp) OVER life AS valid_to,
    lead(_commit_timestamp) OVER life IS NULL AS is_current
FROM (SELECT DISTINCT * FROM {EVENTS})
WINDOW life AS (PARTITION BY id ORDER BY _commit_version NULLS FIRST, change_id)
QUALIFY _change_type <> 'delete'
"""

FEED_AUDIT = f"""
WITH once AS (
    SELECT *, bool_or(_change_type = 'update_preimage') OVER same AS has_preimage,
        bool_or(_change_type = 'update_postimage') OVER same AS has_postimage
    FROM (SELECT DISTINCT * FROM housing_changes) WINDOW same AS (PARTITION BY id, _commit_version)
), states AS (
    SELECT *, coalesce(_commit_version, -(1::HUGEINT << 64)) AS since FROM {EVENTS}
    QUALIFY row_number() OVER (PARTITION BY id, _commit_version ORDER BY change_id DESC) = 1
), judged AS (
    SELECT c.*, c._change_type AS kind, coalesce(p._change_type <> 'delete', false) AS present,
        {measures_differ("c", "p")} AS differs
    FROM once c ASOF LEFT JOIN states p ON p.id = c.id AND p.since < c._commit_version
)
SELECT * FROM (
    SELECT change_id, unnest([
        CASE WHEN coalesce(kind, '') NOT IN
            ('insert', 'update_preimage', 'update_postimage', 'delete') THEN 'unknown_type' END,
        CASE WHEN kind = 'update_postimage' AND NOT has_preimage THEN 'no_preimage' END,
        CASE WHEN kind = 'update_preimage' AND NOT has_postimage THEN 'no_postimage' END,
        CASE WHEN kind = 'insert' AND present THEN 'already_present' END,
        CASE WHEN kind IN ('update_postimage', 'delete') AND NOT present THEN 'not_present' END,
        CASE WHEN kind IN ('update_preimage', 'delete') AND present AND differs
            THEN 'stale_image' END
    ]) AS problem, id, _commit_version FROM judged
) WHERE problem IS NOT NULL
"""

COLUMN_CHANGE_COUNTS = f"""
SELECT _commit_version, column_name, count(*) AS updates,
    count(*) FILTER (was IS DISTINCT FROM becomes) AS changed,
    count(was) FILTER (becomes IS NULL) AS cleared, count(becomes) FILTER (was IS NULL) AS filled
FROM (
    SELECT _commit_version, unnest([{format_per_measure("'{m}'")}]) AS column_name,
        unnest([{format_per_measure("pre.{m}")}]) AS was, unnest([{format_per_measure("post.{m}")}]) AS becomes
    FROM {UPDATES}
) GROUP BY ALL
"""

PROFILE_BY_COMMIT = f"""
SELECT mark AS _commit_version, column_name, count(value) AS value_count,
    stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value
FROM {unpivot_measures(f'''(
    FROM {BLOCKS_BY_VERSION}
    RIGHT JOIN (SELECT DISTINCT _commit_version AS mark FROM housing_changes) USING (mark)
)''')} GROUP BY ALL
"""
