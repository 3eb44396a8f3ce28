"""DuckDB reference queries for the silver jobs."""

from terrace.plans.common_sql import BLOCK_COLUMNS, FINAL_BLOCKS, LABELS, blocks_as_of

SILVER_FIRST_LOAD = f"SELECT *, {LABELS} FROM housing_blocks"

BRONZE_TO_SILVER = f"SELECT {BLOCK_COLUMNS}, {LABELS} FROM {FINAL_BLOCKS}"

FEED_CATCH_UP = f"""
WITH sizes AS (
    SELECT mark AS started_at, count(*) AS size
    FROM {blocks_as_of("SELECT DISTINCT started_at AS mark FROM run_schedule", "_commit_timestamp")}
    GROUP BY mark
)
SELECT run_id,
    (SELECT count(DISTINCT change_id) FROM housing_changes WHERE _commit_timestamp <= started_at
        AND coalesce(_commit_timestamp > previous, true)) AS changes_read,
    (SELECT max(_commit_version) FROM housing_changes
        WHERE _commit_timestamp <= started_at) AS last_version,
    coalesce(size, 0) AS silver_rows
FROM (SELECT *, lag(started_at) OVER (ORDER BY started_at, run_id) AS previous FROM run_schedule)
LEFT JOIN sizes USING (started_at)
"""

FOLD_ONE_TO_ONE = "SELECT * FROM housing_blocks LEFT JOIN block_sites USING (id)"

SILVER_CONFORMED = f"""
SELECT * FROM ({SILVER_FIRST_LOAD}) LEFT JOIN block_sites USING (id) LEFT JOIN (
    SELECT id, contact_role, sha256(email) AS email_hash FROM block_contacts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY contact_id DESC) = 1
) USING (id)
"""

ONE_TO_ONE_VIOLATIONS = """
SELECT table_name, id, CASE
    WHEN id IS NULL THEN 'null_id'
    WHEN NOT known THEN 'orphan'
    WHEN row_count > 1 THEN 'repeated'
END AS problem, row_count
FROM (
    SELECT table_name, id, id IN (SELECT id FROM housing_blocks) AS known, count(*) AS row_count
    FROM (
        SELECT 'block_sites' AS table_name, id FROM block_sites
        UNION ALL SELECT 'block_contacts', id FROM block_contacts
    ) GROUP BY table_name, id
) WHERE problem IS NOT NULL
"""

MASK_SENSITIVE_COLUMNS = """
SELECT contact_id, id, contact_role, sha256(email) AS email_hash,
    sha256(tax_number) AS tax_number_hash
FROM block_contacts
"""
