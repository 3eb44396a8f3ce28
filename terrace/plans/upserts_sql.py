"""DuckDB reference queries for the upsert jobs."""

from terrace.plans.common_sql import (
    BLOCK_COLUMNS,
    LANDED,
    LATEST_ROW_ORDER,
    deduplicate_by_id,
)

APPEND_WITH_SCHEMA_EVOLUTION = (
    "SELECT * FROM housing_blocks UNION ALL BY NAME SELECT * FROM housing_revisions"
)

SCHEMA_ALIGN = f"SELECT {BLOCK_COLUMNS} FROM ({APPEND_WITH_SCHEMA_EVOLUTION}) WHERE revision_id IS NOT NULL"

UPSERT_EVOLVE_SCHEMA = f"""
SELECT * FROM {deduplicate_by_id(f"({APPEND_WITH_SCHEMA_EVOLUTION})", "revision_id DESC NULLS LAST")}
"""

UPSERT_NULL_FILL = f"SELECT {BLOCK_COLUMNS} FROM ({UPSERT_EVOLVE_SCHEMA})"

UPSERT_KEEP_MISSING = f"""
SELECT merged.* REPLACE (b.total_bedrooms AS total_bedrooms, b.median_income AS median_income)
FROM ({UPSERT_NULL_FILL}) merged LEFT JOIN housing_blocks b ON b.id = merged.id
"""

UPSERT_DUPLICATE_TARGET_KEYS = f"""
SELECT s.* FROM housing_snapshot s LEFT JOIN housing_landing l ON l.id = s.id
UNION ALL SELECT {BLOCK_COLUMNS} FROM housing_landing ANTI JOIN housing_snapshot USING (id)
"""

UPSERT_NEWEST_WINS = f"""
SELECT {BLOCK_COLUMNS}, updated_at
FROM {deduplicate_by_id(LANDED, f"updated_at DESC NULLS LAST, {LATEST_ROW_ORDER}")} WHERE id IS NOT NULL
"""
