"""DuckDB reference query for the end-to-end pipeline over all sources."""

from terrace.plans.common_sql import (
    CSV_ROWS,
    LABELS,
    LATEST_LINE_ORDER,
    deduplicate_by_id,
)
from terrace.plans.landing_sql import API_TO_LANDING

_ALL_SOURCE_ROWS = f"(FROM {CSV_ROWS} UNION ALL BY NAME FROM ({API_TO_LANDING}))"

DISTRICT_GOLD_FROM_ALL_SOURCES = f"""
SELECT district_id, {LABELS}, count(*) AS block_count, sum(population) AS s_population,
    sum(area_km2) AS s_area_km2, avg(median_house_value) AS m_median_house_value
FROM {deduplicate_by_id(_ALL_SOURCE_ROWS, f"page_id DESC NULLS LAST, item_no DESC, {LATEST_LINE_ORDER}")}
LEFT JOIN block_sites USING (id) GROUP BY ALL
"""
