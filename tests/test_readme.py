"""Tests that the README's example runs and its job list is complete."""

import re
from pathlib import Path

from terrace.housing import BLOCK_COLUMNS, GOLD_SUMMARY, with_labels
from terrace.plans.inputs import read_input
from terrace.plans.listing import discover_jobs
from tests.support import assert_same_rows

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_every_job_is_documented():
    assert set(re.findall(r"^- `(\w+)`: ", README, re.MULTILINE)) == set(
        discover_jobs()
    )


def test_example_keeps_gold_in_sync_with_bronze(spark, odd_tables, tmp_path):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    landing_df = read_input(spark, odd_tables, "housing_landing")
    batches = [
        landing_df.filter(f"batch_id = {n}").select("row_id", *BLOCK_COLUMNS)
        for n in (1, 2)
    ]
    namespace = dict(spark=spark, lake_folder=str(tmp_path), batches=batches)
    exec(example, namespace)
    assert_same_rows(
        namespace["report"], GOLD_SUMMARY.of(with_labels(namespace["bronze"].read()))
    )
