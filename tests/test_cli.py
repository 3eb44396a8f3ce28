"""End-to-end CLI tests covering arguments, written output and exit codes."""

from contextlib import closing

import pytest

from terrace.cli import main
from terrace.lake.layout import LANDING
from terrace.plans.inputs import read_input
from tests.support import assert_same_rows


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Return a helper that runs a CLI command, asserts success and reads its Parquet output."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("command") / "output")
        assert main([*map(str, args), "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    job_descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"csv_to_gold", "stream_late_rows", "column_stddev"} <= set(job_descriptions)
    assert all(description.endswith(".") for description in job_descriptions.values())


def test_run_prints_job_result(spark, odd_tables, capsys):
    assert main(["run", "band_region_summary", odd_tables]) == 0
    assert "acima_37" in capsys.readouterr().out


def test_time_travel_before_first_change_returns_initial_snapshot(
    spark, odd_tables, result_of
):
    blocks_df = result_of("run", "table_as_of", odd_tables, "--moment", "2020-01-01")
    assert_same_rows(
        blocks_df.drop("last_version"), read_input(spark, odd_tables, "housing_blocks")
    )


def test_reported_failure_returns_nonzero_exit_code(spark, odd_tables):
    assert main(["run", "merge_conflicts", odd_tables]) == 1


def test_rejects_lake_option_when_job_does_not_use_it(lake, odd_tables):
    with pytest.raises(SystemExit, match="takes no --lake"):
        main(["run", "column_stddev", odd_tables, "--lake", lake.root])


def test_deliveries_update_gold_and_record_version_history(lake, tmp_path, result_of):
    first_csv = tmp_path / "first.csv"
    second_csv = tmp_path / "second.csv"
    first_csv.write_text("id,longitude,population\n1,-120,10\n2,-118,20\n")
    second_csv.write_text("population,longitude,id\n5,-121,2\n")
    result_of("deliver", lake.root, first_csv, 1)
    gold_df = result_of("deliver", lake.root, second_csv, 2)
    assert_same_rows(gold_df, [("acima_37", "norte", 2, 15.0, None)])

    initial_gold_df = result_of(
        "show", lake.root, "gold", "housing/deliveries", "--version", 0
    )
    assert initial_gold_df.columns == gold_df.columns and initial_gold_df.count() == 2
    history_df = result_of("history", lake.root, "silver", "housing/deliveries")
    assert_same_rows(history_df, [(0, "create", 2, 0, 0, 2), (1, "merge", 0, 1, 0, 2)])


def test_lands_loads_and_promotes_arbitrary_csv(lake, tmp_path, result_of):
    csv_path = tmp_path / "blocks.csv"
    dataset_args = (lake.root, "census/blocks")
    header = "tract,longitude,housing_median_age,population,median_house_value\n"

    def land_and_load(lines):
        csv_path.write_text(header + lines)
        result_of("land", *dataset_args, csv_path)
        result_of("load", *dataset_args, "--keys", "tract")

    land_and_load("a,-120.5,15.0,10,100.0\nb,-120.5,16.0,20,300.0\n")
    assert_same_rows(
        result_of("promote", *dataset_args), [("de_0_ate_18", "norte", 2, 30.0, 200.0)]
    )
    land_and_load("b,-120.5,16.0,25,500.0\n")
    assert main(["verify", *dataset_args]) == 1
    assert_same_rows(
        result_of("promote", *dataset_args), [("de_0_ate_18", "norte", 2, 35.0, 300.0)]
    )
    assert main(["verify", *dataset_args]) == 0


def test_extracts_and_loads_jdbc_tables(spark, lake, tmp_path, result_of):
    # Derby is bundled with Spark and runs embedded in its JVM. The rows are synthetic.
    jdbc_url = f"jdbc:derby:memory:{tmp_path.name}"
    java = spark._jvm.java
    java.lang.System.setProperty("derby.stream.error.file", str(tmp_path / "derby.log"))
    with closing(
        java.sql.DriverManager.getConnection(f"{jdbc_url};create=true")
    ) as connection:
        for statement in (
            "CREATE TABLE block_sites (id BIGINT, amenities VARCHAR(99))",
            """INSERT INTO block_sites VALUES (-4, '["park",null]'), (9, '[]'), (NULL, NULL)""",
            "CREATE TABLE block_contacts (contact_id BIGINT, address VARCHAR(99))",
        ):
            connection.createStatement().execute(statement)
    manifest_df = result_of("extract", lake.root, jdbc_url)
    assert_same_rows(
        manifest_df,
        [("block_sites", 3, 3, -4, 9), ("block_contacts", 0, 0, None, None)],
    )
    contacts_df = spark.read.parquet(lake.path(LANDING, "database/block_contacts"))
    assert contacts_df.select("address.*").columns == ["street", "house_no", "postcode"]
    sites_df = result_of("load", lake.root, "database/block_sites")
    assert_same_rows(sites_df, [(-4, ["park", None]), (9, []), (None, None)])
