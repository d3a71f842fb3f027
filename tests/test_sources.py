"""Test input reads, output overwrites and the shared scratch directory. All data is synthetic."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from riskloom import files
from riskloom.plans.profiles import table_overview
from riskloom.scratch import discarding_scratch, materialize, get_scratch_dir
from riskloom.session import run_concurrently
from riskloom.sources.inputs import InputError, read_input
from riskloom.sources.outputs import OutputFolder

RANGES_HEADER = "lower_bound_ip_address,upper_bound_ip_address,country"


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "ip_ranges.csv").write_text(
        "Country,note,UPPER_bound_ip_address,lower_bound_ip_address\n"
        '"Isle, ""Old""",x,16777471,16777216.0\nNA,y,NA,\n'
    )
    rows = read_input(spark, str(tmp_path), "ip_ranges").collect()
    assert rows == [(16777216, 16777471, 'Isle, "Old"'), (None, None, "NA")]


def test_reads_input_from_catalog_table(spark):
    spark.sql(f"VALUES (1, 2, 'Arland') AS ranges ({RANGES_HEADER})").createTempView(
        "ranges"
    )
    assert read_input(spark, {"ip_ranges": "table:ranges"}, "ip_ranges").first() == (
        1,
        2,
        "Arland",
    )
    with pytest.raises(InputError, match="no table elsewhere"):
        read_input(spark, {"ip_ranges": "table:elsewhere"}, "ip_ranges")


def test_surrogate_key_is_row_number_of_first_occurrence(spark, tmp_path, cramped):
    header = "user_id,signup_time,purchase_time,purchase_value,device_id,ip_address,"
    header += "source,browser,sex,age\n"
    for name, users in {"a.csv": [7, 8] + [7] * 60, "b.csv": [9, 8]}.items():
        (tmp_path / name).write_text(
            header + "".join(f"{user}{',' * 9}\n" for user in users)
        )
    df = read_input(spark, {"new_purchases": str(tmp_path)}, "new_purchases")
    counts = df.groupBy("txn_id", "user_id").count().collect()
    assert sorted(counts) == [(1, 7, 61), (2, 8, 2), (63, 9, 1)]


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{RANGES_HEADER}\n1,2,Arland\n")
    swapped_header = "upper_bound_ip_address,lower_bound_ip_address,country"
    (tmp_path / "b.csv").write_text(f"{swapped_header}\n4,3,Borduria\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_input(spark, {"ip_ranges": str(tmp_path)}, "ip_ranges").collect()


def test_errors_name_missing_inputs_and_columns(spark, tmp_path):
    with pytest.raises(InputError, match="'ip_ranges' is absent"):
        read_input(spark, str(tmp_path), "ip_ranges")
    spark.sql("SELECT 'Arland' AS country").write.parquet(
        str(tmp_path / "ip_ranges.parquet")
    )
    with pytest.raises(
        InputError, match="lower_bound_ip_address, upper_bound_ip_address"
    ):
        read_input(spark, str(tmp_path), "ip_ranges")


def test_failed_write_preserves_previous_table(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        output.read("numbers")
    output.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        output.write(
            "numbers",
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stop')) id"),
        )
    assert output.read("numbers").count() == 3

    output.write("numbers", output.read("numbers").filter("id > 0"))
    assert output.read("numbers").count() == 2
    assert {file.parent.name for file in tmp_path.rglob("*.parquet")} == {"numbers"}


@pytest.mark.parametrize("moves_before_the_stop", [0, 1, 2])
def test_interrupted_overwrite_recovers_without_duplicates(
    spark, tmp_path, monkeypatch, moves_before_the_stop
):
    OutputFolder(spark, tmp_path).write("numbers", spark.range(3))
    moves = iter(
        [files.move] * moves_before_the_stop + [Mock(side_effect=InterruptedError)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", lambda *args: next(moves)(*args))
        OutputFolder(spark, tmp_path).write("numbers", spark.range(4))

    output = OutputFolder(spark, tmp_path)
    assert output.read("numbers").count() == (4 if moves_before_the_stop else 3)
    output.write("numbers", output.read("numbers").limit(2))
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 2
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 2
    assert spark.read.parquet(output.superseded("numbers")[0]).count() == 3


def test_table_overview_reports_source_schema(spark, small, tmp_path):
    (tmp_path / "ranges.csv").write_text(
        f"note,{RANGES_HEADER}\nx,1.5,5000000000,Arland\n"
    )
    inputs = {
        name: f"{small}/{name}.parquet" for name in ("purchases", "card_payments")
    }
    overview_df = table_overview(
        spark, inputs | {"ip_ranges": f"{tmp_path}/ranges.csv"}
    )
    schema_rows = (
        overview_df.filter("table_name = 'ip_ranges'").orderBy("column_no").collect()
    )
    assert [row.data_type for row in schema_rows] == [
        "string",
        "double",
        "bigint",
        "string",
    ]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_scratch_cleanup_deletes_only_tables_created_in_context(spark):
    existing_df = materialize(spark.range(3))
    with discarding_scratch(spark):
        scratch_df = materialize(existing_df)
        path = scratch_df.inputFiles()[0]
        output_df = OutputFolder(spark).write("kept", scratch_df)
    assert not files.exists(spark, path)
    assert existing_df.count() == output_df.count() == 3


def test_scratch_cleanup_deletes_only_tables_from_its_own_threads(spark):
    def write_scratch_file() -> str:
        return materialize(spark.range(1)).inputFiles()[0]

    with ThreadPoolExecutor(1) as external_pool, discarding_scratch(spark):
        external_path = external_pool.submit(write_scratch_file).result()
        scoped_path = run_concurrently(spark, {"own": write_scratch_file})["own"]
    assert files.exists(spark, external_path) and not files.exists(spark, scoped_path)


def test_cluster_requires_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(session)
