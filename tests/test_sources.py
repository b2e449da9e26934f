"""Tests for CSV tables, input directories and the shared workspace. Edge-case text is synthetic."""

from types import SimpleNamespace

import pytest

from shelfcast.sources.csv_tables import save_csv
from shelfcast.sources.extracts import read_table
from shelfcast.sources.files import Location
from shelfcast.sources.schemas import GOODS, RELATION, TRAFFIC, MissingColumnsError
from shelfcast.sources.workspace import materialize, shared_folder, write_once
from tests import shops


def test_large_fact_file_is_split_into_multiple_partitions(spark, tmp_path, configure):
    lines = [",".join(TRAFFIC.columns), *(f"20180101,G{n},1,1,1,1" for n in range(500))]
    (tmp_path / "goodsdaily.csv").write_text("\n".join(lines))
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    traffic_df = read_table(spark, str(tmp_path), TRAFFIC)
    assert traffic_df.rdd.getNumPartitions() > 5
    assert traffic_df.distinct().count() == 500


def test_error_messages_name_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="goods_sku_relation.csv"):
        read_table(spark, str(tmp_path), RELATION)
    (tmp_path / "goods_sku_relation.csv").write_text("sku_id,product\nK1,G1\n")
    with pytest.raises(MissingColumnsError, match="goods_id"):
        read_table(spark, str(tmp_path), RELATION)


@pytest.mark.parametrize("path", ["sales.csv", "sales.csv/notes.txt"])
def test_save_csv_does_not_overwrite_non_output_files(spark, tmp_path, path):
    shops.write_files(tmp_path, {path: ["kept"]})
    with pytest.raises(FileExistsError):
        save_csv(spark.range(1), Location(spark, tmp_path / "sales.csv"))
    assert (tmp_path / path).read_text() == "kept\n"


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(shared_folder(spark).holds(Location(spark, file)) for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_write_once_is_atomic_and_idempotent(spark, tmp_path):
    target = Location(spark, tmp_path / "stage")

    def fail_mid_write(output_dir):
        (output_dir / "part").write_bytes(b"half")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        write_once(target, fail_mid_write)
    assert not list(tmp_path.iterdir())

    write_once(target, lambda output_dir: (output_dir / "part").write_bytes(b"whole"))
    write_once(target, fail_mid_write)
    assert (target / "part").read_bytes() == b"whole"
