import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgersift.operators.frames import literal_frame
from ledgersift.sources import files, scratch
from ledgersift.sources.tables import DELETED_COLUMN, Table
from tests.bank import at, frame
from tests.support import tuples


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), ["key"], max_change_sets=2)


def rows(spark, *records):
    return literal_frame(
        spark, records, f"key int, value string, {DELETED_COLUMN} boolean"
    )


def test_replace_overwrites_schema_and_keeps_old_versions_readable(spark, table):
    assert not table.exists()
    table.replace(spark.sql("SELECT 1 AS key"), "first")
    table.replace(spark.sql("SELECT 'x' AS other"), "second")
    assert (table.label(), table.read().columns) == ("second", ["other"])
    assert tuples(table.read("first")) == [(1,)]
    with pytest.raises(FileNotFoundError):
        table.read("third")


def test_uncommitted_write_is_ignored(spark, table):
    table.replace(rows(spark, (1, "kept", None)))
    uncommitted_dir = Path(table.next_path("full", "crashed"))
    uncommitted_dir.mkdir()
    # Dummy bytes simulate a Parquet file truncated by a crash.
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert tuples(table.read()) == [(1, "kept")]
    table.merge(rows(spark, (2, "next", None)))
    assert tuples(table.read()) == [(1, "kept"), (2, "next")]


def test_merges_apply_in_order_and_are_preserved_by_compaction(spark, table):
    table.merge(rows(spark, (1, "a", None), (2, "a", None), (3, "a", None)))
    table.merge(rows(spark, (1, "b", None), (2, None, True)))
    table.merge(rows(spark, (1, None, False), (4, "c", None)))
    assert tuples(table.read()) == [(1, None), (3, "a"), (4, "c")]
    assert table.superseded() == []
    table.merge(rows(spark, (3, None, True)))
    assert tuples(table.read()) == [(1, None), (4, "c")]
    assert table.read_unmerged().count() == 4
    assert len(table.superseded()) == 3


def test_small_change_sets_are_compacted_without_rewriting_base_table(spark, table):
    table.replace(
        spark.range(20_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    for key in range(5):
        table.merge(rows(spark, (key, "new", key == 1)))
    table.mark("checked")
    assert tuples(table.read().filter("key < 4")) == [
        (0, "new"),
        (2, "new"),
        (3, "new"),
    ]
    assert (table.label(), table.superseded()) == ("checked", [])
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_merge_on_read_does_not_shuffle_bucketed_table(
    spark, tmp_path, without_broadcast, capsys
):
    table = Table(spark, str(tmp_path / "table"), ["key"], buckets=8)
    table.replace(spark.range(1000).selectExpr("int(id) AS key", "'old' AS value"))
    table.merge(rows(spark, (1, "new", None), (2, None, True)))
    reopened = Table(spark, table.path, ["key"])
    reopened.read().explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert tuples(reopened.read().filter("key < 4")) == [
        (0, "old"),
        (1, "new"),
        (3, "old"),
    ]
    assert tuples(
        reopened.read(only=lambda df: df.filter("key < 4 AND value = 'old'"))
    ) == [(0, "old"), (3, "old")]
    with pytest.raises(ValueError, match="keys"):
        Table(spark, table.path).read()


def test_empty_partitioned_table_keeps_its_schema(spark, table):
    table.replace(rows(spark), partition_by="value")
    assert (table.read().columns, table.read().count()) == (["key", "value"], 0)


def test_label_with_path_traversal_is_rejected(spark, table):
    with pytest.raises(ValueError):
        table.replace(rows(spark), "../elsewhere")


def test_materialized_data_is_written_to_checkpoint_dir(spark):
    materialized_df, count = scratch.materialize_counted(spark.range(5))
    assert count == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_random_hex_ids_compress_below_65_percent_of_raw_size(spark, table):
    table.replace(
        spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS key")
    )
    assert files.size(spark, table.path) < 0.65 * 20_000 * 32
