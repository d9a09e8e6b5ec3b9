"""Test that changes are merged without shuffling the base table and that ID packing is lossless."""

from ledgersift.operators import sieves
from ledgersift.operators.frames import literal_frame
from ledgersift.operators.ids import with_packed_ids
from ledgersift.sources.tables import Table
from tests.bank import deterministic_uuid
from tests.support import measure_shuffle, tuples, values


def test_merge_without_broadcast_does_not_shuffle_base_table(
    spark, tmp_path, without_broadcast
):
    table = Table(spark, str(tmp_path), ["id"])
    table.replace(spark.range(20_000).selectExpr("int(id)", "'old' AS value"))
    table.merge(spark.range(19_900, 20_100).selectExpr("id", "'new' AS value"))
    assert measure_shuffle(table.read()).rows < 2000
    assert tuples(table.read().groupBy("value").count()) == [
        ("new", 200),
        ("old", 19_900),
    ]


def test_saturated_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, without_broadcast
):
    monkeypatch.setattr(sieves, "_WORDS", 4)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS id")
    keys_df = spark.range(100)
    assert set(values(sieves.sieved(df, keys_df), "id")) > set(range(1, 100))
    assert values(sieves.bloom_anti_join(df, keys_df), "id") == [
        None,
        *range(100, 1000),
    ]


def test_id_packing_round_trips_arbitrary_strings_without_collisions(
    spark, without_broadcast
):
    canonical_id = deterministic_uuid("a")
    collision_candidates = [
        "A" * 16,
        "41414141-4141-4141-4141-414141414141",
        "A" * 16 + "\0",
        "A" * 15,
        "é" * 8,
    ]
    ids = [
        canonical_id,
        canonical_id.upper(),
        f"{canonical_id}\n",
        canonical_id.replace("-", ""),
        "",
        None,
        *collision_candidates,
    ]
    ids_df = literal_frame(spark, [(txn_id,) for txn_id in ids], "txn_id string")
    assert tuples(
        with_packed_ids(lambda df: df.distinct(), ids_df.union(ids_df))
    ) == tuples(ids_df)
