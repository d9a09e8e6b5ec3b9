import shutil
import uuid

import pytest
from pyspark.sql.functions import raise_error

from ledgersift import cli, statements
from ledgersift.catalog import discover_queries
from ledgersift.layers import silver
from ledgersift.ledger import DEFAULT_AS_OF, Ledger
from ledgersift.plans import graph_store, medallion, queries
from ledgersift.sources.schemas import COLUMNS
from ledgersift.sources.warehouse import LAYERS, IncompleteLayer, Warehouse
from tests.bank import at, make_ledger, txn
from tests.support import assert_matches_sql, duck, measure_shuffle, tuples, values


@pytest.fixture(scope="module")
def built(spark, tiny, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    cli.main(["run", tiny, root, "--as-of", "2024-03-31T12:00", "--by-date"])
    return Warehouse(spark, root)


@pytest.mark.parametrize("name", [*LAYERS["silver"], *LAYERS["gold"], *LAYERS["graph"]])
def test_stored_table_matches_reference_sql(built, tiny, name):
    sql = statements.statement(name)
    stored_df = built.read(name)
    columns = duck(tiny).sql(sql).columns
    assert sorted(stored_df.columns) == sorted(columns)
    assert_matches_sql(stored_df.select(columns), sql, tiny)


@pytest.mark.parametrize(
    "name", ["source_summary", "structuring", "graph_pattern_report"]
)
def test_warehouse_queries_match_reference_sql(spark, built, tiny, name):
    assert_matches_sql(
        discover_queries()[name](spark, built.root), statements.statement(name), tiny
    )


def test_stored_features_are_reused_only_when_as_of_matches(spark, built):
    stored, later = (
        Ledger.open(spark, built.root, as_of) for as_of in (DEFAULT_AS_OF, at("04-10"))
    )
    assert stored.has_stored("gold_account_features") and later.has_stored(
        "silver_transaction"
    )
    dormancy = [
        values(ledger.gold_account_features, "dormancy_days")
        for ledger in (stored, later)
    ]
    assert [days + 10 for days in dormancy[0]] == dormancy[1]


def test_resuming_completed_run_is_noop_and_graph_export_is_idempotent(built):
    assert medallion.resume(built, DEFAULT_AS_OF) == []
    before = [tuples(df) for df in built.read_layer("graph").values()]
    assert [
        tuples(df) for df in medallion.graph_export(built).tables.values()
    ] == before


def test_cli_saves_query_result_and_rejects_ddl(spark, built, tmp_path):
    cli.main(
        [
            "query",
            "layer_row_counts",
            built.root,
            "--set",
            "layer=gold",
            "--save",
            str(tmp_path / "counts"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "counts")), "table_name") == sorted(
        [*LAYERS["gold"], "total"]
    )
    with pytest.raises(SystemExit):
        cli.main(["sql", built.root, "DROP VIEW gold_merchant_risk"])


def test_cli_parses_timestamps_and_exposes_graph_tables_to_sql(spark, built, tmp_path):
    cli.main(
        [
            "query",
            "gold_account_features",
            built.root,
            "--set",
            "as_of=2040-01-01",
            "--save",
            str(tmp_path / "a"),
        ]
    )
    assert min(values(spark.read.parquet(str(tmp_path / "a")), "dormancy_days")) > 365
    cli.main(
        [
            "sql",
            built.root,
            "SELECT dst FROM graph_owns_edges",
            "--save",
            str(tmp_path / "b"),
        ]
    )
    assert tuples(spark.read.parquet(str(tmp_path / "b"))) == tuples(
        built.read("graph_account_nodes"), "account_id"
    )


def test_cli_parses_numeric_and_boolean_options(spark, built, tmp_path):
    options = [
        "--set",
        "limit=3",
        "--set",
        "flagged_only=true",
        "--save",
        str(tmp_path / "top"),
    ]
    cli.main(["query", "top_risk_customers", built.root, *options])
    assert (
        spark.read.parquet(str(tmp_path / "top")).filter("flagged_count > 0").count()
        == 3
    )
    with pytest.raises(SystemExit):
        cli.main(["query", "top_risk_customers", built.root, "--set", "limit=many"])


def test_stale_layers_are_never_combined_with_newer_bronze(spark, built, tmp_path):
    root = str(shutil.copytree(built.root, tmp_path / "copy"))
    medallion.bronze_ingest(
        make_ledger(spark, [txn("a")]).sources(), Warehouse(spark, root)
    )
    ledger = Ledger.open(spark, root)
    assert not any(
        map(ledger.has_stored, LAYERS["silver"] + LAYERS["gold"] + LAYERS["graph"])
    )
    assert values(ledger.graph_account_nodes, "account_id") == ["a"]
    Warehouse(spark, root).table("bronze_dim_customer").mark("cut-off-ingest")
    with pytest.raises(IncompleteLayer):
        Ledger.open(spark, root).sources()


def test_reingest_overwrites_bronze_with_new_lineage(spark, tiny, tmp_path):
    first, second = (
        queries.bronze_ingest(spark, tiny, str(tmp_path)) for _ in range(2)
    )
    (batch_id,) = set(values(second, "batch_id"))
    assert uuid.UUID(batch_id) and batch_id not in values(first, "batch_id")
    for name, source, row_count, column_count, _, ingested_at in tuples(second):
        assert [(row_count,)] == duck(tiny).sql(
            f"SELECT count(*) FROM {source}"
        ).fetchall()
        assert column_count == len(COLUMNS[source]) + 3
        lineage = (
            Warehouse(spark, str(tmp_path))
            .read(name)
            .groupBy("_source_table", "_batch_id", "_ingested_at")
        )
        assert tuples(lineage.count()) == [(source, batch_id, ingested_at, row_count)]


def test_failed_run_stops_and_resumes_from_bronze(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(
            silver,
            "silver_transaction",
            lambda df, *_: df.filter(raise_error("disk full").isNull()),
        )
        medallion.run_layers(
            make_ledger(spark, [txn("a"), txn("a", 0)]).sources(),
            warehouse,
            DEFAULT_AS_OF,
        )
    batch_id = warehouse.label("bronze")
    with pytest.raises(IncompleteLayer):
        medallion.gold_build(warehouse, DEFAULT_AS_OF)

    assert [
        report.layer for report in medallion.resume(warehouse, DEFAULT_AS_OF, "gold")
    ] == ["silver", "gold"]
    assert values(warehouse.read("gold_account_features"), "total_txn_count") == [1]
    assert (
        values(warehouse.read("bronze_fact_transaction"), "_batch_id") == [batch_id] * 2
    )
    assert [
        report.layer for report in medallion.resume(warehouse, at("04-30"), "gold")
    ] == ["gold"]


def test_empty_source_produces_empty_tables(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "main"), {"bronze": str(tmp_path / "raw")}
    )
    reports = medallion.run_layers(
        make_ledger(spark).sources(), warehouse, DEFAULT_AS_OF
    )
    assert values(medallion.describe_run(warehouse, reports), "row_count") == [0] * 17
    assert values(medallion.describe_gold(reports[2]), "txn_count") == [0] * 4
    assert (tmp_path / "raw" / "bronze_dim_customer").is_dir()


def test_edges_are_validated_and_deduplicated_in_two_shuffles(
    spark, tmp_path, monkeypatch, without_broadcast
):
    nodes, edges = map(
        Warehouse(spark, str(tmp_path)).table,
        ["graph_account_nodes", "graph_transfer_edges"],
    )
    nodes.replace(spark.range(110).selectExpr("string(id % 100) AS account_id"))
    incoming_df = spark.range(10_200).selectExpr(
        "string(id % 100) AS src", "string(id % 101) AS dst"
    )
    merged = []
    monkeypatch.setattr(edges, "merge", lambda df, label: merged.append(df))
    graph_store.upsert_edges(edges, incoming_df, nodes, nodes)
    assert measure_shuffle(merged[0]).rows < 25_000
    assert tuples(merged[0]) == tuples(incoming_df.filter("dst != '100'").distinct())
