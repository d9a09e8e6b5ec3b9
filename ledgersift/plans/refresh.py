"""Incrementally propagate customer and transaction changes through all layers, so every query sees them.

Each batch is a `Revision`. It commits the tables one at a time under a new label and computes changes
against their previous versions, so an interrupted batch can be completed by rerunning it.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ledgersift.graph import model
from ledgersift.layers import gold, silver
from ledgersift.layers.bronze import add_lineage, drop_lineage
from ledgersift.operators.cleaning import top_n_per_key
from ledgersift.operators.frames import literal_frame, union_by_name, union_with_source
from ledgersift.operators.ids import with_packed_ids
from ledgersift.operators.joins import semi_join
from ledgersift.operators.merges import differences, get_newer_records
from ledgersift.operators.parallel import run_in_parallel
from ledgersift.operators.sieves import sieved
from ledgersift.plans.incremental import batch_labels
from ledgersift.sources.schemas import CUSTOMER, TRANSACTION
from ledgersift.sources.scratch import Workspace
from ledgersift.sources.tables import DELETED_COLUMN
from ledgersift.sources.warehouse import (
    KEYS,
    LAYERS,
    IncompleteLayer,
    Warehouse,
    features_label,
    parse_label_timestamp,
)

JOURNAL_TABLE = "daily_refreshes"
FEATURE_TIME = time(12, tzinfo=UTC)

_DIMENSIONS = ("silver_customer", "silver_account", "silver_merchant")
_CHANGE_TYPES = ("inserted", "updated", "deleted")
_REPORT_SCHEMA = "extract_date date, table_name string, row_count long, " + ", ".join(
    f"{kind}_rows long" for kind in _CHANGE_TYPES
)
# The transaction columns that each gold table is grouped by.
_GOLD_GROUPING_KEYS = {
    "gold_customer_features": ("from_customer_id",),
    "gold_account_features": ("from_account_id",),
    "gold_transaction_pairs": gold.PAIR_KEY,
    "gold_merchant_risk": ("merchant_id",),
}


def daily_refresh(
    warehouse: Warehouse, customer_updates: DataFrame, txn_updates: DataFrame
) -> DataFrame:
    """Apply unprocessed daily batches to `warehouse`, oldest first, with features as of noon UTC each day.

    Returns the journal of all applied days: each table's total, inserted, updated and deleted row counts.
    """
    journal = warehouse.table(JOURNAL_TABLE, ["extract_date", "table_name"])
    base_batch_id = _get_base_batch_id(warehouse)
    applied_labels = journal.labels()
    batches = batch_labels(
        union_by_name(
            df.select("extract_date", "change_id")
            for df in (customer_updates, txn_updates)
        )
    )
    for day, name in batches.items():
        if f"{base_batch_id}_{name}" not in applied_labels:
            with Workspace(warehouse.spark, drop_shuffles=False) as workspace:
                revision = Revision(
                    warehouse, name, datetime.combine(day, FEATURE_TIME), workspace
                )
                daily_updates = (
                    df.filter(col("extract_date") == day)
                    for df in (customer_updates, txn_updates)
                )
                revision.apply(*_ingest_updates(revision, *daily_updates))
                revision.rebuild_graph()
                journal.merge(revision.report(day), revision.label)
    return (
        journal.read()
        if journal.exists()
        else literal_frame(warehouse.spark, [], _REPORT_SCHEMA)
    )


def apply_messages(
    warehouse: Warehouse, name: str, messages: DataFrame, as_of: datetime | None = None
) -> None:
    """Merge conformed feed `messages` into bronze, silver and gold as the revision `name`.

    Messages are deduplicated by transaction, keeping the lowest message id regardless of arrival order. Transactions
    loaded from an extract are never overwritten. The graph is not updated: derive it from gold or export it again.
    """
    with Workspace(warehouse.spark, drop_shuffles=False) as workspace:
        revision = Revision(warehouse, name, as_of, workspace)
        incoming = messages.select(*TRANSACTION, col("message_id").alias("_message_id"))
        incoming = workspace.store(top_n_per_key(incoming, ["txn_id"], ["_message_id"]))
        existing = revision.before(
            "bronze_fact_transaction", _batch_key_filter(incoming, "txn_id")
        )
        existing = _ensure_version_column(existing, "_message_id").selectExpr(
            "txn_id AS held_id", "_message_id AS held_from"
        )
        is_duplicate = expr(
            "txn_id = held_id AND (held_from IS NULL OR held_from <= _message_id)"
        )
        revision.apply(
            None,
            revision.stamped(
                incoming.join(existing, is_duplicate, "left_anti"), "txn_feed"
            ),
        )


class Revision:
    """One incremental update to a warehouse whose bronze, silver and gold layers are in sync."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        as_of: datetime | None,
        workspace: Workspace,
    ):
        self.warehouse = warehouse
        self.label = f"{_get_base_batch_id(warehouse)}_{name}"
        self._work = workspace
        self._tables = {table: warehouse.table(table) for table in KEYS}
        self._before = {
            table: next(
                (
                    label
                    for label in target.labels()
                    if label.partition(".")[0] != self.label
                ),
                None,
            )
            for table, target in self._tables.items()
        }
        gold_label = self._before["gold_account_features"] or ""
        expected_labels = dict.fromkeys(
            LAYERS["bronze"] + LAYERS["silver"], gold_label.partition(".")[0]
        )
        if (
            not (expected_labels | dict.fromkeys(LAYERS["gold"], gold_label)).items()
            <= self._before.items()
        ):
            raise IncompleteLayer(
                f"The layers under {warehouse.root} don't follow from each other; resume the run"
            )
        self._as_of = max(
            as_of or parse_label_timestamp(gold_label),
            parse_label_timestamp(gold_label),
        )
        self._time_moves = self._as_of != parse_label_timestamp(gold_label)
        self._changes: dict[str, DataFrame] = {}

    def before(
        self, table: str, row_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the version of `table` that precedes this revision."""
        return self._tables[table].read(self._before[table], row_filter)

    def stamped(self, df: DataFrame, source_table: str) -> DataFrame:
        """Add this revision's lineage columns to `df` and materialize the result."""
        return self._work.store(
            add_lineage(df, source_table, self.label, datetime.now(UTC))
        )

    def apply(self, customers: DataFrame | None, txns: DataFrame) -> None:
        """Upsert the raw rows into bronze, and propagate the changes to silver and gold."""
        bronze_updates = {
            "bronze_dim_customer": customers,
            "bronze_fact_transaction": txns,
        }
        for table in (*LAYERS["bronze"], "silver_merchant"):
            self._merge(table, bronze_updates.get(table))
        affected_txns = drop_lineage(txns)
        if customers is None:
            self._merge("silver_customer", None)
            self._merge("silver_account", None)
        else:
            self._become(
                "silver_customer",
                silver.silver_customer(self._now("bronze_dim_customer")),
            )
            accounts = silver.silver_account(
                self._now("bronze_dim_account"), self._now("silver_customer")
            )
            changed_ids = self._become("silver_account", accounts).select("account_id")
            account_txns = (
                self._transactions_of("bronze_fact_transaction", changed_ids.toDF(key))
                for key in gold.PAIR_KEY
            )
            affected_txns = self._work.store(
                drop_lineage(union_by_name([txns, *account_txns]))
            )
        old_df = self._work.store(
            self.before(
                "silver_transaction", _batch_key_filter(affected_txns, "txn_id")
            )
        )
        new_df = silver.silver_transaction(
            affected_txns, self._now("silver_account"), self._now("silver_merchant")
        )
        changed_txns = union_by_name(
            [old_df, self._become("silver_transaction", new_df, old_df)]
        )
        run_in_parallel(
            self.warehouse.spark,
            lambda table: self._refresh_gold(table, changed_txns),
            LAYERS["gold"],
        )

    def rebuild_graph(self) -> None:
        """Rebuild the graph from the updated gold tables, dropping nodes and edges that no longer exist."""
        customers, accounts, pairs, merchants = map(self._now, LAYERS["gold"])
        edges = model.graph_transfer_edges(pairs)
        account_ids = accounts.select("account_id")
        graph = {
            "graph_customer_nodes": model.graph_customer_nodes(customers),
            "graph_account_nodes": model.graph_account_nodes(accounts),
            "graph_merchant_nodes": model.graph_merchant_nodes(merchants),
            "graph_owns_edges": model.graph_owns_edges(accounts),
            "graph_transfer_edges": with_packed_ids(
                model.with_both_ends, edges, account_ids, account_ids
            ),
        }
        run_in_parallel(
            self.warehouse.spark,
            lambda table: self._replace(table, graph[table]),
            graph,
        )

    def report(self, day: date) -> DataFrame:
        """Return the total, inserted, updated and deleted row counts of each silver, gold and graph table."""
        statuses = {}
        for table in LAYERS["silver"] + LAYERS["gold"] + LAYERS["graph"]:
            changes = (
                [self._changes[table].select("_change")]
                if table in self._changes
                else []
            )
            statuses[table] = union_by_name(
                [self._now(table).selectExpr("'stored' AS _change"), *changes]
            )
        count_rows = (
            union_with_source(statuses, "table")
            .groupBy("table", "_change")
            .count()
            .collect()
        )
        counts = {(table, kind): count for table, kind, count in count_rows}
        rows = [
            (
                day,
                table,
                *(counts.get((table, kind), 0) for kind in ("stored", *_CHANGE_TYPES)),
            )
            for table in statuses
        ]
        return literal_frame(self.warehouse.spark, rows, _REPORT_SCHEMA).coalesce(1)

    def _refresh_gold(self, table: str, changed_txns: DataFrame) -> None:
        """Re-aggregate the old and new keys in `changed_txns`, or rebuild a time-dependent table if `as_of` advanced."""
        dimensions = [self._now(name) for name in _DIMENSIONS]
        if self._time_moves and table in (
            "gold_customer_features",
            "gold_account_features",
        ):
            new_df = gold.build_gold_table(
                table, self._now("silver_transaction"), *dimensions, self._as_of
            )
            return self._replace(table, new_df)
        keys = self._work.store(
            changed_txns.select(*_GOLD_GROUPING_KEYS[table]).dropna().distinct()
        )
        # False positives pass the key filter on every input, so the diff finds them unchanged.
        key_filter = partial(sieved, keys=keys, columns=KEYS[table])
        dimensions = [
            key_filter(df) if KEYS[name] == KEYS[table] else df
            for name, df in zip(_DIMENSIONS, dimensions)
        ]
        new_df = gold.build_gold_table(
            table,
            self._transactions_of("silver_transaction", keys),
            *dimensions,
            self._as_of,
        )
        self._become(table, new_df, self.before(table, key_filter))

    def _transactions_of(self, table: str, keys: DataFrame) -> DataFrame:
        """Read all transactions matching `keys`. The result may include false positives."""
        return self._tables[table].read(only=partial(sieved, keys=keys))

    def _now(self, table: str) -> DataFrame:
        return self._tables[table].read()

    def _become(
        self, table: str, new_df: DataFrame, old_df: DataFrame | None = None
    ) -> DataFrame:
        """Diff `new_df` against `old_df` (default: the whole previous table), then merge and return the changes."""
        changes = self._changes[table] = self._work.store(
            self._differences(table, new_df, old_df)
        )
        self._merge(
            table,
            changes.withColumn(DELETED_COLUMN, col("_change") == "deleted").drop(
                "_change"
            ),
        )
        return changes

    def _replace(self, table: str, new_df: DataFrame) -> None:
        """Overwrite the whole table. When most rows change, this is cheaper to write and read than a diff."""
        target = self._tables[table]
        label = self._label_of(table)
        if target.label() != label:
            target.replace(new_df, label)
        self._changes[table] = self._differences(table, target.read())

    def _differences(
        self, table: str, new_df: DataFrame, old_df: DataFrame | None = None
    ) -> DataFrame:
        if old_df is None:
            old_df = (
                new_df.limit(0) if self._before[table] is None else self.before(table)
            )
        # A standard deviation can round differently depending on summation order.
        inexact_cols = [name for name in new_df.columns if name.startswith("stddev")]
        return with_packed_ids(
            partial(differences, keys=KEYS[table], inexact=inexact_cols), old_df, new_df
        )

    def _label_of(self, table: str) -> str:
        return (
            features_label(self.label, self._as_of)
            if table in LAYERS["gold"] + LAYERS["graph"]
            else self.label
        )

    def _merge(self, table: str, changes: DataFrame | None) -> None:
        target = self._tables[table]
        label = self._label_of(table)
        if target.label() == label:
            return
        if changes is None:
            target.mark(label)
        else:
            target.merge(changes, label)


def _ingest_updates(
    revision: Revision, customers: DataFrame, txns: DataFrame
) -> list[DataFrame]:
    """Write a day's raw changes to bronze, and return those that are newer than the existing records."""

    def ingest(
        source: str,
        df: DataFrame,
        table: str,
        columns: Sequence[str],
        version_cols: Sequence[str],
    ) -> DataFrame:
        batch = revision.stamped(df.dropDuplicates(["change_id"]), source)
        revision.warehouse.table(f"bronze_{source}", ["change_id"]).merge(
            batch, revision.label
        )
        existing = _ensure_version_column(
            revision.before(table, _batch_key_filter(batch, *KEYS[table])), "_change_id"
        )
        incoming = batch.select(*columns, col("change_id").alias("_change_id"))
        return revision.stamped(
            get_newer_records(existing, incoming, KEYS[table], version_cols), source
        )

    jobs = [
        (
            "customer_updates",
            customers,
            "bronze_dim_customer",
            CUSTOMER,
            ["updated_at", "_change_id"],
        ),
        ("txn_updates", txns, "bronze_fact_transaction", TRANSACTION, ["_change_id"]),
    ]
    return run_in_parallel(txns.sparkSession, lambda job: ingest(*job), jobs)


def _get_base_batch_id(warehouse: Warehouse) -> str:
    """Return the batch id of the full load that the stored revisions are based on."""
    return (warehouse.table("bronze_fact_transaction").label() or "").partition("_")[0]


def _batch_key_filter(batch: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: semi_join(sieved(df, batch.select(key)), key, batch.select(key))


def _ensure_version_column(df: DataFrame, version_col: str) -> DataFrame:
    """Add a null `version_col` if it is missing, as it is for rows that have never been updated."""
    return (
        df
        if version_col in df.columns
        else df.withColumn(version_col, lit(None).cast("long"))
    )
