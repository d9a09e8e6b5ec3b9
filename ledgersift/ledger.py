"""One handle on every layer of a bank's data, from the source tables to the graph."""

from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from functools import cached_property, wraps
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgersift.graph import model
from ledgersift.graph.network import Network
from ledgersift.layers import gold, silver
from ledgersift.layers.bronze import drop_lineage
from ledgersift.operators.cleaning import filter_positive_amount
from ledgersift.operators.frames import literal_frame
from ledgersift.operators.joins import semi_join, is_small, lookup
from ledgersift.sources.extracts import read_extract
from ledgersift.sources.schemas import COLUMNS, CORE_TABLES, to_ddl
from ledgersift.sources.scratch import materialize
from ledgersift.sources.warehouse import (
    LAYERS,
    Warehouse,
    features_label,
    parse_label_timestamp,
)

# The instant that features refer to unless the caller names another.
DEFAULT_AS_OF = datetime(2024, 3, 31, 12, tzinfo=UTC)

_ACCOUNT_IDENTITY_COLUMNS = ("account_id", "customer_id", "account_type", "status")


def _table(build: Callable[["Ledger"], DataFrame]) -> cached_property:
    """Make `build` a cached property that yields to a stored table of the same name."""

    @wraps(build)
    def stored_or_built(ledger: "Ledger") -> DataFrame:
        stored = ledger.stored(build.__name__)
        return build(ledger) if stored is None else stored

    return cached_property(stored_or_built)


class Ledger:
    """The silver, gold and graph tables as lazy DataFrames.

    A table that the warehouse holds is read from there. Any other is derived from the layer before
    it within the same Spark plan, so a query runs on raw extracts and on a built warehouse alike.
    Stored tables that derive from an earlier bronze batch are passed over, and so are features that refer
    to another instant than `as_of`, which by default is that of the stored gold tables.
    """

    def __init__(
        self,
        read_source: Callable[[str], DataFrame],
        as_of: datetime | None = None,
        warehouse: Warehouse | None = None,
    ):
        self._read_source = read_source
        self._warehouse = warehouse
        self._wanted_instant = as_of

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, as_of: datetime | None = None
    ) -> Self:
        """The ledger of a folder of source extracts, or of a warehouse's root."""
        return cls(
            lambda table: read_extract(spark, folder, table),
            as_of,
            Warehouse(spark, folder),
        )

    @classmethod
    def blank(cls, spark: SparkSession) -> Self:
        """A ledger whose tables have their columns but no rows."""
        return cls(lambda table: literal_frame(spark, [], to_ddl(COLUMNS[table])))

    @cached_property
    def as_of(self) -> datetime:
        """The instant that the features refer to."""
        stored = (
            self._warehouse and self._warehouse.table("gold_account_features").label()
        )
        is_current = stored and stored.startswith(f"{self._batch}.")
        return self._wanted_instant or (
            parse_label_timestamp(stored) if is_current else DEFAULT_AS_OF
        )

    def has_stored(self, *names: str) -> bool:
        """Whether the warehouse holds all these tables, for the wanted instant."""
        return self._warehouse is not None and all(map(self._is_usable, names))

    def stored(self, name: str) -> DataFrame | None:
        """The warehouse's table `name`, if it has one."""
        return self._warehouse.read(name) if self.has_stored(name) else None

    def source(self, table: str) -> DataFrame:
        """One raw source table."""
        bronze = self.stored(f"bronze_{table}") if table in CORE_TABLES else None
        return self._read_source(table) if bronze is None else drop_lineage(bronze)

    def sources(self) -> dict[str, DataFrame]:
        """The four core source tables, by name."""
        return {table: self.source(table) for table in CORE_TABLES}

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Several silver, gold or graph tables, by name."""
        return {name: getattr(self, name) for name in names}

    @_table
    def silver_customer(self) -> DataFrame:
        """Clean customers."""
        return silver.silver_customer(self.source("dim_customer"))

    @_table
    def silver_merchant(self) -> DataFrame:
        """Clean merchants."""
        return silver.silver_merchant(self.source("dim_merchant"))

    @_table
    def silver_account(self) -> DataFrame:
        """Clean accounts."""
        return silver.silver_account(self.source("dim_account"), self.silver_customer)

    @cached_property
    def silver_transaction(self) -> DataFrame:
        """Clean, enriched transactions."""
        return self.transactions()

    def transactions(self, where: Column | None = None) -> DataFrame:
        """Silver transactions with all their columns.

        `where` is a condition on source columns. Copies of a transaction are identical, so it is
        applied at the scan, before the shuffle that removes them.
        """
        return self._transactions(
            where,
            lambda raw: silver.silver_transaction(
                raw, self.silver_account, self.silver_merchant
            ),
        )

    def sent(self, where: Column | None = None) -> DataFrame:
        """The rows of `transactions`, sparing the two joins for the recipient's and merchant's columns."""
        return self._transactions(
            where,
            lambda raw: silver.join_sender(_posted(raw), self.silver_account, raw),
        )

    def posted(self, where: Column | None = None) -> DataFrame:
        """Valid transactions without their payees, joined to nothing, so unknown senders may remain.

        For work per sending account: it is cheaper to pass the result through `of_known_accounts`.
        """
        return self._transactions(
            where, lambda raw: _posted(raw.drop(*silver.PAYEE_IDS))
        )

    def transfers(self, where: Column | None = None) -> DataFrame:
        """Like `posted`, for the transactions that name a recipient, and with it."""
        return self._transactions(where, _posted).filter(gold.has_recipient())

    def unchecked(self, where: Column | None = None) -> DataFrame:
        """The cheapest frame that holds every silver transaction, perhaps among copies and invalid rows."""
        return self._transactions(where, lambda raw: raw)

    def reusable_transactions(
        self, *columns: str, where: Column | None = None
    ) -> DataFrame:
        """Some columns of `transactions` for a job that reads them repeatedly: derived once, unless stored."""
        txns = self.transactions(where).select(*columns)
        return txns if self.has_stored("silver_transaction") else materialize(txns)

    def reusable_gold(self) -> dict[str, DataFrame]:
        """The four gold tables for a job that reads them repeatedly: derived once, unless stored."""
        if self.has_stored(*LAYERS["gold"]):
            return self._warehouse.read_layer("gold")
        txns = self.reusable_transactions(*gold.INPUT_COLUMNS)
        tables = gold.build_gold_tables(
            txns,
            self.silver_customer,
            self.silver_account,
            self.silver_merchant,
            self.as_of,
        )
        return Warehouse.at(txns.sparkSession, None).store_all(tables)

    def reusable_edges(self, *properties: str) -> DataFrame:
        """The transfer edges with some or all properties, for a job that reads them repeatedly."""
        edges = self.graph_transfer_edges.select(
            ["src", "dst", *properties] if properties else "*"
        )
        return edges if self.has_stored("graph_transfer_edges") else materialize(edges)

    def accounts_that_sent(self, where: Column | None = None) -> DataFrame:
        """The id, owner, type and status of each account with a silver transaction."""
        senders = (
            filter_positive_amount(self.unchecked(where))
            .select("from_account_id")
            .distinct()
        )
        return semi_join(
            self.silver_account.select(*_ACCOUNT_IDENTITY_COLUMNS),
            "account_id",
            senders,
        )

    def of_known_accounts(self, df: DataFrame) -> DataFrame:
        """The rows of `df` whose `account_id` is that of a silver account."""
        return semi_join(df, "account_id", self.silver_account.select("account_id"))

    @_table
    def gold_customer_features(self) -> DataFrame:
        """Spending behaviour per customer."""
        return gold.gold_customer_features(
            self.transactions(), self.silver_customer, self.as_of
        )

    @_table
    def gold_account_features(self) -> DataFrame:
        """Activity per sending account."""
        return gold.gold_account_features(
            self.posted(), self.silver_account, self.as_of
        )

    @_table
    def gold_transaction_pairs(self) -> DataFrame:
        """Money moved per ordered pair of accounts."""
        pairs = gold.gold_transaction_pairs(self.transfers())
        senders = self.silver_account.select("account_id")
        sender, recipient = gold.PAIR_KEY
        profile = self.unchecked(gold.has_recipient())
        return lookup(
            pairs,
            senders.toDF(sender),
            sender,
            "left_semi",
            spread_by=recipient,
            profile=profile,
        )

    @_table
    def gold_merchant_risk(self) -> DataFrame:
        """Risk figures per merchant."""
        return gold.gold_merchant_risk(
            self.sent(gold.has_merchant()), self.silver_merchant
        )

    @_table
    def graph_customer_nodes(self) -> DataFrame:
        """Customer nodes."""
        return model.graph_customer_nodes(self.gold_customer_features)

    @_table
    def graph_account_nodes(self) -> DataFrame:
        """Account nodes."""
        return model.graph_account_nodes(self.gold_account_features)

    @_table
    def graph_merchant_nodes(self) -> DataFrame:
        """Merchant nodes."""
        return model.graph_merchant_nodes(self.gold_merchant_risk)

    @_table
    def graph_owns_edges(self) -> DataFrame:
        """Edges from each customer to their account nodes."""
        return model.graph_owns_edges(self.sending_accounts)

    @_table
    def graph_transfer_edges(self) -> DataFrame:
        """One summed edge per ordered pair of account nodes."""
        edges, profile = self._offered_edges()
        nodes = self.sending_accounts.select("account_id")
        return model.with_both_ends(edges, nodes, nodes, profile)

    @cached_property
    def sending_accounts(self) -> DataFrame:
        """The accounts that are graph nodes, with owner, type and status but without their features."""
        if self.has_stored("graph_account_nodes"):
            return self.graph_account_nodes.select(*_ACCOUNT_IDENTITY_COLUMNS)
        accounts = self.accounts_that_sent()
        return accounts if is_small(accounts) else materialize(accounts)

    @cached_property
    def account_owners(self) -> DataFrame:
        """The name, country and risk score of each account's owner."""
        return model.account_owners(self.silver_account, self.silver_customer)

    def network(self, *properties: str) -> Network:
        """The transfer graph with numbered accounts and the given edge properties, ready for iteration."""
        edges, profile = self._offered_edges()
        return Network.of(
            self.sending_accounts, edges.select("src", "dst", *properties), profile
        )

    def _offered_edges(self) -> tuple[DataFrame, DataFrame]:
        """The transfer edges, perhaps with some whose ends are no nodes, and a cheap frame that shows their hubs."""
        if (stored := self.stored("graph_transfer_edges")) is not None:
            return stored, stored
        edges = model.graph_transfer_edges(
            gold.gold_transaction_pairs(self.transfers())
        )
        return edges, model.as_edges(self.unchecked(gold.has_recipient()))

    @cached_property
    def _batch(self) -> str | None:
        """The label of the stored bronze layer or, in a warehouse without one, of the stored silver accounts."""
        warehouse = self._warehouse
        return (
            warehouse.label("bronze")
            if warehouse.has_bronze()
            else warehouse.table("silver_account").label()
        )

    def _is_usable(self, name: str) -> bool:
        if self._batch is None:
            return False
        refers_to_an_instant = name in LAYERS["gold"] + LAYERS["graph"]
        expected = (
            features_label(self._batch, self.as_of)
            if refers_to_an_instant
            else self._batch
        )
        return self._warehouse.table(name).label() == expected

    def _transactions(
        self, where: Column | None, derive: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        wanted = lit(True) if where is None else where
        stored = self.stored("silver_transaction")
        return (
            derive(self.source("fact_transaction").filter(wanted))
            if stored is None
            else stored.filter(wanted)
        )


def _posted(raw: DataFrame) -> DataFrame:
    return silver.derive_time_parts(silver.get_valid_transactions(raw))
