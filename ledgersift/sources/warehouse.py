"""Storage layout for all job output: `<root>/<layer>/<table>`."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.times import as_utc
from ledgersift.layers import gold
from ledgersift.operators.parallel import run_in_parallel
from ledgersift.sources import scratch
from ledgersift.sources.schemas import CORE_TABLES, PRIMARY_KEYS
from ledgersift.sources.tables import Table

GRAPH_KEYS = {
    "graph_customer_nodes": ("customer_id",),
    "graph_account_nodes": ("account_id",),
    "graph_merchant_nodes": ("merchant_id",),
    "graph_owns_edges": ("src", "dst"),
    "graph_transfer_edges": ("src", "dst"),
}
LAYERS = {
    "bronze": tuple(f"bronze_{table}" for table in CORE_TABLES),
    "silver": (
        "silver_customer",
        "silver_merchant",
        "silver_account",
        "silver_transaction",
    ),
    "gold": gold.TABLES,
    "graph": tuple(GRAPH_KEYS),
}
KEYS = {
    **{
        name: (key,)
        for layer in ("bronze", "silver")
        for name, key in zip(LAYERS[layer], PRIMARY_KEYS.values())
    },
    **dict(
        zip(
            gold.TABLES,
            [("customer_id",), ("account_id",), gold.PAIR_KEY, ("merchant_id",)],
            strict=True,
        )
    ),
    **GRAPH_KEYS,
}
_LAYER_BY_TABLE = {table: layer for layer, tables in LAYERS.items() for table in tables}
_LAYER_BY_TABLE |= dict.fromkeys(
    ["bronze_customer_updates", "bronze_txn_updates"], "bronze"
)


class IncompleteLayer(RuntimeError):
    """Raised when a layer's tables are missing or were written by different runs."""


def version_label(as_of: datetime) -> str:
    """Format the features' as-of timestamp for use in a table label."""
    return as_utc(as_of).isoformat().removesuffix("+00:00").replace(":", "") + "Z"


def features_label(batch_label: str, as_of: datetime) -> str:
    """Build the label for gold and graph tables from the upstream bronze/silver label and the as-of timestamp."""
    return f"{batch_label}.{version_label(as_of)}"


def parse_label_timestamp(label: str) -> datetime:
    """Parse the as-of timestamp from a `features_label`."""
    return datetime.fromisoformat(label.partition(".")[2])


class Warehouse:
    """Tables stored under one root path. Tables outside any layer, such as alerts, are stored in `outputs`.

    `layer_folders` overrides the location of individual layers, for example to keep raw data in its own bucket.
    `by_date` partitions silver transactions by date. This adds a shuffle on write but enables partition
    pruning for date-range reads. `buckets` sets the bucket count for transaction tables; see `Table`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layer_folders: Mapping[str, str] | None = None,
        by_date: bool = False,
        buckets: int = 0,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layer_folders = dict(layer_folders or {})
        self.by_date = by_date
        self.buckets = buckets

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Self:
        """Return the warehouse at `root`, or a new, empty one in the cluster's shared scratch directory."""
        return cls(spark, root or scratch.new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the directory path of table `name`."""
        layer = _LAYER_BY_TABLE.get(name, "outputs")
        return f"{self.layer_folders.get(layer, f'{self.root}/{layer}')}/{name}"

    def table(self, name: str, keys: Sequence[str] = ()) -> Table:
        """Return a handle to table `name`, which may not exist yet."""
        if name in GRAPH_KEYS:
            # The graph is read far more often than it is loaded, so each load does a full rewrite.
            return Table(
                self.spark, self.path(name), GRAPH_KEYS[name], max_change_sets=0
            )
        keys = KEYS.get(name, keys)
        return Table(
            self.spark,
            self.path(name),
            keys,
            buckets=self.buckets if "txn_id" in keys else 0,
        )

    def labels(self, layer: str) -> set[str | None]:
        """Return the distinct labels of a layer's tables, including None if any table has not been written."""
        return {self.table(name).label() for name in LAYERS[layer]}

    def label(self, layer: str) -> str:
        """Return the label shared by all tables in a layer, or raise `IncompleteLayer`."""
        labels = self.labels(layer)
        if len(labels) > 1 or None in labels:
            raise IncompleteLayer(
                f"The {layer} layer under {self.root} has not been written in full"
            )
        return labels.pop()

    def has_bronze(self) -> bool:
        """Return whether at least one bronze table has been written."""
        return self.labels("bronze") != {None}

    def read(self, name: str) -> DataFrame:
        """Read the current rows of table `name`."""
        return self.table(name).read()

    def read_layer(self, layer: str) -> dict[str, DataFrame]:
        """Read all tables in a layer, keyed by table name."""
        return dict(
            zip(
                LAYERS[layer],
                run_in_parallel(self.spark, self.read, LAYERS[layer]),
                strict=True,
            )
        )

    def store(
        self, name: str, df: DataFrame, label: str = "", partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite table `name` with `df` and read it back."""
        if self.by_date and name == "silver_transaction":
            df = df.hint("rebalance", "txn_date")
            partition_by = "txn_date"
        table = self.table(name)
        table.replace(df, label, partition_by)
        return table.read()

    def store_all(
        self, tables: Mapping[str, DataFrame], label: str = ""
    ) -> dict[str, DataFrame]:
        """Overwrite independent tables in parallel and read them back."""
        stored = run_in_parallel(
            self.spark, lambda name: self.store(name, tables[name], label), tables
        )
        return dict(zip(tables, stored, strict=True))
