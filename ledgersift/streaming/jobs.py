"""Registry of streaming jobs and the silver dimension tables that each reads from its warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgersift.sources.warehouse import Warehouse
from ledgersift.streaming import alerts, ingest

_POLL_SECONDS = 1


@dataclass(frozen=True)
class Job:
    """A streaming job definition: its source `table`, required `dimensions` and streaming `queries`."""

    table: str
    dimensions: tuple[str, ...]
    queries: tuple[Callable[..., StreamingQuery], ...]

    def run(
        self, stream: DataFrame, warehouse: Warehouse, every: str | None = None
    ) -> None:
        """Run the queries at trigger interval `every`, or until caught up if unset. Stop them all if one fails."""
        dimensions = [warehouse.read(name) for name in self.dimensions]
        active_queries = [
            start_query(stream, *dimensions, warehouse=warehouse, every=every)
            for start_query in self.queries
        ]
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in active_queries:
                query.stop()


_PARTY_DIMENSIONS = ("silver_account", "silver_merchant")
_RAW_FEED = partial(ingest.stream_bronze_ingest, source_table="txn_feed")

JOBS = {
    "bronze": Job("txn_feed", (), (_RAW_FEED,)),
    "gold": Job(
        "txn_feed",
        (),
        (_RAW_FEED, ingest.stream_quarantine, ingest.stream_feed_to_gold),
    ),
    "silver": Job(
        "fact_transaction", _PARTY_DIMENSIONS, (ingest.stream_silver_transactions,)
    ),
    "velocity": Job(
        "txn_feed", (), (alerts.stream_velocity_alerts, alerts.stream_set_aside)
    ),
    "structuring": Job(
        "fact_transaction", ("silver_account",), (alerts.stream_structuring_alerts,)
    ),
    "merchant-rates": Job(
        "fact_transaction", _PARTY_DIMENSIONS, (alerts.stream_merchant_flag_rates,)
    ),
}
