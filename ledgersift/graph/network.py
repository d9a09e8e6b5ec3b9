"""An indexed representation of the transfer graph for iterative algorithms."""

from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from ledgersift.graph.model import with_both_ends
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.joins import (
    SkewProfile,
    replicate_per_salt,
    add_salt,
    fits_broadcast_threshold,
    lookup,
    shuffle_partitions,
    salt_count_per_key,
)
from ledgersift.sources.scratch import (
    checkpoint_with_metrics,
    materialize,
    materialize_counted,
)

# `monotonically_increasing_id` stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33
_LEVELS_PER_COMPACTION = 4


@dataclass(frozen=True)
class Network:
    """A graph whose accounts are indexed from 0 in id order, with edges between those indices.

    An index is a fifth of the size of an id in every shuffle, and the smallest index in a group
    corresponds to its smallest id.
    """

    accounts: DataFrame
    edges: DataFrame
    size: int

    @classmethod
    def of(
        cls, accounts: DataFrame, edges: DataFrame, profile: DataFrame | None = None
    ) -> Self:
        """Index `accounts` and keep the `edges` that have both endpoints among them; see `with_both_ends`."""
        ordered = materialize(
            accounts.select("account_id")
            .orderBy("account_id")
            .withColumn("_id", monotonically_increasing_id())
        )
        partition_id = shiftright("_id", _ROW_BITS).cast("int")
        counts = dict(ordered.groupBy(partition_id).count().collect())
        offsets = list(
            accumulate(
                (counts.get(index, 0) for index in range(max(counts, default=0) + 1)),
                initial=0,
            )
        )
        vertex = get(lit(offsets), partition_id) + col("_id").bitwiseAND(
            (1 << _ROW_BITS) - 1
        )
        indexed = ordered.select("account_id", vertex.alias("vertex"))
        return cls(
            indexed, materialize(relabel_edges(edges, indexed, profile)), offsets[-1]
        )

    def named(self, results: DataFrame, how: str = "left") -> DataFrame:
        """Replace the `vertex` column of `results` with `account_id`; by default every account gets a row."""
        return self.accounts.join(results, "vertex", how).drop("vertex")

    def hubs(self, min_degree: int) -> DataFrame | None:
        """Return each `vertex` with at least `min_degree` edges, or None if there are none."""
        degrees = (
            self.edges.select(explode(array("src", "dst")).alias("vertex"))
            .groupBy("vertex")
            .count()
        )
        hubs, count = materialize_counted(
            degrees.filter(col("count") >= min_degree).select("vertex")
        )
        return hubs if count else None


def mark_hubs(edges: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Return each edge's `src` and `dst`, with `src_hub` and `dst_hub` flags for membership in `hubs`."""
    if hubs is None:
        return edges.selectExpr("src", "dst", "false AS src_hub", "false AS dst_hub")
    skew_profile = SkewProfile(edges, "src", "dst")
    for key, other in (("src", "dst"), ("dst", "src")):
        hub_flags = hubs.selectExpr(f"vertex AS {key}", f"true AS {key}_hub")
        edges = lookup(
            edges, hub_flags, key, "left", spread_by=other, profile=skew_profile
        )
    return materialize(edges.select("src", "dst", "src_hub", "dst_hub").fillna(False))


def relabel_edges(
    edges: DataFrame, labels: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Relabel both endpoints using a two-column (old, new) mapping, dropping edges with an unmapped endpoint."""
    joined = with_both_ends(
        edges, labels.toDF("old", "new_src"), labels.toDF("old", "new_dst"), profile
    )
    return joined.withColumns({"src": col("new_src"), "dst": col("new_dst")}).select(
        edges.columns
    )


class CountedFrame(NamedTuple):
    """A checkpointed DataFrame of fixed-width columns and its row count."""

    frame: DataFrame
    rows: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Checkpoint and count `df`."""
        checkpointed, metrics = checkpoint_with_metrics(df)
        return cls(checkpointed, metrics["rows"])

    def is_few(self) -> bool:
        """Return whether the DataFrame fits within the session's broadcast threshold."""
        return fits_broadcast_threshold(self.frame, self.rows)


class Adjacency:
    """An edge list that can be joined to per-vertex state repeatedly without being reshuffled.

    Small state is broadcast. For large state, the edges are partitioned by `src` once, with hubs
    salted to avoid skew, and stay cached until the `with` block exits.
    """

    def __init__(self, edges: DataFrame):
        self._edges = edges
        self._partitioned: DataFrame | None = None
        self._slices: Column | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._partitioned is not None:
            self._partitioned.unpersist()

    def leaving(self, state: CountedFrame, how: str = "inner") -> DataFrame:
        """Join the edges to `state`, matching each edge's `src` to `vertex`."""
        src_state = state.frame.withColumnRenamed("vertex", "src")
        if state.is_few():
            return self._edges.join(broadcast(src_state), "src", how)
        keys = ["src", "_slice"]
        if self._partitioned is None:
            self._slices = salt_count_per_key(self._edges, "src")
            salted = add_salt(self._edges, "src", "dst", self._slices)
            num_partitions = shuffle_partitions(salted.sparkSession)
            self._partitioned = (
                salted.repartition(num_partitions, *keys)
                .sortWithinPartitions(*keys)
                .persist()
            )
        return self._partitioned.join(
            replicate_per_salt(src_state, self._slices), keys, how
        ).drop("_slice")


def breadth_first_search(
    edges: DataFrame, seeds: DataFrame, agg_expr: Column, max_hops: int | None = None
) -> list[CountedFrame]:
    """Traverse `edges` from `seeds` until the frontier is empty or `max_hops` is reached; item n is n hops away.

    `seeds` has the columns `search` (a zero-based id for each independent search), `vertex`, and one
    value column. `agg_expr` computes a newly reached vertex's value from those of its predecessors.

    Every level must be checked against the visited set. That set is kept small by compacting it
    into bitsets, with one row per vertex for every 64 searches (Then et al., VLDB 2015).
    """
    levels, visited = [], []
    frontier = CountedFrame.of(seeds)
    with Adjacency(edges.select("src", "dst")) as adjacency:
        while frontier.rows:
            levels.append(frontier)
            if len(levels) - 1 == max_hops:
                break
            masks = frontier.frame.selectExpr(
                "vertex AS seen",
                "search >> 6 AS word",
                "1L << int(search % 64) AS bits",
            )
            visited.append(CountedFrame(masks, frontier.rows))
            if len(visited) > _LEVELS_PER_COMPACTION:
                compacted = (
                    union_by_name(part.frame for part in visited)
                    .groupBy("seen", "word")
                    .agg(bit_or("bits").alias("bits"))
                )
                visited = [CountedFrame.of(compacted)]
            reached = (
                adjacency.leaving(frontier)
                .groupBy("search", col("dst").alias("vertex"))
                .agg(agg_expr)
            )
            all_visited = CountedFrame(
                union_by_name(part.frame for part in visited),
                sum(part.rows for part in visited),
            )
            frontier = CountedFrame.of(_exclude_visited(reached, all_visited))
    return levels


def _exclude_visited(reached: DataFrame, visited: CountedFrame) -> DataFrame:
    """Anti-join `reached` with `visited`, without shuffling the visited set for the many small final levels."""
    is_visited = expr(
        "seen = vertex AND word = search >> 6 AND (bits & (1L << int(search % 64))) != 0"
    )
    if visited.is_few():
        return reached.join(broadcast(visited.frame), is_visited, "left_anti")
    candidates = CountedFrame.of(reached)
    visited_df = visited.frame
    if candidates.is_few():
        visited_df = broadcast(
            visited_df.join(broadcast(candidates.frame), is_visited, "left_semi")
        )
    return candidates.frame.join(visited_df, is_visited, "left_anti")
