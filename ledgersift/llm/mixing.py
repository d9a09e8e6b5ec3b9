"""Weighted source mixing with a low-discrepancy schedule, using only built-in Spark functions."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgersift.llm.tasks import null_to_empty
from ledgersift.operators.joins import lookup, shuffle_partitions
from ledgersift.operators.windows import with_preceding_sum
from ledgersift.sources.scratch import Workspace, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The range join of points to sources bins the unit interval into at most 2**_CELL_BITS equal cells.
_CELL_BITS = 12
_RANGES_PER_PARTITION = 4


class Mix(NamedTuple):
    """A weighted mix of documents and its schedule.

    `documents` has `doc_id`, `source`, `size`, `source_size` and the source's `target`. `spans` lists the
    contents of each schedule `slot`: `length` words from word offset `start` of document `doc_id`, along
    with the document's `size` and the `epoch`. Slot numbers define the order and may have gaps.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return `documents` with `taken`, the number of words sampled from each document, including repeats."""
        sampled_words = self.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        return self.documents.join(sampled_words, "doc_id", "left").fillna({"taken": 0})

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` with all their columns, once per time they are sampled, in schedule order.

        Texts are never truncated: a document that crosses its source's target is included if at least half
        of it is sampled.
        """
        samples = self.spans.groupBy("doc_id", "epoch", "size").agg(
            F.min("slot").alias("slot"), F.sum("length").alias("taken")
        )
        slots = (
            samples.filter(2 * col("taken") >= col("size"))
            .groupBy("doc_id")
            .agg(array_agg("slot").alias("at"))
        )
        rows = (
            docs.select("doc_id", struct("*").alias("row"))
            .dropDuplicates(["doc_id"])
            .join(slots, "doc_id")
        )
        return (
            rows.withColumn("slot", explode("at"))
            .orderBy("slot", "doc_id")
            .select("row.*")
        )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute and materialise the `doc_id`, `source` and `size` in words of each document.

    A null or blank text has size 0, and long texts are counted in full. Duplicate rows count as one
    document, rows with a null id are dropped, and other columns are ignored.
    """
    size = (
        regexp_count(null_to_empty("text"), lit(_WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    sizes = docs.select(
        col("doc_id").cast("long"),
        struct(col("source").cast("string"), size).alias("found"),
    )
    deduplicated = (
        sizes.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("found").alias("found"))
    )
    return materialize(
        deduplicated.select("doc_id", "found.*").toDF("doc_id", "source", "size")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Return each `source` with its `source_size` and `target` word count; see `mix_sources`.

    Targets are allocated by water-filling: sources reach their cap in order of size per unit weight.
    Assuming that only the preceding sources are capped gives each source a candidate level in words per
    unit weight, and the largest candidate is the actual level.
    """
    source_weights = weights.groupBy(col("source").alias("named")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(
        source_weights, col("source").eqNullSafe(col("named")), "left"
    )
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    cap_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(cap_window) + weight
    )
    level = when(
        weight > 0,
        (volume * F.sum("source_size").over(full_window) - allocated)
        / remaining_weight,
    )
    target = least(cap, weight * coalesce(F.max("level").over(full_window), lit(0.0)))
    return sources.withColumn("level", level).select(
        "source", "source_size", target.alias("target")
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Mix the documents from `compute_document_sizes` by `weights`, a DataFrame of `source` and `weight`.

    A budget of `volume` times the total word count is split among the sources by weight. Each source is
    capped at `max_epochs` times its size, and any shortfall is redistributed among the others. Each
    target is met to the nearest word.

    A source's documents are reshuffled for each epoch, concatenated and split into blocks of
    `block_words`. `build_schedule` assigns every slot a source, and a source's n-th slot gets its n-th
    block. The result is deterministic for a given seed, regardless of partitioning.

    A null source is treated like any other. Sources without a positive weight and documents without words
    contribute nothing. A long document spans several blocks, and empty input returns an empty mix.
    """
    spark = sizes.sparkSession
    quota = floor(col("target") + 0.5)
    source_window = Window.orderBy(asc_nulls_last("source"))
    num_blocks = _div(quota + block_words - 1, block_words)
    with Workspace(spark) as workspace:
        sources = compute_source_targets(
            sizes, weights, volume, max_epochs
        ).withColumns(
            {
                "source_no": row_number().over(source_window),
                "quota": quota,
                "blocks": num_blocks,
            }
        )
        sources = workspace.store(
            sources.withColumn(
                "first_point", F.sum("blocks").over(source_window) - col("blocks")
            )
        )
        # Wrap the join key in an array to make it null-safe: unlike null, [null] equals itself.
        keyed = [df.withColumn("key", array("source")) for df in (sizes, sources)]
        documents = workspace.keep(
            lookup(keyed[0], keyed[1].drop("source"), "key", spread_by="doc_id").drop(
                "key"
            )
        )
        spans = _split_into_blocks(documents, block_words, seed).join(
            build_schedule(sources), ["source_no", "block"]
        )
        spans = workspace.keep(
            spans.select("slot", "doc_id", "size", "epoch", "start", "length")
        )
    return Mix(
        documents.select("doc_id", "source", "size", "source_size", "target"), spans
    )


def build_schedule(sources: DataFrame) -> DataFrame:
    """Return each `slot` with its `source_no` and `block`, its rank among that source's slots.

    Slot i maps to the i-th van der Corput point (the bit reversal of i) and is assigned to the source
    whose range contains that point: `blocks` points starting at `first_point`. The first 2**k points are
    evenly spaced, so each source gets exactly its number of blocks, and any contiguous range of slots
    deviates from the target shares by at most a few blocks. Points beyond the last source are skipped.
    """
    spark = sources.sparkSession
    num_bits = max((sources.agg(F.sum("blocks")).first()[0] or 1) - 1, 1).bit_length()
    point = sum(
        shiftleft(shiftright("id", bit).bitwiseAND(1), num_bits - 1 - bit)
        for bit in range(num_bits)
    )
    points = spark.range(1 << num_bits, numPartitions=shuffle_partitions(spark))
    points = points.select(col("id").alias("slot"), point.alias("point"))

    def to_cell(position):
        return shiftright(position, max(num_bits - _CELL_BITS, 0))

    first = col("first_point")
    last = col("first_point") + col("blocks") - 1
    cells = sources.filter(col("blocks") > 0).withColumn(
        "cell", explode(sequence(to_cell(first), to_cell(last)))
    )
    slots = points.join(
        cells, (to_cell("point") == col("cell")) & col("point").between(first, last)
    )
    range_id = shiftright("slot", max(num_bits - _range_bits(sources), 0))
    slots = slots.select("slot", "source_no")
    return with_preceding_sum(
        slots, "block", lit(1), keys=["source_no"], block=range_id, order=["slot"]
    )


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split documents at their source's block boundaries, returning one span per document, epoch and block."""
    epochs = sequence(lit(0), _div(col("quota") - 1, col("source_size")))
    doc_epochs = documents.filter((col("size") > 0) & (col("quota") > 0)).withColumn(
        "epoch", explode(epochs)
    )
    doc_epochs = doc_epochs.withColumn("draw", xxhash64("doc_id", "epoch", lit(seed)))
    range_id = struct("epoch", shiftright("draw", 64 - _range_bits(documents)))
    with_positions = with_preceding_sum(
        doc_epochs,
        "position",
        col("size"),
        keys=["source_no"],
        block=range_id,
        order=["epoch", "draw", "doc_id"],
    )
    begin = col("position")
    end = least(col("position") + col("size"), "quota")
    overlapping_blocks = sequence(_div(begin, block_words), _div(end - 1, block_words))
    low = greatest(begin, col("block") * block_words)
    high = least(end, (col("block") + 1) * block_words)
    spans = with_positions.filter(begin < end).withColumn(
        "block", explode(overlapping_blocks)
    )
    return spans.withColumns({"start": low - begin, "length": high - low})


def _range_bits(df: DataFrame) -> int:
    return (_RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession)).bit_length()


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
