"""Mix sources to target weights with a low-discrepancy schedule.

Each source is a stream of words: its documents in shuffled order, repeated when exhausted. The stream is split
into fixed-size blocks. Schedule slots are assigned by mapping golden-ratio points through the sources' cumulative
weights, so every contiguous range of slots holds the sources in nearly their target proportions. The n-th slot
assigned to a source holds that source's n-th block.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtarn.functions.columns import column, row_digest, truncating_div
from gridtarn.llm.columns import WORD, PassthroughColumns, text_or_empty, word_count
from gridtarn.llm.ranks import (
    shuffle_hash,
    materialize_with_partition_id,
    with_exclusive_prefix_sum,
)
from gridtarn.operators.joins import explode_into_buckets, lookup_join
from gridtarn.sources.frames import create_metadata_df
from gridtarn.sources.scratch import Snapshot, snapshot

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Weights are per source, so source totals are collected for planning and broadcast. More sources raise an error.
MAX_SOURCES = 100_000

_MAX_BLOCK_WORDS = 2048
_MIN_SLOTS = 16_384
_SCHEDULE_CELLS = 4096
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


def cyclic_weights(
    sources: Sequence[Source], pattern: Sequence[float] = (1, 2, 3)
) -> dict[Source, float]:
    """Assign weights to the sources by cycling through ``pattern``."""
    return dict(zip(sources, cycle(pattern)))


def allocate_capped_budget(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_repeats: float
) -> list[float]:
    """Allocate a budget by weight, capping each source at ``max_repeats`` times its size.

    A capped source's excess is redistributed to the others. Processing the sources in the order in which they
    would reach their caps does this in one pass.
    """
    targets = [0.0] * len(sizes)
    order = sorted(
        (i for i, weight in enumerate(weights) if weight > 0),
        key=lambda i: sizes[i] / weights[i],
    )
    remaining_weights = reversed(list(accumulate(weights[i] for i in reversed(order))))
    for i, remaining_weight in zip(order, remaining_weights, strict=True):
        targets[i] = float(
            min(max_repeats * sizes[i], budget * weights[i] / remaining_weight)
        )
        budget -= targets[i]
    return targets


def golden_stride(num_slots: int) -> int:
    """Return a stride for which ``slot * stride mod num_slots`` is the golden-ratio sequence on ``num_slots`` points.

    The stride is coprime with ``num_slots``, so every point is visited once and each source gets its exact block count.
    Of the strides nearest the golden section, the one with the smallest continued-fraction sum is the most uniform.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    nearest = round(num_slots * _GOLDEN_SECTION)
    candidates = [
        stride
        for stride in range(max(1, nearest - 64), nearest + 65)
        if math.gcd(stride, num_slots) == 1
    ]
    return min(
        candidates,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - nearest)),
    )


@dataclass(frozen=True)
class Mixture:
    """A mixture plan returned by ``mix_sources``."""

    carried: PassthroughColumns
    keyed: DataFrame
    streams: DataFrame
    schedule: DataFrame
    block_words: int

    def blocks(self) -> DataFrame:
        """Return the training order as ``(slot, offset, doc_id, source, repeat, first_word, words)``.

        Slots are numbered consecutively from 0 and hold ``block_words`` words, except each source's last slot.
        """
        columns = (
            "slot",
            "offset",
            "doc_id",
            "source",
            "repeat",
            "first_word",
            "words",
        )
        return self._spans().filter(F.col("slot").isNotNull()).select(*columns)

    def usage(self) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, taken, first_slot)`` for each input row.

        ``taken`` counts the row's words across all blocks, including repeats.
        """
        doc_columns = ("doc_id", "source", "size", "source_size", "target")
        # For non-empty documents, the start offset is unique within a source, even among duplicate rows.
        by_document = self._spans().groupBy(*doc_columns, "start")
        totals_df = by_document.agg(
            F.coalesce(F.sum("words"), F.lit(0)).alias("taken"),
            F.min("slot").alias("first_slot"),
        )
        empty_docs_df = self.streams.filter(F.col("size") == 0).select(
            *doc_columns, F.lit(0).alias("taken")
        )
        return totals_df.drop("start").unionByName(
            empty_docs_df, allowMissingColumns=True
        )

    def documents(self, slot_column: str | None = None) -> DataFrame:
        """Return each input row once per time it is sampled; ``slot_column`` adds its slot as a sort key.

        Texts are never truncated: the document that crosses a source's target is included if at least half of it fits.
        Texts are shuffled only when slots are requested. Otherwise a row's repeat count is derived from where the
        scheduled blocks end in its stream, which needs only one lookup row per source.
        """
        sampled_df = self._turns().filter("is_taken").select("row_key", "slot")
        if slot_column:
            joined_df = self.keyed.dropDuplicates(["row_key"]).join(
                sampled_df, "row_key"
            )
            return self.carried.restore(joined_df, **{slot_column: F.col("slot")})

        stream_ends = self._stream_ends()
        joined_df = lookup_join(
            self.keyed.filter("has_words"), stream_ends, ["source"], nulls_match=True
        )
        is_past_end = F.struct("lot", "row_key") > F.struct("end.lot", "end.row_key")
        in_split_group = F.col("end.is_parted") & (
            F.col("row_key") == F.col("end.row_key")
        )
        num_repeats = F.when(
            ~in_split_group, F.col("end.passes") - is_past_end.cast("int")
        ).cast("int")
        mixed_df = self.carried.restore(
            joined_df.withColumn(
                "turn", F.explode(F.array_repeat(F.lit(0), num_repeats))
            )
        )
        if not stream_ends.metrics["parted"]:
            return mixed_df
        # A stream that ends within a group of duplicates samples only some of them, so replicate one representative.
        split_keys = stream_ends.viewed_as(
            stream_ends.frame.filter("end.is_parted").select("end.row_key")
        )
        representatives = snapshot(
            lookup_join(
                self.keyed, split_keys, ["row_key"], "left_semi"
            ).dropDuplicates(["row_key"])
        )
        return mixed_df.union(
            self.carried.restore(lookup_join(sampled_df, representatives, ["row_key"]))
        )

    def _turns(self) -> DataFrame:
        """Return one row per document and repeat, with its first ``slot`` and whether it is sampled (``is_taken``)."""
        by_repeat = self._spans().groupBy(
            "source", "lot", "row_key", "size", "start", "repeat"
        )
        return by_repeat.agg(
            (2 * F.sum("words") >= F.col("size")).alias("is_taken"),
            F.min("slot").alias("slot"),
        )

    def _stream_ends(self) -> Snapshot:
        """Return each source's ``end``: passes started, the last row sampled, and whether it splits a duplicate group."""
        num_copies = F.count_if(F.coalesce("repeat", F.lit(0)) == 0)
        num_sampled = F.count_if("is_taken")
        agg_exprs = F.ceil(num_sampled / num_copies).alias("passes"), (
            num_sampled % num_copies > 0
        ).alias("is_parted")
        passes_df = self._turns().groupBy("source", "lot", "row_key").agg(*agg_exprs)
        ends_df = passes_df.groupBy("source").agg(
            F.max(F.struct("passes", "lot", "row_key", "is_parted")).alias("end")
        )
        return snapshot(ends_df, parted=F.count_if("end.is_parted"))

    def _spans(self) -> DataFrame:
        """Return one row per document, repeat and overlapping block; unscheduled documents get one null span."""
        last_repeat = F.call_function(
            "div", F.col("quota") - F.col("start") - 1, F.col("source_size")
        )
        repeats = F.when(
            F.col("start") < F.col("quota"), F.sequence(F.lit(0), last_repeat)
        )
        doc_start = F.col("start") + F.col("repeat") * F.col("source_size")
        doc_end = F.least(doc_start + F.col("size"), F.col("quota"))
        block_ids = F.sequence(
            truncating_div(doc_start, self.block_words),
            truncating_div(doc_end - 1, self.block_words),
        )
        block_start = F.col("block") * self.block_words
        span_start = F.greatest(doc_start, block_start)
        span_words = F.when(
            F.col("slot").isNotNull(),
            F.least(doc_end, block_start + self.block_words) - span_start,
        )
        return (
            self.streams.filter(F.col("size") > 0)
            .withColumn("repeat", F.explode_outer(repeats))
            .withColumn("block", F.explode_outer(block_ids))
            .join(self.schedule, ["stream", "block"], "left")
            .withColumns(
                {
                    "offset": span_start - block_start,
                    "first_word": span_start - doc_start,
                    "words": span_words,
                }
            )
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights = cyclic_weights,
    *,
    budget_share: float = 1.0,
    max_repeats: float = 3,
    block_words: int | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Plan a mixture of ``budget_share`` times the corpus word count, meeting each source's target to the word.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sources in code point
    order, nulls last. Sources without a weight contribute nothing. Null is a regular source. Duplicate rows and rows
    with null IDs are separate documents, and rows without words are in no block. The result depends on the rows and
    the seed, not on row order or partitioning. Blocks have 2,048 words, or fewer if that gives under 16,384 slots.
    """
    if (
        budget_share < 0
        or max_repeats <= 0
        or (block_words is not None and block_words < 1)
    ):
        raise ValueError(
            "the budget cannot be negative, and repeats and blocks must be positive"
        )
    spark = documents.sparkSession
    passthrough = PassthroughColumns(documents)
    keyed_df = passthrough.beside(
        row_key=F.substring(row_digest(documents.schema), 1, 16),
        doc_id=column(id_column),
        source=column(source_column).cast("string"),
        size=word_count(text_column),
        has_words=text_or_empty(text_column).rlike(WORD),
    ).withColumn("lot", shuffle_hash(F.lit(seed), "row_key"))
    metadata_df = materialize_with_partition_id(
        keyed_df.select("lot", "row_key", "doc_id", "source", "size")
    )
    sizes = _source_sizes(metadata_df)
    source_weights = weights(list(sizes)) if callable(weights) else weights
    budget = budget_share * sum(sizes.values())
    targets = allocate_capped_budget(
        list(sizes.values()),
        [source_weights.get(name, 0) for name in sizes],
        budget,
        max_repeats,
    )
    quotas = [
        min(round(target), math.floor(max_repeats * size))
        for target, size in zip(targets, sizes.values())
    ]
    block_words = block_words or max(
        1, min(_MAX_BLOCK_WORDS, sum(quotas) // _MIN_SLOTS)
    )
    block_offsets = [0, *accumulate(-(-quota // block_words) for quota in quotas)]
    sources = create_metadata_df(
        spark,
        zip(
            range(len(sizes)),
            sizes,
            sizes.values(),
            targets,
            quotas,
            block_offsets,
            block_offsets[1:],
        ),
        "stream int, name string, source_size bigint, target double, quota bigint, low bigint, high bigint",
    )

    joined_df = metadata_df.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name", "low", "high")
    streams_df = with_exclusive_prefix_sum(
        joined_df, "start", F.col("size"), "stream", ["lot", "row_key"]
    )
    return Mixture(
        passthrough,
        keyed_df,
        streams_df,
        _build_schedule(sources, block_offsets[-1]),
        block_words,
    )


def _source_sizes(df: DataFrame) -> dict[Source, int]:
    totals = (
        df.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix can have {MAX_SOURCES} sources at most; group them first"
        )
    return dict(totals)


def _build_schedule(sources: DataFrame, num_slots: int) -> DataFrame:
    """Return ``(slot, stream, block)``: the source whose range contains the slot's point, and the slot's rank in it."""
    point = (
        F.col("id").cast("decimal(38,0)")
        * golden_stride(max(num_slots, 1))
        % max(num_slots, 1)
    ).cast("bigint")
    bucket_width = num_slots // _SCHEDULE_CELLS + 1
    ranges_df = explode_into_buckets(
        sources.select("stream", "low", "high"),
        F.col("low"),
        F.col("high"),
        bucket_width,
    )
    points_df = sources.sparkSession.range(num_slots).select(
        F.col("id").alias("slot"), point.alias("point")
    )
    in_range = (truncating_div("point", bucket_width) == F.col("_bucket")) & F.col(
        "point"
    ).between(F.col("low"), F.col("high") - 1)
    assignments_df = points_df.join(F.broadcast(ranges_df), in_range).select(
        "slot", "stream"
    )
    return with_exclusive_prefix_sum(
        assignments_df, "block", F.lit(1), "stream", ["slot"], num_slots
    )
