"""An exact Jaccard similarity join on word shingles, using prefix filtering under several global token orderings.

1. Documents with identical shingle sets form one equivalence class, which is processed once.
2. Under the rarest-first ordering, most sets have a prefix of shingles found in no other set. These are pruned.
3. The remaining sets are sorted with common shingles last. All sets with a given prefix token are assigned to the
   neighbourhood of the most representative one (the hub), so any two similar sets share a neighbourhood and each
   set is replicated to only a few.
4. Neighbourhoods are split into blocks of bounded size. A task joins one or two blocks (``prefix_filter.Tile``):
   candidate pairs must share a prefix token under that ordering and under additional ones, and are then verified.

Shingles are compared by 64-bit hash. For two sets of a million shingles, the collision probability is about one in
ten million.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtarn.functions.columns import column, row_digest, truncating_div
from gridtarn.llm.arrays import list_array
from gridtarn.llm.columns import PassthroughColumns, text_key, text_or_empty
from gridtarn.llm.prefix_filter import Similarity, Tile
from gridtarn.llm.shingles import ShingleSets
from gridtarn.llm.shipping import ship_package
from gridtarn.llm.unique_shingles import count_unique_shingles
from gridtarn.llm.words import text_chunks
from gridtarn.operators.graphs import connected_components
from gridtarn.operators.joins import lookup_join
from gridtarn.sources.scratch import Snapshot, materialize, snapshot

# Shingles that occur in fewer sets than this are ordered by hash alone, which keeps the frequency table small.
_COMMON_SHINGLE_THRESHOLD = 8

# Approximate cap on sets per block, regardless of their size: a task's cost can be quadratic in the number of sets.
_SETS_PER_BLOCK = 2048

_EDGE_SCHEMA = "node binary, other binary, overlap bigint, similarity double"


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than ``width`` words is a
    single shingle. Null or blank text has an empty set and matches nothing. Each row is a document, even if its id
    is null or duplicated. ``orders`` and ``block_shingles`` affect performance only, not the result.
    """

    width: int = 5
    percent: int = 80
    orders: int = 3
    block_shingles: int = 500_000
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if min(self.width, self.orders, self.block_shingles) < 1:
            raise ValueError("width, orders and block_shingles must be at least 1")

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)`` for each document.

        ``component_id`` is the minimum id in the connected component, or null if all its ids are null. The pairs
        in a component are never enumerated: sets that are already connected are not compared again.
        """
        return self._components(self._profile(documents)).select(
            "doc_id", "n_shingles", "component_id"
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep one row per component, the one with the minimum id, plus all rows with null or blank text."""
        components = self._components(self._profile(documents))
        is_first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (
            F.col("text_key") == F.col("first_text")
        )
        grouped = components.filter(F.col("members") > 1).groupBy("text_key")
        per_text = grouped.agg(
            F.count_if(is_first).alias("firsts"), F.min("component_id").alias("kept_id")
        )
        decisions = snapshot(per_text, ties=F.count_if(F.col("firsts") > 1))

        passthrough = PassthroughColumns(documents)
        keyed = passthrough.beside(
            text_key=text_key(self.text_column),
            doc_id=column(self.id_column).cast("bigint"),
        )
        joined = lookup_join(keyed, decisions, ["text_key"], "left")
        has_min_id = F.col("doc_id").eqNullSafe(F.col("kept_id"))
        deduped = passthrough.restore(
            joined.filter(
                F.col("firsts").isNull() | (has_min_id & (F.col("firsts") == 1))
            )
        )
        if not decisions.metrics["ties"]:
            return deduped
        # Only rows with the same id and text need a second pass to break the tie.
        tied_keys = snapshot(decisions.frame.filter(F.col("firsts") > 1))
        tied_rows = passthrough.restore(
            lookup_join(keyed, tied_keys, ["text_key"]).filter(has_min_id)
        )
        min_digest_row = F.min_by(F.struct("*"), row_digest(documents.schema)).alias(
            "row"
        )
        return deduped.union(
            tied_rows.groupBy(text_key(self.text_column))
            .agg(min_digest_row)
            .select("row.*")
        )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct shingle sets, and the equivalence class of each document.

        The results are ``(class_id, other_class_id, overlap, similarity)``, with the smaller id first, and
        ``(doc_id, class_id)``, where ``class_id`` is the minimum id in the class. A large cluster of near-duplicates
        has quadratically many pairs; to cluster documents, use ``components``.
        """
        profile = self._profile(documents)
        sets = self._ordered_sets(profile)
        assignments = self._seated(
            self._neighbourhoods(sets).withColumn("settled", F.lit(False))
        )
        edges = self._join_tiles(
            _replicate_to_tiles(assignments).withColumn("group", F.col("set_key")),
            sets,
            spanning=False,
        )
        classes = snapshot(
            profile.with_words()
            .groupBy("set_key")
            .agg(F.min("doc_id").alias("class_id"))
        )
        class_pairs = materialize(edges.distinct())
        for side in ("node", "other"):
            class_pairs = lookup_join(
                class_pairs,
                classes.viewed_as(classes.frame.toDF(side, f"{side}_id")),
                [side],
            )
        ids = F.sort_array(F.array("node_id", "other_id"))
        members = lookup_join(profile.rows.frame, classes, ["set_key"], "left")
        return (
            class_pairs.select(
                ids[0].alias("class_id"),
                ids[1].alias("other_class_id"),
                "overlap",
                "similarity",
            ),
            members.select(
                "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
            ),
        )

    def _components(self, profile: "_Profile") -> DataFrame:
        labels = snapshot(self._connect(self._ordered_sets(profile)))
        labelled = lookup_join(profile.with_words(), labels, ["set_key"], "left")
        grouped = materialize(
            labelled.withColumn("group", F.coalesce("group", "set_key")).drop("set_key")
        )
        first_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
        groups = grouped.groupBy("group").agg(
            first_doc.alias("first"), F.count("*").alias("members")
        )
        dup_groups = snapshot(groups.filter(F.col("members") > 1))
        empty_docs = profile.rows.frame.filter(F.col("n_shingles") == 0)
        all_docs = lookup_join(grouped, dup_groups, ["group"], "left").unionByName(
            empty_docs, allowMissingColumns=True
        )
        component_id = F.coalesce("first.doc_id", "doc_id")
        return all_docs.withColumns(
            {"component_id": component_id, "first_text": F.col("first.text_key")}
        )

    def _profile(self, documents: DataFrame) -> "_Profile":
        def add_set_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                sets = ShingleSets.of(chunk["text"], self.width)
                with_counts = chunk.drop_columns("text").append_column(
                    "n_shingles", pa.array(sets.sizes)
                )
                yield with_counts.append_column("set_key", sets.digests())

        ship_package(documents.sparkSession)
        texts = documents.select(
            column(self.id_column).cast("bigint").alias("doc_id"),
            text_key(self.text_column).alias("text_key"),
            text_or_empty(self.text_column).alias("text"),
        )
        stats = texts.mapInArrow(
            add_set_stats,
            "doc_id bigint, text_key binary, n_shingles bigint, set_key binary",
        )
        return _Profile(texts, snapshot(stats, shingles=F.sum("n_shingles")))

    def _suspects(self, profile: "_Profile") -> DataFrame:
        """Return one text per candidate set, pruning sets whose rarest-first prefix is known to be entirely unique."""
        text_hash = F.xxhash64("text_key").alias("text_hash")
        total_shingles = profile.rows.metrics["shingles"] or 0
        unique_counts = count_unique_shingles(
            profile.texts.select(text_hash, "text"), self.width, total_shingles
        )
        # A duplicated text has no unique shingles, and texts with colliding hashes would share a count.
        hash_counts = profile.with_words().groupBy(text_hash).count()
        valid_counts = unique_counts.join(
            hash_counts.filter(F.col("count") == 1), "text_hash"
        )
        first_doc = F.min(F.struct("text_key", "doc_id")).alias("one")
        classes = (
            profile.with_words()
            .groupBy("set_key", "n_shingles")
            .agg(first_doc)
            .select("one.*", "n_shingles")
        )
        with_counts = (
            classes.select("*", text_hash)
            .join(valid_counts, "text_hash", "left")
            .fillna(0, ["unique"])
        )
        size = F.col("n_shingles")
        candidates = with_counts.filter(
            Similarity(self.percent).within_reach(size - F.col("unique"), size)
        )
        keys = snapshot(candidates.select("text_key", "doc_id"))
        return lookup_join(
            profile.texts, keys, ["text_key", "doc_id"], "left_semi", nulls_match=True
        ).select("text")

    def _ordered_sets(self, profile: "_Profile") -> DataFrame:
        """Return ``(set_key, tokens, rare)`` for each candidate set.

        The first ``rare`` tokens are sorted by hash, followed by the common tokens in ascending frequency.
        """

        def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                sets = ShingleSets.of(chunk["text"], self.width)
                yield pa.record_batch(
                    {
                        "set_key": sets.digests(),
                        "tokens": list_array(sets.tokens, sets.offsets),
                    }
                )

        sets = materialize(
            self._suspects(profile).mapInArrow(
                shingle, "set_key binary, tokens array<bigint>"
            )
        )
        postings = sets.select("set_key", F.explode("tokens").alias("token"))
        frequencies = snapshot(
            postings.groupBy("token")
            .count()
            .filter(F.col("count") >= _COMMON_SHINGLE_THRESHOLD)
        )
        by_frequency = F.sort_array(F.collect_set(F.struct("count", "token")))["token"]
        suffixes = (
            lookup_join(postings, frequencies, ["token"])
            .groupBy("set_key")
            .agg(by_frequency.alias("common"))
        )
        common_tokens = F.coalesce("common", F.array().cast("array<bigint>"))
        return materialize(
            sets.dropDuplicates(["set_key"])
            .join(suffixes, "set_key", "left")
            .select(
                "set_key",
                F.concat(F.array_except("tokens", common_tokens), common_tokens).alias(
                    "tokens"
                ),
                (F.size("tokens") - F.size(common_tokens)).alias("rare"),
            )
        )

    def _neighbourhoods(self, sets: DataFrame) -> DataFrame:
        """Return ``(hub, set_key, size, rank)``, assigning sets to hubs so that any two similar sets share one."""
        similarity = Similarity(self.percent)
        size = F.size("tokens").cast("bigint")
        # A token's hub is the set with the lowest fraction of rare tokens, as near-duplicates overlap with it most.
        rank = F.shiftleft(
            F.floor(255 * F.col("rare") / size), 54
        ) + F.shiftrightunsigned(F.xxhash64("set_key"), 10)
        prefix = F.slice(
            "tokens",
            1,
            (truncating_div(size * (100 - self.percent), 100) + 1).cast("int"),
        )
        postings = sets.select(
            "set_key", size.alias("size"), rank.alias("rank"), prefix.alias("prefix")
        ).select(
            "set_key", "size", "rank", F.posexplode("prefix").alias("position", "token")
        )
        # Positional filter: the first token shared by two similar sets must occur early enough in the smaller set
        # for it to reach the threshold against a set of equal size.
        in_index_prefix = similarity.holds(
            F.col("size") - F.col("position"), F.col("size"), F.col("size")
        )
        is_candidate = (F.count("*") > 1) & F.bool_or(in_index_prefix)
        tokens = postings.groupBy("token").agg(
            F.min("rank").alias("hub"), is_candidate.alias("live")
        )
        hubs = snapshot(tokens.filter("live").drop("live"))
        return materialize(
            lookup_join(postings, hubs, ["token"])
            .select("hub", "set_key", "size", "rank")
            .distinct()
        )

    def _connect(self, sets: DataFrame) -> DataFrame:
        """Return connected component labels ``(set_key, group)`` for the sets with at least one match.

        The first pass joins each block with itself and its hub, which fully resolves small neighbourhoods and
        connects most of a large one. In the second pass, only sets outside a neighbourhood's largest component
        need to be compared with the other blocks.
        """
        assignments = materialize(
            self._seated(self._neighbourhoods(sets).withColumn("settled", F.lit(False)))
        )
        target_blocks = F.when(
            F.col("rank") == F.col("hub"), _index_range("blocks")
        ).otherwise(F.array("block"))
        diagonal = assignments.withColumn("block", F.explode(target_blocks))
        tiles = diagonal.withColumns(
            {"low": F.col("block"), "high": F.col("block"), "group": F.col("set_key")}
        )
        groups = snapshot(
            connected_components(self._join_tiles(tiles, sets, spanning=True)).toDF(
                "set_key", "group"
            )
        )

        multi_block = lookup_join(
            assignments.filter(F.col("blocks") > 1), groups, ["set_key"], "left"
        )
        members = multi_block.select(
            "hub", "set_key", "size", F.coalesce("group", "set_key").alias("group")
        )
        group_sizes = (
            members.groupBy("hub", "group")
            .agg(F.sum("size").alias("weight"))
            .groupBy("hub")
        )
        largest_group = F.max(F.struct("weight", "group"))["group"]
        hub_stats = group_sizes.agg(
            largest_group.alias("largest"), F.count("*").alias("groups")
        )
        pending_hubs = snapshot(hub_stats.filter(F.col("groups") > 1))
        if not pending_hubs.rows:
            return groups.frame
        pending = lookup_join(members, pending_hubs, ["hub"]).withColumn(
            "settled", F.col("group") == F.col("largest")
        )
        edges = self._join_tiles(
            _replicate_to_tiles(self._seated(materialize(pending))), sets, spanning=True
        )
        return connected_components(
            edges.select("node", "other").union(groups.frame)
        ).toDF("set_key", "group")

    def _seated(self, members: DataFrame) -> DataFrame:
        """Hash-partition each neighbourhood into blocks. The first ``open_blocks`` hold the non-``settled`` members."""

        def count_blocks(condition: Column) -> Column:
            by_size = F.sum(F.when(condition, F.col("size"))) / self.block_shingles
            return F.ceil(F.greatest(by_size, F.count_if(condition) / _SETS_PER_BLOCK))

        num_open_blocks = count_blocks(~F.col("settled"))
        num_blocks = num_open_blocks + count_blocks(F.col("settled"))
        block_counts = members.groupBy("hub").agg(
            num_open_blocks.alias("open_blocks"), num_blocks.alias("blocks")
        )
        set_hash = F.xxhash64("set_key")
        settled_block = F.col("open_blocks") + F.pmod(
            set_hash, F.col("blocks") - F.col("open_blocks")
        )
        block = F.when(F.col("settled"), settled_block).otherwise(
            F.pmod(set_hash, F.col("open_blocks"))
        )
        return lookup_join(members, snapshot(block_counts), ["hub"]).withColumn(
            "block", block
        )

    def _join_tiles(
        self, assignments: DataFrame, sets: DataFrame, *, spanning: bool
    ) -> DataFrame:
        """Return the similarity edges in each tile ``(hub, low, high)``, within one block or between two blocks."""

        def join_tile(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("rare")
            tokens = rows["tokens"].combine_chunks()
            sizes = tokens.value_lengths().to_numpy().astype(np.int64)
            rare_counts = rows["rare"].to_numpy()
            tile = Tile(
                tokens.flatten().to_numpy(),
                sizes,
                rare_counts,
                Similarity(self.percent),
                self.orders,
            )
            sides = (
                np.arange(len(rows))
                if rows["low"][0] == rows["high"][0]
                else rows["block"].to_numpy()
            )
            groups = (
                rows["group"].combine_chunks().dictionary_encode().indices.to_numpy()
            )
            matches = (
                tile.spanning_links(sides, groups)
                if spanning
                else tile.all_links(sides)
            )
            src, dst, overlap = np.array(list(matches), np.int64).reshape(-1, 3).T
            nodes = {
                "node": rows["set_key"].take(src),
                "other": rows["set_key"].take(dst),
            }
            return pa.table(
                {
                    **nodes,
                    "overlap": overlap,
                    "similarity": overlap / (sizes[src] + sizes[dst] - overlap),
                }
            )

        with_tokens = assignments.select(
            "hub", "low", "high", "block", "group", "set_key"
        ).join(sets, "set_key")
        edges = with_tokens.groupBy("hub", "low", "high").applyInArrow(
            join_tile, _EDGE_SCHEMA
        )
        return edges.withColumns(
            {"node": F.least("node", "other"), "other": F.greatest("node", "other")}
        )


@dataclass(frozen=True)
class _Profile:
    """The input ``texts(doc_id, text_key, text)`` and the snapshot ``rows(doc_id, text_key, n_shingles, set_key)``."""

    texts: DataFrame
    rows: Snapshot

    def with_words(self) -> DataFrame:
        return self.rows.frame.filter(F.col("n_shingles") > 0)


def _replicate_to_tiles(assignments: DataFrame) -> DataFrame:
    """Replicate each row to every tile that includes its block, skipping pairs of ``settled`` blocks."""
    partner_blocks = F.when(F.col("settled"), _index_range("open_blocks")).otherwise(
        _index_range("blocks")
    )
    paired = assignments.withColumn("partner", F.explode(partner_blocks))
    return paired.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1)
