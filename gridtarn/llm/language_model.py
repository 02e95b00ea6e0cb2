"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

Texts are split on ASCII whitespace, A to Z are lowercased, and one end-of-text token is appended. Features are
hashed from the words themselves, and every training word has a unique path in a hierarchical softmax. The path
first selects a symbol: a very frequent word or a suffix bucket (``ending``). Within a bucket it selects a lexicon
word or the remainder, and within the remainder a rare word or the bucket's single unknown word. Before training,
the model gives each word its unigram probability with add-0.5 smoothing.

The full word counts stay in a table. Only a bounded lexicon of frequent ("listed") words is broadcast; rare
("unlisted") tokens carry their features and get their leaves through a join. Words are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtarn.functions.columns import column
from gridtarn.llm.arrays import (
    list_array,
    lengths_to_offsets,
    pack_binary,
    segment_sums,
    splitmix64,
    unpack_binary,
)
from gridtarn.llm.columns import text_or_empty
from gridtarn.llm.maxent import TEMPLATES, MaxEnt, history_features
from gridtarn.llm.shipping import ship_package
from gridtarn.llm.weight_updates import UPDATE_SCHEMA, mean_update, build_update_batch
from gridtarn.llm.word_trees import WordTrees
from gridtarn.llm.words import Words, text_chunks
from gridtarn.operators.joins import lookup_join
from gridtarn.sources.scratch import Snapshot, materialize, snapshot

_SMOOTHING = 0.5
_END_SYMBOL = 0
_SUFFIX_BUCKETS = 512
_WORDS_PER_FLUSH = 2_000_000
_TOKENS_PER_CHUNK = 200_000
# With this many tokens per weight row, a task's weight update is smaller than its input texts.
_TOKENS_PER_WEIGHT_ROW = 4
_RARE_TOKENS_SCHEMA = (
    "unlisted array<struct<word: bigint, ending: bigint, features: binary>>"
)


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts. ``codes`` index the distinct words' hashes and suffix buckets; end-of-text is the last entry."""

    hashes: np.ndarray
    endings: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_suffix_buckets: int) -> "Tokens":
        words = Words.of(texts)
        lengths = pc.binary_length(words.vocabulary).to_numpy()
        vocab_bytes = np.frombuffer(words.vocabulary.buffers()[2] or b"", np.uint8)
        last_indices = np.cumsum(lengths) - 1
        suffixes = (
            vocab_bytes[last_indices].astype(np.uint64) << 8
            | vocab_bytes[last_indices - (lengths > 1)]
        )
        return cls(
            np.append(words.vocabulary_hashes().view(np.int64), _END_SYMBOL),
            np.append((splitmix64(suffixes) % num_suffix_buckets).astype(np.int64), 0),
            np.insert(words.codes, words.offsets[1:], len(words.vocabulary)),
            words.offsets + np.arange(len(words.offsets)),
        )

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return context features without and with the previous word's suffix, which helps even for unknown words."""
        word_features = history_features(self.hashes[self.codes], self.offsets)
        return word_features, np.vstack(
            [
                word_features,
                history_features(self.endings[self.codes], self.offsets, ((1,),)),
            ]
        )


@dataclass(frozen=True)
class Lexicon:
    """Frequent words sorted by hash, with their counts, symbols and leaves (-1 for words with a dedicated symbol)."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    leaves: np.ndarray
    ending_symbols: np.ndarray
    masses: np.ndarray
    trees: WordTrees

    def read(
        self, texts: pa.Array
    ) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize the texts and look up each distinct word's symbol, leaf and count (0 if not in the lexicon)."""
        tokens = Tokens.of(texts, len(self.ending_symbols))
        symbols = self.ending_symbols[tokens.endings]
        leaves = self.trees.rest_leaves[tokens.endings]
        counts = np.zeros(len(tokens.hashes), np.int64)
        if len(self.hashes):
            order = np.argsort(tokens.hashes)
            positions = np.searchsorted(self.hashes[:-1], tokens.hashes[order])
            in_lexicon = self.hashes[positions] == tokens.hashes[order]
            matched = order[in_lexicon]
            positions = positions[in_lexicon]
            counts[matched] = self.counts[positions]
            symbols[matched], leaves[matched] = (
                self.symbols[positions],
                self.leaves[positions],
            )
        return tokens, symbols, leaves, counts


@dataclass(frozen=True)
class RareWords:
    """Training words outside the lexicon, as ``leaves(word, count, leaf)``, and the model that predicts them."""

    leaves: Snapshot
    trees: WordTrees
    network: MaxEnt

    def sums(self, scored_df: DataFrame) -> Snapshot:
        """Aggregate rare tokens per ``row``: number seen in training, their summed log counts, and total log probability."""
        model_bc = scored_df.sparkSession.sparkContext.broadcast(
            (self.trees, self.network)
        )

        def score_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees, network = model_bc.value
            for chunk in _token_chunks(batches):
                leaves = chunk["leaf"].fill_null(-1).to_numpy()
                leaves = np.where(
                    leaves < 0, trees.rest_leaves[chunk["ending"].to_numpy()], leaves
                )
                log_probs = network.leaf_log_probabilities(
                    trees, leaves, _unpack_features(chunk)
                ) / np.log(10)
                yield from chunk.select(["row", "count"]).append_column(
                    "logs", pa.array(log_probs)
                ).to_batches()

        tokens_df = lookup_join(
            scored_df.select("row", F.inline("unlisted")), self.leaves, ["word"], "left"
        ).drop("word")
        by_row = tokens_df.mapInArrow(
            score_tokens, "row bigint, count bigint, logs double"
        ).groupBy("row")
        log_count_sum = F.sum(F.log10(F.col("count") + _SMOOTHING)).alias("rare_logs")
        return snapshot(
            by_row.agg(
                F.count("count").alias("n_rare"),
                log_count_sum,
                F.sum("logs").alias("rare_score"),
            )
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``word_counts(word, ending, count)`` has one row per distinct training token."""

    word_counts: Snapshot
    lexicon: Lexicon
    network: MaxEnt
    rare_words: RareWords

    @property
    def train_tokens(self) -> int:
        return self.word_counts.metrics["tokens"] or 0

    def score(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)`` for each input row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under the smoothed
        unigram model. ``n_known`` counts the tokens seen in training. A null or empty text has only the
        end-of-text token. IDs may be null or duplicated.
        """
        model_bc = documents.sparkSession.sparkContext.broadcast(
            (self.lexicon, self.network)
        )

        def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon, network = model_bc.value
            aligned_network = network.copy()
            for chunk in text_chunks(batches):
                partial_scores = _compute_partial_scores(
                    chunk["text"], lexicon, aligned_network
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], **partial_scores})

        texts = documents.select(
            column(id_column).cast("bigint").alias("doc_id"),
            text_or_empty(text_column).alias("text"),
        )
        schema = f"doc_id bigint, n_tokens bigint, n_listed bigint, listed_logs double, score double, {_RARE_TOKENS_SCHEMA}"
        scored_df = materialize(
            texts.mapInArrow(score_texts, schema).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        joined_df = lookup_join(
            scored_df.drop("unlisted"), self.rare_words.sums(scored_df), ["row"], "left"
        )

        num_tokens = F.col("n_tokens")
        num_known = F.col("n_listed") + F.coalesce("n_rare", F.lit(0))
        unknown_log_sum = (num_tokens - num_known) * math.log10(_SMOOTHING)
        log_count_sum = (
            F.col("listed_logs") + F.coalesce("rare_logs", F.lit(0)) + unknown_log_sum
        )
        total_mass = self.train_tokens + _SMOOTHING * (self.word_counts.rows + 1)
        score = F.col("score") + F.coalesce("rare_score", F.lit(0))
        return joined_df.select(
            "doc_id",
            num_tokens,
            num_known.alias("n_known"),
            (log_count_sum - num_tokens * math.log10(total_mass)).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / num_tokens).alias("perplexity"),
        )


def train_language_model(
    documents: DataFrame,
    *,
    classes: int = 8,
    depth: int = 4,
    table_bits: int = 20,
    steps: int = 3,
    learning_rate: float = 0.1,
    listed_words: int = 2**20,
    text_column: str = "text",
) -> LanguageModel:
    """Count all words, then train for one epoch. With empty input, all suffix buckets are equally likely.

    Symbols form a tree of ``depth`` levels with branching factor ``classes``; words below a symbol use as many more
    levels as the vocabulary needs. Lexicon and rare words each have ``2**table_bits`` weight rows. Texts are hashed
    into ``steps`` shards. In each step, every task runs gradient descent on its part of that shard from the same
    weights, and the updates are averaged in a shuffle. The task count, and so the shuffle size, grows with the token
    count. Counts are exact; weights depend slightly on the input partitioning. ``listed_words`` bounds the broadcast
    lexicon, which affects the tree structure, but every word still gets a path.
    """
    if classes < 2 or classes % 2 or not 6 <= table_bits <= 30 or min(depth, steps) < 1:
        raise ValueError(
            "classes must be even, table_bits between 6 and 30, and depth and steps positive"
        )
    ship_package(documents.sparkSession)
    texts = documents.select(text_or_empty(text_column).alias("text"))
    num_suffix_buckets = min(classes**depth // 2, _SUFFIX_BUCKETS)
    word_counts = snapshot(
        _count_words(texts, num_suffix_buckets), tokens=F.sum("count")
    )
    lexicon, rare_df = _build_lexicon(
        word_counts, classes**depth, num_suffix_buckets, listed_words
    )
    network = MaxEnt.untrained(lexicon.masses.reshape((classes,) * depth), table_bits)
    rare_words = RareWords(
        *_assign_rare_word_leaves(rare_df, num_suffix_buckets), network
    )
    # Each task emits a table of weight updates, so give it a full partition of texts unless that leaves cores idle.
    max_tasks = max(
        texts.rdd.getNumPartitions() // steps,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    num_tokens = word_counts.metrics["tokens"] or 0
    tasks = _task_count(num_tokens / steps, network, max_tasks)
    rare_tasks = _task_count(
        (num_tokens - lexicon.counts.sum()) / steps, network, max_tasks
    )
    sharded_df = texts.withColumn("step", F.pmod(F.xxhash64("text"), F.lit(steps)))
    network = _train_listed(sharded_df, lexicon, network, learning_rate, steps, tasks)
    if rare_words.leaves.rows:
        rare_words = _train_rare(
            sharded_df, lexicon, rare_words, learning_rate, steps, rare_tasks
        )
    return LanguageModel(word_counts, lexicon, network, rare_words)


def _count_words(texts: DataFrame, num_suffix_buckets: int) -> DataFrame:
    def merge_counts(partial_counts: list[np.ndarray]) -> pa.RecordBatch:
        hashes, suffixes, counts = np.hstack(partial_counts)
        words, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        totals = np.bincount(inverse, counts).astype(np.int64)
        return pa.record_batch(
            {"word": words, "ending": suffixes[first_indices], "count": totals}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for chunk in text_chunks(batches):
            tokens = Tokens.of(chunk["text"], num_suffix_buckets)
            partial_counts.append(
                np.array([tokens.hashes, tokens.endings, np.bincount(tokens.codes)])
            )
            if sum(part.shape[1] for part in partial_counts) > _WORDS_PER_FLUSH:
                yield merge_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield merge_counts(partial_counts)

    partial_df = texts.mapInArrow(
        count_partition, "word bigint, ending bigint, count bigint"
    )
    return partial_df.groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("count").alias("count")
    )


def _build_lexicon(
    word_counts: Snapshot, num_symbols: int, num_suffix_buckets: int, listed_words: int
) -> tuple[Lexicon, DataFrame]:
    """Build the frequent-word lexicon, numbering symbols by descending mass so that classes are frequency bins.

    Also return the counts of all words outside the lexicon.
    """
    is_frequent = _frequent_word_filter(word_counts.frame, listed_words)
    top_words_df = word_counts.frame.orderBy(F.desc("count"), "word").limit(
        num_symbols - num_suffix_buckets
    )
    frequent_words = word_counts.frame.filter(is_frequent).toArrow()
    top_words = top_words_df.toArrow()
    rare_df = word_counts.frame.filter(~is_frequent).join(
        F.broadcast(top_words_df), "word", "left_anti"
    )
    entries = pa.concat_tables([top_words, frequent_words])
    hashes, first_indices = np.unique(entries["word"].to_numpy(), return_index=True)

    # A suffix bucket has the mass of its words plus one unknown word. Unused symbols are never selected.
    masses = np.where(np.arange(num_symbols) < num_suffix_buckets, _SMOOTHING, 1e-12)
    for suffix, mass in (
        word_counts.frame.groupBy("ending")
        .agg(F.sum(F.col("count") + _SMOOTHING))
        .collect()
    ):
        masses[suffix] += mass
    top_masses = top_words["count"].to_numpy() + _SMOOTHING
    np.subtract.at(masses, top_words["ending"].to_numpy(), top_masses)
    masses[num_suffix_buckets : num_suffix_buckets + len(top_words)] = top_masses

    order = np.argsort(-masses, kind="stable")
    ranks = np.argsort(order).astype(np.int32)
    suffixes = entries["ending"].to_numpy()[first_indices]
    counts = entries["count"].to_numpy()[first_indices]
    in_bucket = first_indices >= len(top_words)
    symbols = ranks[np.where(in_bucket, suffixes, num_suffix_buckets + first_indices)]
    leaves = np.full(len(hashes), -1, np.int32)
    suffixes = suffixes[in_bucket]
    word_masses = counts[in_bucket] + _SMOOTHING
    remainder_masses = masses[:num_suffix_buckets] - np.bincount(
        suffixes, word_masses, num_suffix_buckets
    )
    trees, leaves[in_bucket] = WordTrees.of(
        suffixes, word_masses, np.ones_like(suffixes), remainder_masses
    )
    return (
        Lexicon(
            hashes,
            counts,
            symbols,
            leaves,
            ranks[:num_suffix_buckets],
            masses[order],
            trees,
        ),
        rare_df,
    )


def _assign_rare_word_leaves(
    word_counts: DataFrame, num_suffix_buckets: int
) -> tuple[Snapshot, WordTrees]:
    """Assign each word a leaf, ordered by suffix bucket, descending count and hash. Only run lengths are collected."""
    # Most words occur once or twice, so salt their runs with the top bits of the hash to avoid skew.
    salted_df = word_counts.withColumn(
        "lane", F.when(F.col("count") <= 2, F.shiftright("word", 58)).otherwise(0)
    )
    run_keys = ["ending", "count", "lane"]
    runs = (
        salted_df.groupBy(run_keys)
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by("lane")
    )
    suffixes, counts, lengths = (
        runs[name].to_numpy() for name in ("ending", "count", "words")
    )
    trees, first_leaves = WordTrees.of(
        suffixes, counts + _SMOOTHING, lengths, np.full(num_suffix_buckets, _SMOOTHING)
    )
    offsets_df = salted_df.sparkSession.createDataFrame(
        runs.select(run_keys).append_column("first", pa.array(first_leaves))
    )
    ranked_df = salted_df.withColumn(
        "place", F.row_number().over(Window.partitionBy(run_keys).orderBy("word")) - 1
    )
    leaf = (F.col("first") + F.col("place")).alias("leaf")
    return (
        snapshot(
            ranked_df.join(F.broadcast(offsets_df), run_keys).select(
                "word", "count", leaf
            )
        ),
        trees,
    )


def _frequent_word_filter(word_counts: DataFrame, limit: int) -> Column:
    """Return a predicate on ``count`` that matches at most ``limit`` words, using a log-scale histogram."""
    log_bin = F.floor(4 * F.log2("count"))
    cumulative_words = 0
    for bin_index, num_words in sorted(
        word_counts.groupBy(log_bin).count().collect(), reverse=True
    ):
        cumulative_words += num_words
        if cumulative_words > limit:
            return log_bin > bin_index
    return F.lit(True)


def _task_count(tokens: float, network: MaxEnt, limit: int) -> int:
    """Return the task count for ``tokens``. Even a few tokens update most rows, so each task emits nearly a full table."""
    return min(
        max(math.ceil(tokens / (_TOKENS_PER_WEIGHT_ROW * len(network.weights))), 1),
        limit,
    )


def _train_listed(
    texts: DataFrame,
    lexicon: Lexicon,
    network: MaxEnt,
    learning_rate: float,
    steps: int,
    tasks: int,
) -> MaxEnt:
    lexicon_bc = texts.sparkSession.sparkContext.broadcast(lexicon)

    def train_partition(
        batches: Iterator[pa.RecordBatch],
        local_network: MaxEnt,
        update_counts: np.ndarray,
    ) -> None:
        for chunk in text_chunks(batches):
            tokens, symbols, leaves, _ = lexicon_bc.value.read(chunk["text"])
            word_features, features = tokens.features()
            local_network.descend(
                symbols[tokens.codes],
                tokens.offsets,
                update_counts,
                learning_rate,
                features,
            )
            local_network.descend_to_leaves(
                lexicon_bc.value.trees,
                leaves[tokens.codes],
                word_features,
                update_counts,
                learning_rate,
            )

    for step in range(steps):
        network = _train_step(
            texts.filter(F.col("step") == step), network, train_partition, tasks
        )
    lexicon_bc.destroy()
    return network


def _train_rare(
    texts: DataFrame,
    lexicon: Lexicon,
    rare_words: RareWords,
    learning_rate: float,
    steps: int,
    tasks: int,
) -> RareWords:
    """Train the rare-word model. Tokens for all steps are extracted in one pass and get their leaves in one join."""
    lexicon_bc = texts.sparkSession.sparkContext.broadcast(lexicon)
    trees = rare_words.trees

    def extract_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            tokens, _, _, counts = lexicon_bc.value.read(chunk["text"])
            features = history_features(tokens.hashes[tokens.codes], tokens.offsets)
            yield pa.record_batch(
                {
                    "step": chunk["step"],
                    "unlisted": _extract_rare_tokens(tokens, counts, features),
                }
            )

    def train_partition(
        batches: Iterator[pa.RecordBatch],
        local_network: MaxEnt,
        update_counts: np.ndarray,
    ) -> None:
        for chunk in _token_chunks(batches):
            local_network.descend_to_leaves(
                trees,
                chunk["leaf"].to_numpy(),
                _unpack_features(chunk),
                update_counts,
                learning_rate,
            )

    rare_df = (
        texts.mapInArrow(extract_tokens, f"step bigint, {_RARE_TOKENS_SCHEMA}")
        .select("step", F.inline("unlisted"))
        .drop("ending")
    )
    with snapshot(rare_df) as tokens:
        labeled_tokens = snapshot(
            lookup_join(
                tokens.frame, rare_words.leaves.select("word", "leaf"), ["word"]
            ).drop("word")
        )
    lexicon_bc.destroy()
    network = rare_words.network
    with labeled_tokens:
        for step in range(steps):
            network = _train_step(
                labeled_tokens.frame.filter(F.col("step") == step),
                network,
                train_partition,
                tasks,
            )
    return replace(rare_words, network=network)


def _train_step(
    rows: DataFrame,
    network: MaxEnt,
    train_fn: Callable[[Iterator[pa.RecordBatch], MaxEnt, np.ndarray], None],
    tasks: int,
) -> MaxEnt:
    network_bc = rows.sparkSession.sparkContext.broadcast(network)

    def compute_update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial = network_bc.value
        local_network = initial.copy()
        update_counts = np.zeros(len(initial.weights), np.int64)
        train_fn(batches, local_network, update_counts)
        if update_counts.any():
            yield build_update_batch(
                np.subtract(
                    local_network.weights, initial.weights, out=local_network.weights
                ),
                update_counts,
            )

    delta = mean_update(
        rows.coalesce(tasks).mapInArrow(compute_update, UPDATE_SCHEMA),
        network.weights.shape,
        tasks,
    )
    network_bc.destroy()
    return replace(network, weights=network.weights + delta)


def _compute_partial_scores(
    texts: pa.Array, lexicon: Lexicon, network: MaxEnt
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's score components that need no rare-word counts or leaves, along with its rare tokens."""
    tokens, symbols, leaves, counts = lexicon.read(texts)
    word_features, features = tokens.features()
    log_probs = network.log_probabilities(
        symbols[tokens.codes], tokens.offsets, features
    )
    log_probs += network.leaf_log_probabilities(
        lexicon.trees, leaves[tokens.codes], word_features
    )
    log_counts = np.where(counts > 0, np.log10(counts + _SMOOTHING), 0)[tokens.codes]
    return {
        "n_tokens": np.diff(tokens.offsets),
        "n_listed": segment_sums((counts > 0)[tokens.codes], tokens.offsets),
        "listed_logs": segment_sums(log_counts, tokens.offsets, np.float64),
        "score": segment_sums(log_probs, tokens.offsets, np.float64) / np.log(10),
        "unlisted": _extract_rare_tokens(tokens, counts, word_features),
    }


def _extract_rare_tokens(
    tokens: Tokens, counts: np.ndarray, features: np.ndarray
) -> pa.Array:
    """Return each text's out-of-lexicon tokens with their features, matching ``_RARE_TOKENS_SCHEMA``."""
    positions = np.flatnonzero((counts == 0)[tokens.codes])
    codes = tokens.codes[positions]
    flattened = features.T[positions].ravel()
    fields = [
        tokens.hashes[codes],
        tokens.endings[codes],
        pack_binary(flattened, np.arange(0, len(flattened) + 1, len(features))),
    ]
    rare_tokens = pa.StructArray.from_arrays(fields, ["word", "ending", "features"])
    return list_array(rare_tokens, np.searchsorted(positions, tokens.offsets))


def _unpack_features(tokens: pa.Table) -> np.ndarray:
    return np.ascontiguousarray(
        unpack_binary(tokens["features"], np.uint32).reshape(-1, len(TEMPLATES)).T
    )


def _token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches of token rows into larger chunks to amortize the cost of tree traversal."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _TOKENS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
