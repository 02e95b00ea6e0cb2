"""Limit, top-N and sampling operators for a DataFrame or its groups."""

from collections.abc import Iterator, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtarn.functions.columns import column, row_digest
from gridtarn.operators.joins import lookup_join
from gridtarn.sources.scratch import materialize, snapshot
from gridtarn.sources.storage import SCHEME_PATTERN, input_files


def limit_rows(
    df: DataFrame, n: int, order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or any ``n`` rows if it is omitted. ``n=0`` returns all rows.

    Spark's built-in limit reads ``n`` rows from every file and shuffles them to one task. Without ``order_by``,
    this reads the first files in full and part of the next, each in its own tasks, and opens few others. A
    DataFrame that is not a file scan is materialized first, with at most ``n`` rows from each task.
    """
    if n < 0:
        raise ValueError("the number of rows cannot be negative")
    if order_by:
        return df.orderBy(*order_by).limit(n) if n else df.orderBy(*order_by)
    if not n:
        return df
    try:
        df.metadataColumn("_metadata")
    except AnalysisException:
        index_in_partition = F.monotonically_increasing_id() % 2**33
        df = materialize(df.filter(index_in_partition < n))
    path_col = F.regexp_replace(
        df.metadataColumn("_metadata")["file_path"], SCHEME_PATTERN, ""
    )
    for path, row_count in _iter_file_row_counts(df, path_col):
        if row_count >= n:
            return df.filter(path_col < path).union(
                df.filter(path_col == path).limit(n)
            )
        n -= row_count
    return df


def top_n_with_position(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``position``. The window processes at most ``n`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position``.

    Each task emits only its local top ``n`` rows per group, so no single task receives all of a skewed group.
    Spark applies this optimization for small ``n``; larger values use an explicit per-task window first.
    """

    def select_top_n(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn("position", position).filter(
            F.col("position") <= n
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = select_top_n(
            df.withColumn("_task", F.spark_partition_id()), *group_by, "_task"
        ).drop("_task")
    return select_top_n(df, *group_by)


def sample_per_group(
    df: DataFrame, group_by: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows per group without replacement. Smaller groups are returned in full.

    Sampling is uniform, with each duplicate counted separately. Random sort keys are derived from the seed, the
    row digest and the duplicate index, so the sample is independent of file layout and row order. Only digests
    are shuffled; the selected rows are then fetched in a second scan.
    """
    hashed_df = df.withColumn("_digest", row_digest(df.schema))
    counts_df = hashed_df.groupBy(*map(column, group_by), "_digest").agg(
        F.count("*").alias("_copies")
    )
    # Only the ``n`` duplicates with the smallest sort keys can be selected. Generate those keys directly as
    # exponential order statistics: each is the previous key plus a new draw divided by the remaining duplicate count.
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_digest", "_copy"), 11) + 1
    ) / 2**53
    spacing = -F.log(uniform) / (F.col("_copies") - F.col("_copy") + 1)
    candidates_df = counts_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(n))))
    )
    scored_df = candidates_df.withColumn(
        "_lot",
        F.sum(spacing).over(Window.partitionBy(*group_by, "_digest").orderBy("_copy")),
    )
    sampled_df = top_per_group(
        scored_df, group_by, [F.col("_lot"), F.col("_digest")], n
    )
    sampled_digests = snapshot(
        sampled_df.groupBy("_digest").agg(F.count("*").alias("_drawn"))
    )
    matched_df = lookup_join(hashed_df, sampled_digests, ["_digest"]).dropDuplicates(
        ["_digest"]
    )
    return matched_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_drawn"))
    ).select(*map(column, df.columns))


def _iter_file_row_counts(df: DataFrame, path_col: Column) -> Iterator[tuple[str, int]]:
    """Yield ``(path, row_count)`` in path order, counting files lazily in batches of increasing size."""
    remaining, batch_size = input_files(df), 1
    while remaining:
        paths = remaining[:batch_size]
        remaining = remaining[batch_size:]
        batch_size = 16 * batch_size
        yield from sorted(
            df.filter(path_col.between(paths[0], paths[-1]))
            .groupBy(path_col)
            .count()
            .collect()
        )
