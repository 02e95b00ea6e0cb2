"""Average per-task updates to a weight matrix using a tree aggregation of at most two shuffles.

Each row's deltas are weighted by how often each task used that row. Deltas are shuffled in row blocks, in half
precision and with unused rows omitted. Only the mean, which has the matrix's fixed size, is collected.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPDATE_SCHEMA = "team bigint, block bigint, uses binary, changes binary"

_NUM_BLOCKS = 64
# Updates are pre-aggregated in groups of this many tasks, so no single task has to read from all of them.
_TASKS_PER_GROUP = 1024


def build_update_batch(deltas: np.ndarray, usage_counts: np.ndarray) -> pa.RecordBatch:
    """Encode the current task's weight deltas as ``UPDATE_SCHEMA`` rows."""
    group_id = TaskContext.get().partitionId() // _TASKS_PER_GROUP
    blocks = enumerate(
        zip(
            np.split(usage_counts, _NUM_BLOCKS),
            np.split(deltas, _NUM_BLOCKS),
            strict=True,
        )
    )
    return _encode_updates((group_id, block_id, *block) for block_id, block in blocks)


def mean_update(
    updates: DataFrame, shape: tuple[int, int], tasks: int | None = None
) -> np.ndarray:
    """Return each weight's mean delta, or 0 for unused rows. Needs only one shuffle if ``tasks`` fit in one group."""

    def average_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], tuple] = {}
        for update in (row for batch in batches for row in batch.to_pylist()):
            key, (usage_counts, deltas) = (
                update["team"],
                update["block"],
            ), _decode_update(update, shape[1])
            total_counts, weighted_sum = sums.get(key, (0, 0))
            sums[key] = (
                total_counts + usage_counts,
                weighted_sum + deltas * usage_counts[:, None],
            )
        for key, (usage_counts, weighted_sum) in sums.items():
            yield _encode_updates(
                [
                    (
                        *key,
                        usage_counts,
                        weighted_sum / np.maximum(usage_counts, 1)[:, None],
                    )
                ]
            )

    if tasks is None or tasks > _TASKS_PER_GROUP:
        updates = updates.repartition("team", "block").mapInArrow(
            average_partition, UPDATE_SCHEMA
        )
    mean = np.zeros(shape, np.float32)
    for update in (
        updates.withColumn("team", F.lit(0))
        .repartition("block")
        .mapInArrow(average_partition, UPDATE_SCHEMA)
        .collect()
    ):
        np.split(mean, _NUM_BLOCKS)[update.block][:] = _decode_update(
            update.asDict(), shape[1]
        )[1]
    return mean


def _encode_updates(
    blocks: Iterable[tuple[int, int, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [
            {
                "team": group_id,
                "block": block_id,
                "uses": usage_counts.astype(np.float32).tobytes(),
                "changes": deltas[usage_counts > 0].astype(np.float16).tobytes(),
            }
            for group_id, block_id, usage_counts, deltas in blocks
        ]
    )


def _decode_update(update: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    usage_counts = np.frombuffer(update["uses"], np.float32).astype(np.float64)
    deltas = np.zeros((len(usage_counts), width))
    deltas[usage_counts > 0] = np.frombuffer(update["changes"], np.float16).reshape(
        -1, width
    )
    return usage_counts, deltas
