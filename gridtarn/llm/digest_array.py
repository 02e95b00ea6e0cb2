"""A string-to-string lookup table that tasks query directly from memory-mapped files.

Spark partitions the entries into segments, each sorted by the 64-bit xxhash of its keys and laid out as:

    number of entries | digests | key offsets | value offsets | keys | values

A lookup is a vectorised binary search over the digests, verified against the stored key. All workers on a
machine share the mapped pages, and only the pages that a search touches are read.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtarn.llm.arrays import lengths_to_offsets, concat_ranges
from gridtarn.llm.shipping import ship_package
from gridtarn.sources.scratch import create_scratch_folder, snapshot
from gridtarn.sources.storage import join

# Must match the seed of Spark's xxhash64, which computes the stored digests.
_SEED = 42
_INT64_DTYPE = np.dtype("<i8")


def hash_keys(keys: pa.Array) -> np.ndarray:
    hashes = (
        xxhash.xxh64_intdigest(key, _SEED)
        for key in keys.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)


def serialize_segment(entries: pa.Table) -> bytes:
    """Serialize ``(digest, key, value)`` entries to the binary segment format."""
    entries = entries.sort_by([("digest", "ascending"), ("key", "ascending")])
    offsets = [
        lengths_to_offsets(pc.binary_length(entries[name]).to_numpy())
        for name in ("key", "value")
    ]
    header = np.concatenate(
        [[len(entries)], entries["digest"].to_numpy(), *offsets]
    ).astype(_INT64_DTYPE)
    return b"".join(
        [header.tobytes(), *entries["key"].to_pylist(), *entries["value"].to_pylist()]
    )


class Segment:
    """A memory-mapped segment file."""

    def __init__(self, path: str):
        buffer = np.memmap(path, np.uint8, "r")
        count = int(buffer[: _INT64_DTYPE.itemsize].view(_INT64_DTYPE)[0])
        header, payload = np.split(
            buffer[_INT64_DTYPE.itemsize :], [(3 * count + 2) * _INT64_DTYPE.itemsize]
        )
        self._digests, key_offsets, value_offsets = np.split(
            header.view(_INT64_DTYPE), [count, 2 * count + 1]
        )
        self._keys, self._values = (
            pa.Array.from_buffers(
                pa.large_binary(),
                count,
                [None, pa.py_buffer(offsets), pa.py_buffer(data)],
            )
            for offsets, data in zip(
                (key_offsets, value_offsets),
                np.split(payload, [key_offsets[-1]]),
                strict=True,
            )
        )

    def find(self, keys: pa.Array, digests: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the positions in ``keys`` of the keys found in this segment, and their values."""
        starts = np.searchsorted(self._digests, digests, "left")
        counts = np.searchsorted(self._digests, digests, "right") - starts
        query_idx = np.repeat(np.arange(len(keys)), counts)
        entry_idx = concat_ranges(starts, counts)
        is_match = pc.equal(keys.take(query_idx), self._keys.take(entry_idx)).to_numpy(
            zero_copy_only=False
        )
        return query_idx[is_match], self._values.take(entry_idx[is_match])


@dataclass(frozen=True)
class DigestArray:
    """A lookup table whose segments Spark distributes to every executor, including those added later.

    ``files`` holds the ``SparkFiles`` name of each segment, or None if the segment is empty.
    """

    files: Sequence[str | None]

    @classmethod
    def build(
        cls,
        entries: DataFrame,
        *,
        max_bytes: int = 8 * 2**30,
        segment_bytes: int = 2**25,
    ) -> "DigestArray":
        """Build the lookup table from ``entries(key, value)``, whose keys must be unique.

        Every executor stores a full copy, so the size is limited to ``max_bytes``.
        """
        spark = entries.sparkSession
        ship_package(spark)
        folder = create_scratch_folder(spark, "digests")

        def serialize_group(group_key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
            return pa.table(
                {"segment": [group_key[0].as_py()], "image": [serialize_segment(rows)]}
            )

        key, value = (
            F.col(name).cast("binary").alias(name) for name in ("key", "value")
        )
        with snapshot(
            entries.select(F.xxhash64("key").alias("digest"), key, value)
        ) as staged:
            if staged.size_bytes > max_bytes:
                raise ValueError(
                    f"the entries take {staged.size_bytes} bytes, and only {max_bytes} are allowed"
                )
            num_segments = staged.size_bytes // segment_bytes + 1
            grouped = staged.frame.withColumn(
                "segment", F.pmod("digest", F.lit(num_segments))
            ).groupBy("segment")
            blobs = grouped.applyInArrow(
                serialize_group, "segment bigint, image binary"
            )
            # The text writer preserves a string's raw bytes. The trailing newline it adds is never read.
            blobs.withColumn("image", F.col("image").cast("string")).write.partitionBy(
                "segment"
            ).mode("append").text(folder.path, compression="none")

        files: list[str | None] = [None] * num_segments
        for segment in range(num_segments):
            partition_dir = join(folder.path, f"segment={segment}")
            for entry in folder.entries(partition_dir):
                files[segment] = f"{segment}-{entry.name}"
                folder.move(
                    join(partition_dir, entry.name), join(partition_dir, files[segment])
                )
                spark.sparkContext.addFile(
                    folder.absolute(join(partition_dir, files[segment]))
                )
        return cls(tuple(files))

    def find(self, keys: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Look up binary ``keys`` within a task. Return the matching positions, in arbitrary order, and their values."""
        digests = hash_keys(keys)
        segment_ids = digests % len(self.files)
        positions = [np.zeros(0, np.int64)]
        values = [pa.array([], pa.large_binary())]
        for segment in np.unique(segment_ids):
            if self.files[segment]:
                idx = np.flatnonzero(segment_ids == segment)
                hits, hit_values = Segment(SparkFiles.get(self.files[segment])).find(
                    keys.take(idx), digests[idx]
                )
                positions.append(idx[hits])
                values.append(hit_values)
        return np.concatenate(positions), pa.concat_arrays(values)
