"""Materialize intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from gridtarn.errors import LakeError
from gridtarn.functions.columns import column
from gridtarn.sources.storage import OwnedFolder, join, without_globs

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame and the statistics collected while writing it."""

    frame: DataFrame
    rows: int
    column_bytes: Mapping[str, int]
    metrics: Mapping[str, Any]
    folder: OwnedFolder

    @property
    def size_bytes(self) -> int:
        """The estimated uncompressed size of the data, which a broadcast would have to hold in memory."""
        return 8 * self.rows + sum(self.column_bytes.values())

    def select(self, *column_names: str) -> "Snapshot":
        """Select a subset of columns and reduce the size estimate accordingly."""
        sizes = {name: self.column_bytes[name] for name in column_names}
        return replace(
            self,
            frame=self.frame.select(*map(column, column_names)),
            column_bytes=sizes,
        )

    def viewed_as(self, frame: DataFrame) -> "Snapshot":
        """Reuse these statistics for a derived DataFrame, which must have no more rows and be no wider."""
        return replace(self, frame=frame)

    def union(self, other: "Snapshot") -> "Snapshot":
        """Union two snapshots and sum their row counts and sizes, without materializing the result."""
        sizes = {
            name: size + other.column_bytes[name]
            for name, size in self.column_bytes.items()
        }
        return replace(
            self,
            frame=self.frame.union(other.frame),
            rows=self.rows + other.rows,
            column_bytes=sizes,
        )

    def discard(self) -> None:
        """Delete the snapshot's files early. DataFrames that read them must not be used afterwards."""
        self.folder.remove()

    def __enter__(self) -> "Snapshot":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """A new folder under ``spark.checkpoint.dir`` that is removed when the application ends."""
    folder = OwnedFolder(
        spark,
        join(_get_checkpoint_root(spark), f"gridtarn-{purpose}-{uuid.uuid4().hex}"),
    )
    folder.remove_at_exit()
    return folder


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame and read it back with ``spark`` (default: its own session) to truncate its lineage."""
    spark = spark or frame.sparkSession
    return _write_and_read_back(frame, spark, create_scratch_folder(spark, "rows"))


def snapshot(
    frame: DataFrame, spark: SparkSession | None = None, **metrics: Column
) -> Snapshot:
    """Like ``materialize``, but collect the row count, column sizes and aggregate ``metrics`` in the same pass."""
    spark = spark or frame.sparkSession
    size_exprs = {
        f"_bytes_{index}": F.sum(F.octet_length(column(field.name).cast("string")))
        for index, field in enumerate(frame.schema)
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    }
    agg_exprs = {"_rows": F.count("*"), **size_exprs, **metrics}
    observation = Observation()
    observed_df = frame.observe(
        observation, *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    folder = create_scratch_folder(spark, "rows")
    materialized_df = _write_and_read_back(observed_df, spark, folder)

    stats = observation.get
    row_count = stats["_rows"]
    sizes = {
        name: 8 * row_count + (stats.get(f"_bytes_{index}") or 0)
        for index, name in enumerate(frame.columns)
    }
    return Snapshot(
        materialized_df,
        row_count,
        sizes,
        {name: stats[name] for name in metrics},
        folder,
    )


def _write_and_read_back(
    frame: DataFrame, spark: SparkSession, folder: OwnedFolder
) -> DataFrame:
    frame.write.parquet(folder.path, "append")
    return spark.read.schema(frame.schema).parquet(without_globs(folder.path))


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise LakeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridtarn-"))
    return sc.getCheckpointDir()
