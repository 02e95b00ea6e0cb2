"""A data lake: tables organised into zones under one root, plus a warehouse directory for managed tables."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridtarn.datasets import DATASETS, Dataset
from gridtarn.functions.epochs import MonthPartitioning
from gridtarn.parallel import parallel_map
from gridtarn.sources.catalog import TableName, create_schema
from gridtarn.sources.inputs import read_dataset, open_table
from gridtarn.sources.publishing import HISTORY_FOLDER
from gridtarn.sources.scratch import create_scratch_folder
from gridtarn.sources.storage import Store, join
from gridtarn.sources.tables import Table

ZONES = ("raw", "processed", "quarantine")


@dataclass(frozen=True)
class Lake:
    """A data lake at ``root``. Tables are registered in the catalog on every write, unless ``schema`` is None."""

    spark: SparkSession
    root: str
    schema: str | None = "default"
    format: str = "parquet"

    def __post_init__(self) -> None:
        if self.schema:
            warehouse = Store(self.spark, self.root).absolute(
                join(self.root, "warehouse")
            )
            create_schema(self.spark, self.schema, join(warehouse, f"{self.schema}.db"))

    @classmethod
    def scratch(cls, spark: SparkSession, *, registered: bool = False) -> "Lake":
        """Create an empty temporary lake for the application's lifetime, with its own schema if ``registered``."""
        schema = f"scratch_{uuid.uuid4().hex[:12]}" if registered else None
        return cls(spark, create_scratch_folder(spark, "lake").path, schema)

    def table(
        self, zone: str, name: str, assumed_months: MonthPartitioning | None = None
    ) -> Table:
        table_name = TableName(self.schema, name) if self.schema else None
        return Table(
            self.spark,
            join(self.root, zone, name),
            self.format,
            table_name,
            assumed_months,
        )

    def table_of(self, dataset: Dataset) -> Table:
        return self.table(dataset.zone, dataset.name, dataset.months)

    def tables(self) -> list[Table]:
        """List the existing tables in all zones."""
        store = Store(self.spark, self.root)
        # A killed run can leave a table with only its history folder, from which it is still readable.
        names = {
            (zone, entry.name)
            for zone in ZONES
            for folder in (zone, join(zone, HISTORY_FOLDER))
            for entry in store.entries(join(self.root, folder))
            if entry.is_folder and not entry.name.startswith(("_", "."))
        }
        return [
            table
            for zone, name in sorted(names)
            if (table := self.table(zone, name)).exists()
        ]

    def register_all(self) -> None:
        for table in self.tables():
            table.register()

    def load(self, dataset: Dataset, data_dir: str) -> Table:
        """Read a dataset from ``data_dir`` and overwrite its table."""
        df = read_dataset(self.spark, data_dir, dataset).drop("folder")
        return self.table_of(dataset).replace(df, dataset.months)

    def load_all(self, data_dir: str) -> list[Table]:
        return parallel_map(
            self.spark, lambda dataset: self.load(dataset, data_dir), DATASETS
        )

    def attach(self, dataset: Dataset, data_dir: str) -> Table:
        """Make a dataset queryable by name. Register it in place if ``data_dir`` is a lake; otherwise load it."""
        table = open_table(self.spark, join(data_dir, dataset.target))
        if not table.exists():
            return self.load(dataset, data_dir)
        if self.schema:
            table.declare(TableName(self.schema, dataset.name))
        return table

    def attach_all(self, data_dir: str) -> list[Table]:
        return parallel_map(
            self.spark, lambda dataset: self.attach(dataset, data_dir), DATASETS
        )

    def save_processed(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived table in the processed zone and read it back."""
        return self.table("processed", name).replace(df, new_schema=True).read()
