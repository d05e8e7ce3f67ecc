"""The output folder of a job."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

from tallyroll.storage.scratch import shared_folder
from tallyroll.storage.sheets import Sheet
from tallyroll.storage.tables import Table


class Outputs:
    """Factory for tables and sheets under ``out_dir``, which defaults to a new run folder in shared storage."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.path = (
            out_dir.rstrip("/")
            if out_dir
            else f"{shared_folder(spark)}/run-{uuid4().hex}"
        )

    def table(
        self,
        name: str,
        keys: Sequence[str] = (),
        schema: str | None = None,
        lookup: Sequence[str] = (),
    ) -> Table:
        return Table(self.spark, f"{self.path}/{name}", keys, schema, lookup)

    def sheet(self, name: str) -> Sheet:
        return Sheet(self.spark, f"{self.path}/{name}")
