"""The output location shared by all jobs in an installation."""

from pyspark.sql import SparkSession

from snaplens.sources.releases import Releases
from snaplens.sources.scratch import new_scratch_path


class Workspace:
    """An output folder in which each job publishes under its own name, e.g. `workspace["cohort"]`.

    Defaults to a new folder under the cluster's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            folder.rstrip("/") if folder else new_scratch_path(spark, "workspace")
        )
        self._outputs: dict[str, Releases] = {}

    def __getitem__(self, name: str) -> Releases:
        if name not in self._outputs:
            self._outputs[name] = Releases(self.spark, f"{self.folder}/{name}")
        return self._outputs[name]
