"""Append-only logs of a few rows per run, such as the audit log."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources import files
from tillhouse.sources.literal import empty


class Journal:
    """A JSON table with one file per entry. Entry names must be unique, which prevents duplicate writes."""

    def __init__(self, spark: SparkSession, log_dir: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = log_dir
        self._schema = schema

    def names(self) -> list[str]:
        """Return the sorted names of all entries."""
        return [
            name.removesuffix(".json")
            for name in files.list_names(self._spark, self._folder)
        ]

    def append(self, name: str, entry: Mapping[str, Any]) -> None:
        """Append an entry, creating the log if it does not exist."""
        line = json.dumps(
            {column: entry[column] for column in self._schema.names}, default=str
        )
        files.publish_text(self._spark, self._folder, f"{name}.json", line + "\n")

    def read(self) -> DataFrame:
        """Return all entries as a DataFrame."""
        if not self.names():
            return empty(self._spark, self._schema)
        return self._spark.read.schema(self._schema).json(self._folder, mode="FAILFAST")
