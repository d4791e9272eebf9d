"""A named collection of versioned tables under one root directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plantlake.sources.files import HadoopFileSystem, base_name
from plantlake.sources.scratch import new_scratch_path
from plantlake.tables.versioned import VersionedTable

DEFAULT_NAME = "sensors"


class Database:
    """The tables at ``location``. Published tables are exposed as SQL views named ``<database name>_<table name>``."""

    def __init__(self, spark: SparkSession, location: str, name: str = DEFAULT_NAME):
        self.spark = spark
        self.name = name
        self._files = HadoopFileSystem(spark)
        self.location = self._files.qualified(location)
        self._tables: dict[str, VersionedTable] = {}

    @classmethod
    def in_scratch_space(
        cls, spark: SparkSession, name: str = DEFAULT_NAME
    ) -> "Database":
        """Create an empty temporary database that lasts for the lifetime of the Spark application."""
        return cls(spark, new_scratch_path(spark, name), name)

    def table(self, name: str) -> VersionedTable:
        """Return a handle to a table, whether or not it exists yet."""
        if name not in self._tables:
            self._tables.setdefault(
                name, VersionedTable(self.spark, self.folder("tables", name))
            )
        return self._tables[name]

    def store(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> VersionedTable:
        """Create or overwrite the table ``name`` with ``rows``."""
        table = self.table(name)
        table.overwrite(rows, partition_by=partition_by)
        return table

    def publish(self, name: str, as_of: int | datetime | None = None) -> str:
        """Register a table as a temporary view in this session and return the view name.

        Without ``as_of``, the view is refreshed after every commit made through this database object.
        """
        table = self.table(name)
        view_name = f"{self.name}_{name}" + (
            "" if as_of is None else f"_v{table.resolve(as_of).number}"
        )
        table.read(as_of).createOrReplaceTempView(view_name)
        if as_of is None:
            table.after_commit = lambda: self.publish(name)
        return view_name

    def read(self, name: str) -> DataFrame:
        """Read the latest version of the table ``name``."""
        return self.table(name).read()

    def table_names(self) -> list[str]:
        """Return the names of existing tables in alphabetical order."""
        names = map(base_name, self._files.entries(f"{self.location}/tables"))
        return [name for name in names if self.table(name).exists()]

    def folder(self, resource_type: str, name: str) -> str:
        """Return the path of a database resource, such as a checkpoint or a model."""
        return f"{self.location}/{resource_type}/{name}"
