"""Access to the tables stored under a warehouse folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tunehouse.storage.commits import CommitLog
from tunehouse.storage.folders import Folder
from tunehouse.storage.scratch import generate_scratch_path
from tunehouse.storage.spec import TableSpec
from tunehouse.storage.table import COMMITS_FOLDER, Table, TableMissing


@dataclass(frozen=True)
class Warehouse:
    """The tables under one location. Other files in that location are left untouched."""

    spark: SparkSession
    location: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, generate_scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Open a table at its latest commit, whether or not it exists."""
        return Table(self.spark, self.location, spec)

    def existing(self, spec: TableSpec) -> Table:
        """Open a table, raising ``TableMissing`` if it does not exist."""
        table = self.table(spec)
        if not table.exists:
            raise TableMissing(f"there is no table {spec.name} in {self.location}")
        return table

    def named(self, name: str) -> Table:
        """Open an existing table by name, using its stored spec."""
        return self.table(self.existing(TableSpec(name, {})).stored_spec)

    def folder_names(self) -> list[str]:
        """List the names of all tables with a commit log, including dropped tables."""
        folder = Folder(self.spark, self.location)
        return (
            [
                name
                for name in folder.names()
                if folder.exists(f"{name}/{COMMITS_FOLDER}")
            ]
            if folder.exists("")
            else []
        )

    def declarations(self) -> list[TableSpec]:
        """List the stored specs of all existing tables."""
        tables = (self.table(TableSpec(name, {})) for name in self.folder_names())
        return [table.stored_spec for table in tables if table.exists]

    def ensure(self, spec: TableSpec) -> Table:
        """Open a table, creating an empty one if it does not exist."""
        table = self.table(spec)
        if not table.exists:
            table.create()
        return table

    def companion(self, owner: Table, spec: TableSpec) -> Table:
        """Open a companion table, whose appends are final only once ``owner.notes[spec.name]`` records their version.

        This makes a change to both tables atomic: unconfirmed appends from an interrupted job are rolled back here.
        """
        table = self.table(spec)
        confirmed_version = owner.notes.get(spec.name, 0)
        if table.exists and any(
            last > confirmed_version for _, last in table.paths.values()
        ):
            table.restore(confirmed_version)
        return self.ensure(spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the committed rows of a table."""
        return self.table(spec).read()

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back from storage."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def log(self, subfolder: str) -> CommitLog:
        """Open a commit log for small warehouse-level records that are not tied to a table."""
        return CommitLog(Folder(self.spark, self.location), subfolder)
