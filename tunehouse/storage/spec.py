"""Table definitions: schema, constraints and file layout."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSpec:
    """A table definition, analogous to a ``CREATE TABLE`` statement.

    Attributes:
        name: Table name, also used as its directory name.
        columns: Column names and their Spark SQL types, in order.
        required: Non-nullable columns. A null in any of them fails the write.
        sort_key: Column that the stored rows are sorted by.
        sort_per_file: Sort within each file instead of globally, which avoids a shuffle.
        distribution_key: Column used to hash-distribute rows across files in :mod:`tunehouse.plans.layout`.
        identity: Generated column that numbers the rows from 0.
        partition_by: Non-null partition column, with one directory per value. May be a hidden column.
        hidden: Additional stored columns that are only returned on request. Null if omitted from a write.
        computed: SQL expressions over the declared columns, used to populate hidden columns on every write.
    """

    name: str
    columns: Mapping[str, str]
    required: Sequence[str] = ()
    sort_key: str | None = None
    sort_per_file: bool = False
    distribution_key: str | None = None
    identity: str | None = None
    partition_by: str | None = None
    hidden: Mapping[str, str] = field(default_factory=dict)
    computed: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def content(self) -> list[str]:
        """The columns used to compare rows for equality: all except the identity column."""
        return [name for name in self.columns if name != self.identity]

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer recognizes as empty."""
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.columns.items()
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)
