"""A Parquet table with atomic commits.

Spark writes every batch of rows to a new folder, and a small commit record then lists the paths
that make up the table::

    <warehouse>/<table>/write=<id>/[by_<partition>=<value>/]part-*.parquet
    <warehouse>/<table>/_commits/<version>.json

Readers see committed paths only, so a job that fails midway leaves the table unchanged. Files are
never overwritten or deleted: replacing or dropping only removes references to them, so in-flight
reads are unaffected. :meth:`Table.unused_paths` lists the paths a retention job may delete.
"""

import math
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, spark_partition_id
from pyspark.sql.types import StructType

from tunehouse.session import run_concurrently, small_tasks, compute_task_count
from tunehouse.storage.commits import CommitLog
from tunehouse.storage.folders import Folder
from tunehouse.storage.spec import TableSpec

COMMITS_FOLDER = "_commits"

_WRITE_PREFIX = "write="
# Rewritten files store the version that added each row, so incremental reads still work after a rewrite.
_ADDED_IN = "_added_in"
_ROWS_PER_SORT = 1_000_000
# A row group is never split across tasks, so a large file needs several to keep read tasks small.
_SMALL_ROW_GROUPS = {"parquet.block.size": 16 << 20}


class TableExists(RuntimeError):
    """Raised when creating a table that already exists."""


class TableMissing(RuntimeError):
    """Raised when accessing a table that was never created or has been dropped."""


@dataclass(frozen=True)
class Draft:
    """An uncommitted write in a table's folder, with the metadata (``notes``) to commit alongside it."""

    folders: Sequence[str]
    schema: StructType
    notes: Mapping = field(default_factory=dict)


class Table:
    """A snapshot of a warehouse table, taken when opened and updated by commits made through this object.

    Methods that commit accept keyword metadata (``notes``), which is committed atomically with the rows and
    kept until overwritten. Jobs record their progress there, so progress and data stay consistent.
    """

    def __init__(self, spark: SparkSession, warehouse_location: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, f"{warehouse_location}/{spec.name}")
        self._log = CommitLog(self._folder, COMMITS_FOLDER)

    @property
    def exists(self) -> bool:
        """Whether the table has been created and not dropped since."""
        return bool(self._log.latest)

    @property
    def version(self) -> int:
        """The version number of the latest commit."""
        return self._log.version

    @property
    def begun_in(self) -> int:
        """The version at which the table was last created or overwritten, in full or by partition."""
        return self._current()["begun_in"]

    @property
    def notes(self) -> dict:
        """The commit metadata accumulated since the table was created."""
        return self._log.latest.get("notes", {})

    @property
    def stored_spec(self) -> TableSpec:
        """The table spec recorded in the commit log."""
        return TableSpec(**self._current()["spec"])

    @property
    def paths(self) -> dict[str, list[int]]:
        """The relative paths of committed folders and files, mapped to the first and last version of their rows."""
        return self._current()["paths"]

    def files(self) -> dict[str, int]:
        """Return the committed data files with their sizes in bytes."""
        return {
            file: size
            for path in self.paths
            for file, size in self._folder.data_files(path).items()
        }

    def partition_of(self, path: str) -> str:
        """Return a committed path's partition value as a string, which is empty for an unpartitioned table."""
        return (
            _parse_partition_value(path, self.spec.partition_by)
            if self.spec.partition_by
            else ""
        )

    def create(self, **notes) -> None:
        """Create an empty table."""
        if self.exists:
            raise TableExists(f"table {self.spec.name} exists already")
        self._commit({}, notes, begins=True)

    def drop(self) -> None:
        """Drop the table if it exists."""
        if self.exists:
            self._log.commit({})

    def read(
        self, partitions: Iterable | None = None, hidden: bool = False
    ) -> DataFrame:
        """Read the committed rows, optionally pruning to ``partitions`` before listing files."""
        return self._scan(self._paths_in(partitions), self._columns(hidden))

    def split_at(
        self, version: int, partitions: Iterable | None = None, hidden: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows added up to and including ``version``, and the rows added after it."""
        if version < self.begun_in and self._log.read(version).get("paths"):
            raise RuntimeError(
                f"table {self.spec.name} was replaced after version {version}"
            )
        paths = self._paths_in(partitions)
        columns = {**self._columns(hidden), _ADDED_IN: "int"}
        earlier_df = self._scan(
            [path for path, (first, _) in paths.items() if first <= version], columns
        )
        later_df = self._scan(
            [path for path, (_, last) in paths.items() if last > version], columns
        )
        return (
            earlier_df.filter(f"{_ADDED_IN} IS NULL OR {_ADDED_IN} <= {version}").drop(
                _ADDED_IN
            ),
            later_df.filter(f"{_ADDED_IN} IS NULL OR {_ADDED_IN} > {version}").drop(
                _ADDED_IN
            ),
        )

    def read_placed(self, paths: Collection[str] | None = None) -> DataFrame:
        """Read some or all committed paths, including hidden columns and each row's ``_file`` and ``_row`` index."""
        paths = self.paths if paths is None else paths
        columns = {**self._columns(hidden=True), _ADDED_IN: "int"}
        if not paths:
            return self._scan([], {**columns, "_file": "string", "_row": "bigint"})
        file_expr = f"'{_WRITE_PREFIX}' || substring_index(_metadata.file_path, '/{_WRITE_PREFIX}', -1) AS _file"
        return self._scan(paths, columns, file_expr, "_metadata.row_index AS _row")

    def read_for_rewrite(self, files: Collection[str]) -> DataFrame:
        """Read files like :meth:`read_placed`, filling in each row's original version so it survives :meth:`swap`."""
        versions = pa.array([self._versions_of(file)[0] for file in files], pa.int32())
        file_versions_df = self.spark.createDataFrame(
            pa.table({"_file": list(files), "_version": versions})
        )
        versioned_df = self.read_placed(files).join(
            broadcast(file_versions_df), "_file"
        )
        return versioned_df.withColumn(_ADDED_IN, coalesce(_ADDED_IN, "_version")).drop(
            "_version"
        )

    def write(self, rows: DataFrame, arranged: bool = False) -> Draft:
        """Write rows in the layout defined by the spec, without committing them.

        A null in a required column fails the write. Columns beyond the declared and hidden ones are
        kept for :meth:`preview`, but are not part of the table. Set ``arranged`` when each
        partition of ``rows`` is already sorted and should be written as one file.
        """
        rows = self._completed(rows)
        return Draft(
            self._write_files(
                rows if arranged else _apply_write_layout(rows, self.spec)
            ),
            rows.schema,
        )

    def rewrite(self, rows: DataFrame, file_row_counts: Mapping[str, int]) -> Draft:
        """Write the rows retained from :meth:`read_for_rewrite` as a draft, given each file's original row count.

        The files of a sorted write are already range-partitioned by the sort key. Repartitioning by original
        row position avoids evaluating the rows twice more to count them and sample new range boundaries.
        """
        if self.spec.partition_by or self.spec.sort_per_file or not self.spec.sort_key:
            return self.write(rows.drop("_file", "_row"))
        files = sorted(file_row_counts)
        *offsets, total_rows = accumulate(
            (file_row_counts[file] for file in files), initial=0
        )
        offsets_df = self.spark.createDataFrame(
            pa.table({"_file": files, "_first": offsets})
        )
        num_tasks = compute_task_count(self.spark, total_rows, _ROWS_PER_SORT)
        task_id = F.expr(
            f"int((_first + _row) div {math.ceil(total_rows / num_tasks)})"
        )
        assigned_df = (
            rows.join(broadcast(offsets_df), "_file")
            .withColumn("_task", task_id)
            .drop("_file", "_row", "_first")
        )
        partitioned_df = assigned_df.repartitionById(num_tasks, "_task").drop("_task")
        return self.write(
            partitioned_df.sortWithinPartitions(self.spec.sort_key), arranged=True
        )

    def write_shares(
        self, shards: Sequence[tuple[str, AbstractContextManager[DataFrame]]]
    ) -> Draft:
        """Write several presorted DataFrames as concurrent jobs under one folder, returning a single draft.

        Each shard pairs a partition value, as returned by :meth:`partition_of`, with a context manager that provides
        rows of that partition during the write. They go directly to the partition's folder without another sort.
        """
        root = _generate_write_folder_name()

        def write_shard(
            index: int, partition: str, source: AbstractContextManager[DataFrame]
        ) -> Draft:
            with source as rows:
                rows = self._completed(rows)
                folders = self._write_files(
                    rows,
                    folder=f"{root}/share={index}",
                    partition=partition,
                    **_SMALL_ROW_GROUPS,
                )
                return Draft(folders, rows.schema)

        jobs = [
            partial(write_shard, index, *shard) for index, shard in enumerate(shards)
        ]
        drafts = run_concurrently(
            self.spark, jobs, at_most=self.spark.sparkContext.defaultParallelism
        )
        return Draft(
            [folder for draft in drafts for folder in draft.folders], drafts[0].schema
        )

    def write_screened(
        self, rows: DataFrame, rejected_column: str
    ) -> tuple[Draft, DataFrame]:
        """Split ``rows`` by a boolean column in one pass, returning a draft of valid rows and the rejected rows."""
        rows = rows.selectExpr(
            "*",
            *[
                f"IF({rejected_column}, NULL, {sql}) AS {name}"
                for name, sql in self.spec.computed.items()
            ],
        )
        folders = self._write_files(
            _apply_write_layout(rows, self.spec, rejected_column), rejected_column
        )
        schema = rows.drop(rejected_column, *self.spec.computed).schema
        valid_paths, rejected_paths = (
            [
                path
                for path in folders
                if _parse_partition_value(path, rejected_column) == flag
            ]
            for flag in ("false", "true")
        )
        return Draft(valid_paths, schema), self.preview(Draft(rejected_paths, schema))

    def preview(self, draft: Draft) -> DataFrame:
        """Read back a draft's rows with all the columns that were written."""
        return self._scan(
            draft.folders,
            {field.name: field.dataType.simpleString() for field in draft.schema},
        )

    def note(self, **notes) -> None:
        """Commit metadata without changing any data."""
        self._commit(self.paths, notes)

    def append(self, rows: DataFrame | Draft, **notes) -> None:
        """Append rows and commit them."""
        self._add(rows, self.paths, notes)

    def replace(self, rows: DataFrame | Draft, **notes) -> None:
        """Overwrite the table with ``rows``, creating it if necessary."""
        self._add(rows, {}, notes, begins=True)

    def replace_partitions(
        self, rows: DataFrame | Draft, also_clear: Iterable = (), **notes
    ) -> None:
        """Overwrite the partitions present in ``rows``, clear those in ``also_clear``, and keep the rest."""
        current_paths = self.paths
        draft = self._drafted(rows)
        overwritten = {*map(self.partition_of, draft.folders), *map(str, also_clear)}
        retained_paths = {
            path: versions
            for path, versions in current_paths.items()
            if self.partition_of(path) not in overwritten
        }
        self._add(draft, retained_paths, notes, begins=True)

    def swap(self, old_paths: Collection[str], draft: Draft, **notes) -> None:
        """Replace committed folders or files with rewritten rows, which incremental reads do not treat as new."""
        current_paths, old_paths = dict(self.paths), set(old_paths)
        for folder in {_parent(path) for path in old_paths} & current_paths.keys():
            current_paths |= dict.fromkeys(
                self._folder.data_files(folder), current_paths.pop(folder)
            )
        versions = [
            version for path in old_paths for version in self._versions_of(path)
        ]
        new_paths = dict.fromkeys(draft.folders, [min(versions), max(versions)])
        self._commit(
            {
                path: span
                for path, span in current_paths.items()
                if path not in old_paths
            }
            | new_paths,
            notes,
        )

    def restore(self, version: int) -> None:
        """Roll back to an earlier version by recommitting its paths and metadata."""
        self._log.commit(self._log.read(version))

    def unused_paths(self) -> list[str]:
        """List the folders and files the table does not reference: replaced, dropped or uncommitted."""
        referenced_paths = set(self._log.latest.get("paths", ()))
        ancestor_paths = {
            path[: slash.start()]
            for path in referenced_paths
            for slash in re.finditer("/", path)
        }

        def find_unreferenced(paths: Iterable[str]) -> Iterator[str]:
            for path in paths:
                if path in ancestor_paths:
                    yield from find_unreferenced(
                        f"{path}/{name}"
                        for name in self._folder.names(path)
                        if name[0] != "_"
                    )
                elif path not in referenced_paths:
                    yield self._folder.path(path)

        names = self._folder.names() if self._folder.exists("") else []
        return list(
            find_unreferenced(name for name in names if name.startswith(_WRITE_PREFIX))
        )

    def _current(self) -> dict:
        if not self.exists:
            raise TableMissing(f"there is no table at {self._folder.location}")
        return self._log.latest

    def _add(
        self,
        rows: DataFrame | Draft,
        retained_paths: dict,
        notes: dict,
        begins: bool = False,
    ) -> None:
        draft = self._drafted(rows)
        self._commit(
            retained_paths | dict.fromkeys(draft.folders, [self.version + 1] * 2),
            {**draft.notes, **notes},
            begins,
        )

    def _commit(self, paths: dict, notes: dict, begins: bool = False) -> None:
        base_version = self.version + 1 if begins else self.begun_in
        self._log.commit(
            {
                "spec": asdict(self.spec),
                "begun_in": base_version,
                "paths": paths,
                "notes": self.notes | notes,
            }
        )

    def _drafted(self, rows: DataFrame | Draft) -> Draft:
        return rows if isinstance(rows, Draft) else self.write(rows)

    def _columns(self, hidden: bool) -> dict[str, str]:
        return {**self.spec.columns, **(self.spec.hidden if hidden else {})}

    def _paths_in(self, partitions: Iterable | None) -> dict[str, list[int]]:
        if partitions is None:
            return self.paths
        partition_values = set(map(str, partitions))
        return {
            path: versions
            for path, versions in self.paths.items()
            if self.partition_of(path) in partition_values
        }

    def _versions_of(self, path: str) -> list[int]:
        return self.paths.get(path) or self.paths[_parent(path)]

    def _completed(self, rows: DataFrame) -> DataFrame:
        def cast_and_validate(name: str, data_type: str) -> str:
            expr = f"CAST(`{name}` AS {data_type})"
            if name in self.spec.required:
                expr = f"coalesce({expr}, raise_error('required column {self.spec.name}.{name} is null'))"
            return expr

        exprs = {
            name: cast_and_validate(name, data_type)
            for name, data_type in self.spec.columns.items()
        } | dict(self.spec.computed)
        exprs |= {name: f"`{name}`" for name in rows.columns if name not in exprs}
        return rows.selectExpr(*[f"{expr} AS `{name}`" for name, expr in exprs.items()])

    def _scan(
        self, paths: Collection[str], columns: Mapping[str, str], *extra_exprs: str
    ) -> DataFrame:
        read_spec = TableSpec(self.spec.name, columns)
        if not paths:
            return read_spec.empty(self.spark)
        # Partition values are also stored in the files, so partition discovery is unnecessary.
        reader = self.spark.read.schema(read_spec.ddl).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*map(self._folder.path, paths)).selectExpr(
            *[f"`{name}`" for name in columns], *extra_exprs
        )

    def _write_files(
        self,
        rows: DataFrame,
        *flag_columns: str,
        folder: str | None = None,
        partition: str = "",
        **options,
    ) -> list[str]:
        folders, partition_columns = [folder or _generate_write_folder_name()], list(
            flag_columns
        )
        if partition:
            folders = [f"{folders[0]}/{_get_partition_column(self.spec)}={partition}"]
        elif self.spec.partition_by:
            partition_columns.append(_get_partition_column(self.spec))
            rows = rows.withColumn(partition_columns[-1], col(self.spec.partition_by))
            rows = rows.sortWithinPartitions(
                *partition_columns, *filter(None, [self.spec.sort_key])
            )
        with small_tasks(rows.sparkSession) if self.spec.sort_key else nullcontext():
            rows.write.options(**options).parquet(
                self._folder.path(folders[0]), partitionBy=partition_columns or None
            )
        for column in partition_columns:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self._folder.names(parent)
                if name.startswith(column)
            ]
        return folders


def _generate_write_folder_name() -> str:
    return _WRITE_PREFIX + "w" + uuid.uuid4().hex


def _parent(path: str) -> str:
    return path.rpartition("/")[0]


def _get_partition_column(spec: TableSpec) -> str:
    return f"by_{spec.partition_by}"


def _parse_partition_value(path: str, column: str) -> str:
    return re.search(f"{column}=([^/]*)", path)[1]


def _apply_write_layout(
    rows: DataFrame, spec: TableSpec, *flag_columns: str
) -> DataFrame:
    """Partition and sort rows for writing, without sending a skewed key to a single task."""
    if spec.partition_by:
        # A rebalance colocates equal values, but splits partitions that are too large for one file.
        return rows if spec.sort_per_file else rows.hint("rebalance", spec.partition_by)
    if not spec.sort_key:
        return rows
    if spec.sort_per_file:
        return rows.sortWithinPartitions(*flag_columns, spec.sort_key)
    # Salting with the source partition ID lets a range boundary fall between equal keys and,
    # unlike a random salt, is deterministic across task retries.
    salted_df = rows.withColumn("_source", spark_partition_id())
    sort_columns = [*flag_columns, spec.sort_key, "_source"]
    if (row_count := rows.count()) <= _ROWS_PER_SORT:
        return salted_df.orderBy(*sort_columns).drop("_source")
    # Set the partition count explicitly: AQE coalesces by compressed size, and duplicates compress to almost nothing.
    partitioned_df = salted_df.repartitionByRange(
        compute_task_count(rows.sparkSession, row_count, _ROWS_PER_SORT), *sort_columns
    )
    return partitioned_df.sortWithinPartitions(*sort_columns).drop("_source")
