"""Parquet tables on any Hadoop-compatible file system, with writes published through a commit log."""

from tunehouse.storage.commits import CommitConflict
from tunehouse.storage.spec import TableSpec
from tunehouse.storage.table import Draft, Table, TableExists, TableMissing
from tunehouse.storage.warehouse import Warehouse

__all__ = [
    "CommitConflict",
    "Draft",
    "Table",
    "TableExists",
    "TableMissing",
    "TableSpec",
    "Warehouse",
]
