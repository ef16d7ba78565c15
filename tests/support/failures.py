"""Fault injection helpers that crash a job at commit time."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from tunehouse.storage.commits import CommitLog


class Crash(Exception):
    """Simulated crash of the whole application."""


@contextmanager
def crash_at_commit(table_name: str, once_committed: bool = False) -> Iterator[None]:
    """Raise ``Crash`` just before rows are committed to the table, or just after if ``once_committed`` is set."""
    original_commit = CommitLog.commit

    def crashing_commit(log: CommitLog, record: dict) -> None:
        is_target = record.get("paths") and record["spec"]["name"] == table_name
        if once_committed or not is_target:
            original_commit(log, record)
        if is_target:
            raise Crash(table_name)

    with patch.object(CommitLog, "commit", crashing_commit):
        yield
