"""A durable log of small JSON records, each committed atomically."""

import bisect
import json
import uuid

from tunehouse.storage.folders import Folder


class CommitConflict(RuntimeError):
    """Raised when another writer has committed since this writer last read the log."""


class CommitLog:
    """A log of records in a subfolder, versioned from 1 and read as of the time it was opened.

    Commits use optimistic concurrency: a record is written to a temporary file and renamed to its
    version number, so a stale writer fails instead of overwriting another writer's commit.
    """

    def __init__(self, folder: Folder, subfolder: str):
        self._folder = folder
        self._subfolder = subfolder
        self.version = self._last_version()
        self.latest = self.read(self.version)

    def read(self, version: int) -> dict:
        """Read the record for a version. Version 0 is the empty record before the first commit."""
        return (
            json.loads(self._folder.read_text(self._file(version))) if version else {}
        )

    def commit(self, record: dict) -> None:
        """Commit the record as the next version."""
        temp_path = f"{self._subfolder}/pending-{uuid.uuid4().hex}"
        self._folder.write_text(temp_path, json.dumps(record, indent=1))
        if not self._folder.rename_if_free(temp_path, self._file(self.version + 1)):
            raise CommitConflict(
                f"{self._folder.location} was changed by another writer"
            )
        self.version += 1
        self.latest = record

    def _file(self, version: int) -> str:
        return f"{self._subfolder}/{version:010d}.json"

    def _last_version(self) -> int:
        """Find the latest version by exponential search, since streaming jobs produce too many commits to list."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(self._file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
