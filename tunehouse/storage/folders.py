"""A minimal wrapper around the Hadoop FileSystem API for warehouse file operations."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(location))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(root).toString().rstrip("/")

    def path(self, relative_path: str) -> str:
        """Return the fully qualified path for a relative path."""
        return f"{self.location}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._resolve(relative_path))

    def names(self, relative_path: str = "") -> list[str]:
        """Return the sorted names of a subfolder's direct children. Intended for small listings."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(relative_path))
        )

    def data_files(self, relative_path: str) -> dict[str, int]:
        """Return sizes by path for a single file, or for the files Spark reads directly inside a subfolder."""
        if (status := self._fs.getFileStatus(self._resolve(relative_path))).isFile():
            return {relative_path: status.getLen()}
        sizes = {
            child.getPath().getName(): child.getLen()
            for child in self._fs.listStatus(status.getPath())
        }
        return {
            f"{relative_path}/{name}": sizes[name]
            for name in sorted(sizes)
            if name[0] not in "._"
        }

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._resolve(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._resolve(relative_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, source: str, target: str) -> bool:
        """Rename a file unless the target exists, and return whether the rename succeeded."""
        return not self.exists(target) and self._fs.rename(
            self._resolve(source), self._resolve(target)
        )

    def _resolve(self, relative_path: str):
        return self._hadoop_path(self.path(relative_path))
