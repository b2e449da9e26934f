"""Basic file operations for any file system that Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def holds(self, other: Location) -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other}/".startswith(f"{str(self).rstrip('/')}/")

    def names(self) -> list[str]:
        """Return sorted directory entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def for_overwrite(self) -> str:
        """Return the path for overwrite mode, raising if it contains anything but Spark output."""
        if not all(name.startswith("part-") or "=" in name for name in self.names()):
            raise FileExistsError(
                f"{self} is not an earlier output and will not be replaced"
            )
        return str(self)

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, raising if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Rename a completed file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(
                f"{target} exists already; is another run writing there?"
            )
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by the current run."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like :meth:`remove`, but deferred until the Spark application exits."""
        self._fs.deleteOnExit(self._path)
