"""File operations that Spark's readers and writers do not provide.

These use the session's Hadoop FileSystem API, so they work with any storage Spark can read.
"""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """List sorted entry names, excluding hidden and marker files. Empty for a missing folder."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def entries(self, folder: str) -> dict[str, bool]:
        """Map each entry name, including hidden ones, to whether it is a directory."""
        if not self.exists(folder):
            raise FileNotFoundError(folder)
        statuses = self._fs.listStatus(self._path(folder))
        return {status.getPath().getName(): status.isDirectory() for status in statuses}

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. An existing target is never overwritten."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def new_folder(self, path: str) -> "OwnFolder":
        """Create a folder, failing if it exists. Only folders created this way can be deleted."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        return OwnFolder(path, self._fs, self._path(path))


class OwnFolder:
    """A folder created by the current run and therefore safe to delete."""

    def __init__(self, path: str, hadoop_fs, hadoop_path):
        self.path = path
        self._fs = hadoop_fs
        self._hadoop_path = hadoop_path

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)
