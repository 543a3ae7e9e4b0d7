"""Small-file I/O and directory listing for Hadoop-compatible file systems."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a shared disk. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(str(path))
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        """Return whether `name` exists in this directory."""
        return self._fs.exists(self._path_of(self._path, name))

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding hidden entries."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._path_of(self._path, f"_{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._path_of(self._path, name)
        ):
            raise FileExistsError(f"{self._path.toString()}/{name}")


def list_files(spark: SparkSession, paths: Sequence[str]) -> list[tuple[str, int, int]]:
    """Recursively list the path, size and modification time of each data file in `paths`, without opening it."""
    if not paths:
        return []
    files_df = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    return sorted(
        map(
            tuple,
            files_df.selectExpr(
                "path", "length", "unix_millis(modificationTime)"
            ).collect(),
        )
    )
