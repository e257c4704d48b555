"""Hadoop FileSystem helpers that work on any storage Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def last_match(self) -> str | None:
        """Expand the path as a glob and return the name of the last match in sort order, if any."""
        matches = self._files.globStatus(self._path)
        return matches[-1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> str:
        """Create the directory if it is missing and return its fully qualified path."""
        self._files.mkdirs(self._path)
        return self._files.makeQualified(self._path).toString()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a new file by renaming a temporary one, so readers never see a partial write."""
        temp_file = Location(self._spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self.path} was written by another run")


class OwnedPath(Location):
    """A previously unused path owned by this run. The library only deletes these paths."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        super().__init__(spark, f"{parent}/{name}")
        self.name = name
        if self.exists():
            raise FileExistsError(f"{self.path} was written by another run")

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
