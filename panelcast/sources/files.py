"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on HDFS, an object store or a local disk, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._make_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, for use with other libraries."""
        return (
            self._fs.makeQualified(self._make_path(self.path)).toUri().toASCIIString()
        )

    @property
    def absolute(self) -> str:
        """The fully qualified, unescaped path, for use in SQL statements."""
        return self._fs.makeQualified(self._make_path(self.path)).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._make_path(self / name))

    def entries(self, subfolder: str = "") -> list[str]:
        """Return the sorted names in this folder or a subfolder, excluding those Spark ignores."""
        if not self.has(subfolder):
            return []
        statuses = self._fs.listStatus(self._make_path(self / subfolder))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def subfolders(self) -> list[str]:
        names = self.entries()
        return [
            name for name in names if self._fs.isDirectory(self._make_path(self / name))
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._make_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._make_path(self / f"{name}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._make_path(self / name)):
            raise OSError(f"could not create {self / name}")


def read_first_bytes(spark: SparkSession, uri: str, size: int) -> bytes:
    """Read the first `size` bytes of a `DataFrame.inputFiles` URI, decompressing if needed."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(uri))
    codec_factory = getattr(
        jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf)
    stream = path.getFileSystem(hadoop_conf).open(path)
    try:
        if codec := codec_factory.getCodec(path):
            stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()
