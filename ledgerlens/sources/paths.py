"""Path utilities for any file system that Spark is configured to access."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"
_TEXT_CLASS = "org.apache.hadoop.io.Text"
_CODECS_CLASS = "org.apache.hadoop.io.compress.CompressionCodecFactory"
_LINE_READER_CLASS = "org.apache.hadoop.util.LineReader"


class StoragePath:
    """A thin wrapper around Hadoop's ``FileSystem`` API for file and directory operations."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.path = getattr(spark._jvm, _PATH_CLASS)(location)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self.file_system.getContentSummary(self.path).getLength()

    def child_names(self) -> list[str]:
        """Return the names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self.file_system.listStatus(self.path)
        ]

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the qualified path and size of each file at or under this path."""
        pending = [self.path]
        while pending:
            for status in self.file_system.listStatus(pending.pop()):
                if status.isDirectory():
                    pending.append(status.getPath())
                else:
                    yield status.getPath().toString(), status.getLen()

    def first_line(self, max_bytes: int = 1 << 20) -> bytes:
        """Read the first line of this file, decompressing it if needed."""
        jvm = self._spark._jvm
        codec = getattr(jvm, _CODECS_CLASS)(self.file_system.getConf()).getCodec(
            self.path
        )
        stream = self.file_system.open(self.path)
        line = getattr(jvm, _TEXT_CLASS)()
        try:
            stream = codec.createInputStream(stream) if codec else stream
            getattr(jvm, _LINE_READER_CLASS)(stream).readLine(
                line, max_bytes, max_bytes
            )
        finally:
            stream.close()
        return bytes(line.copyBytes())

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.path)

    def move_to(self, destination: str) -> None:
        target = StoragePath(self._spark, destination).path
        self.file_system.mkdirs(target.getParent())
        if not self.file_system.rename(self.path, target):
            raise OSError(f"Could not move {self.path.toString()} to {destination}")
