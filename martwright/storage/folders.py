"""File utilities for any file system accessible to Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.dates import utc_now


def generate_folder_name() -> str:
    """Generate a unique folder name that sorts chronologically."""
    return f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``url`` of every input file, including empty files, directly from Spark's file index."""
    spark = df.sparkSession
    urls = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    jvm_dataset = spark._jsparkSession.createDataset(
        urls, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(jvm_dataset.toDF(), spark).toDF("url")


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed through Hadoop's ``FileSystem`` API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._to_path(self.path))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, name: str, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` from the start of a file, decompressing it based on its extension."""
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._files.getConf()
        )
        codec = codec_factory.getCodec(self._child(name))
        stream = self._files.open(self._child(name))
        stream = codec.createInputStream(stream) if codec else stream
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_path = self._child(f"_draft-{generate_folder_name()}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"{self.path}/{name} was written by another job in the meantime"
            )

    def temporary_child(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted when the application exits."""
        name = f"{prefix}-{generate_folder_name()}"
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def child_for_block(self, prefix: str) -> Iterator[str]:
        """Create a temporary subfolder that is deleted when the ``with`` block exits."""
        path = self.temporary_child(prefix)
        try:
            yield path
        finally:
            self._files.delete(self._to_path(path), True)
            self._files.cancelDeleteOnExit(self._to_path(path))

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")
