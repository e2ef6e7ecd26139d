"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or folder path in any form that Spark accepts (local path, ``hdfs://``, ``s3a://``, ...)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path(path)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, so that it resolves identically on every node."""
        return self._filesystem.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._filesystem.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is an existing folder."""
        return (
            self.exists() and self._filesystem.getFileStatus(self._path).isDirectory()
        )

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if the path is not an existing folder."""
        if not self.is_folder():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._path)
        )

    def row_groups(self) -> int:
        """Return the number of row groups in this Parquet file, which limits its read parallelism."""
        parquet = self._apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path, self._filesystem.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRowGroups().size()

    def create_text(self, text: str) -> None:
        """Create a small UTF-8 file. Fail if it already exists."""
        with closing(self._filesystem.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        with closing(self._filesystem.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._filesystem.mkdirs(self._path)

    def create_temporary_folder(self) -> None:
        """Create a folder that is deleted when the application exits. Fail if the path already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.create_folder()
        self._filesystem.deleteOnExit(self._path)
