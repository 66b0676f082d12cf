"""File operations for publishing tables on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFileStore:
    """Access small files through the Hadoop FileSystem for ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._system.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def list_names(self, directory: str) -> list[str]:
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else ()
        )
        return [entry.getPath().getName() for entry in entries]

    def remove_root(self) -> None:
        self._system.delete(self._path(self.root), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_atomically(self, path: str, text: str, draft: str) -> None:
        """Write to the temporary path ``draft``, then rename it to ``path`` so readers never see a partial file."""
        stream = self._system.create(self._path(draft), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._system.mkdirs(self._path(path).getParent())
        if self.exists(path) or not self._system.rename(
            self._path(draft), self._path(path)
        ):
            raise FileExistsError(
                f"another writer published {path} first; run the job again"
            )
