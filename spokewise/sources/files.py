"""Small-file access through the Hadoop FileSystem API, so that any path Spark can read is supported."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including the scheme and authority that Spark would use."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(path)
        )

    def move(self, folder: str, target: str) -> None:
        """Move ``folder`` to ``target``, which must not already exist."""
        source = self._path(folder)
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if self._system.exists(destination) or not self._system.rename(
            source, destination
        ):
            raise OSError(f"{folder} could not be moved to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str, staging_path: str) -> None:
        """Atomically create ``path`` by renaming a staging file. Raises ``FileExistsError`` if it already exists."""
        staged = self._path(staging_path)
        target = self._path(path)
        stream = self._system.create(staged, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(staged, target):
            raise FileExistsError(f"{path} was published by another writer")
