"""Small-file I/O and renames on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. File names are relative to it.

    As with Spark's streaming checkpoints, ``rename`` and ``write`` are atomic if the file system's rename is atomic.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(path)
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(root).toString()
        if self.path.startswith("file:"):
            # Bypass checksums, since a file and its checksum file can't be renamed together atomically.
            self._system = self._system.getRawFileSystem()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._resolve(name))

    def names(self, pattern: str) -> list[str]:
        """List the base names of the paths matching a glob pattern, sorted by path."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._resolve(pattern)) or []
        ]

    def has_files(self) -> bool:
        """Return whether this path or glob contains a file visible to Spark, searching recursively.

        Files and directories whose names start with ``_`` or ``.`` are hidden.
        """
        for status in self._system.globStatus(self._new_path(self.path)) or []:
            parent = status.getPath().getParent().toString()
            files = self._system.listFiles(status.getPath(), True)
            while files.hasNext():
                parts = (
                    files.next().getPath().toString().removeprefix(parent).split("/")
                )
                if not any(part.startswith(("_", ".")) for part in parts):
                    return True
        return False

    def read(self, name: str) -> bytes:
        """Return the full contents of a small file."""
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Atomically create or overwrite a small file. Readers never see a partial write."""
        temp_path = self._resolve(f"_draft-{uuid.uuid4().hex}")
        target_path = self._resolve(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, target_path):
            jvm = self._spark._jvm
            rename_enum = getattr(
                self._spark._jvm, "org.apache.hadoop.fs.Options$Rename"
            )
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
                target_path.toUri(), self._system.getConf()
            )
            context.rename(temp_path, target_path, options)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a directory. The target must not already exist."""
        target_path = self._resolve(new_name)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._resolve(name), target_path
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def _resolve(self, name: str):
        return self._new_path(f"{self.path}/{name}")
