"""Small-file operations on any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from contextlib import closing
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def is_hidden(name: str) -> bool:
    """Return whether Spark readers ignore this name as an in-progress or non-data file."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


class Folder:
    """A Hadoop FileSystem wrapper that resolves paths relative to a root folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._to_path(self.path).getFileSystem(hadoop_conf)

    def path_of(self, name: str) -> str:
        """Return the full path of an entry for use with Spark readers and writers."""
        return f"{self.path}/{name}" if name else self.path

    def qualified_path(self) -> str:
        """Return the folder's absolute path with its URI scheme, in the form Spark reports."""
        return self._system.makeQualified(self._locate("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        return self._system.getFileStatus(self._locate(name)).isFile()

    def entries(self, name: str = "") -> list[str]:
        """List a subfolder's non-hidden entries in sorted order; empty if it doesn't exist."""
        return sorted(entry for entry in self._statuses(name) if not is_hidden(entry))

    def hidden_entries(self, name: str = "") -> list[str]:
        """List the entries in a subfolder that Spark ignores, excluding empty files."""
        return [
            entry
            for entry, status in self._statuses(name).items()
            if is_hidden(entry) and (status.getLen() or status.isDirectory())
        ]

    def file_count(self, name: str) -> int:
        """Count the files under a subfolder recursively, including hidden files."""
        return self._system.getContentSummary(self._locate(name)).getFileCount()

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths of the entries that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._locate(pattern))
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def make(self, name: str = "") -> None:
        self._system.mkdirs(self._locate(name))

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        self._system.deleteOnExit(self._locate(name))
        return self.path_of(name)

    def move(self, source: str, target: str) -> None:
        """Rename an entry, raising `FileExistsError` if the target already exists."""
        if self.exists(target):
            raise FileExistsError(self.path_of(target))
        destination = self._locate(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._locate(source), destination):
            raise OSError(
                f"cannot move {self.path_of(source)} to {self.path_of(target)}"
            )

    def move_over(self, source: str, target: str) -> None:
        """Rename a file in a single operation, overwriting `target` if it exists.

        This is atomic on local file systems and HDFS: readers see the complete old or new file.
        """
        paths = self._locate(source), self._locate(target)
        if self._has_checksum_files():
            if not self._system.getRawFileSystem().rename(*paths):
                raise OSError(
                    f"cannot move {self.path_of(source)} to {self.path_of(target)}"
                )
            return
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = self._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        context_class = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(*paths, rename_options)

    def concatenate(self, name: str, header: bytes, sources: Iterable[str]) -> None:
        """Write `header` to a new file, then append each file in `sources` with a buffered copy."""
        # Bypass checksums: a sidecar checksum file can't be replaced atomically with its data file.
        fs = (
            self._system.getRawFileSystem()
            if self._has_checksum_files()
            else self._system
        )
        copy_bytes = getattr(self._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with closing(fs.create(self._locate(name), False)) as output_stream:
            output_stream.write(header)
            for source in sources:
                with closing(self._system.open(self._locate(source))) as input_stream:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode("utf-8"))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file by renaming a temporary one, so readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._system.create(self._locate(temp_name), False)) as stream:
            stream.write(content)
        self.move(temp_name, name)

    def write_json(self, name: str, value: Any) -> None:
        self.write_text(name, json.dumps(value) + "\n")

    def read_json(self, name: str) -> Any:
        """Read a single-line JSON file written by `write_json`."""
        with closing(self._system.open(self._locate(name))) as stream:
            reader = getattr(self._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
            return json.loads(
                getattr(self._jvm, "java.io.BufferedReader")(reader).readLine()
            )

    def _has_checksum_files(self) -> bool:
        class_name = "org.apache.hadoop.fs.ChecksumFileSystem"
        return is_instance_of(self._gateway, self._system, class_name)

    def _statuses(self, name: str) -> dict[str, Any]:
        statuses = (
            self._system.listStatus(self._locate(name)) if self.exists(name) else []
        )
        return {status.getPath().getName(): status for status in statuses}

    def _locate(self, name: str) -> Any:
        return self._to_path(self.path_of(name))
