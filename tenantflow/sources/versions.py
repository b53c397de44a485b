"""Tables whose content is switched as a whole by one small file.

A version lists the data folders that make up the table. Folders never change
once a version lists them; a new version is a new file ``_versions/<number>``
written after all its data, and the highest complete one is current. A job that
fails before that leaves the last version as it was, and readers of an older
version go on undisturbed. Two writers can't both take the same number: the
second one fails.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

VERSIONS = "_versions"


@dataclass(frozen=True)
class Version:
    """What a version holds, by kind: mostly folders, as paths below the table."""

    number: int = 0
    parts: dict[str, Any] = field(default_factory=dict)

    def next(self, **parts: Any) -> Version:
        """The version that follows, with the given kinds replaced."""
        return Version(self.number + 1, {**self.parts, **parts})


def file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and its file system."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, table: str) -> Version:
    """The newest complete version; number 0 for a table that doesn't exist yet."""
    folder, files = file_system(spark, f"{table}/{VERSIONS}")
    if not files.exists(folder):
        return Version()
    for status in sorted(files.listStatus(folder), key=lambda s: s.getPath().getName(), reverse=True):
        stream = files.open(status.getPath())
        try:
            described = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except ValueError:  # its writer stopped halfway
            continue
        finally:
            stream.close()
        return Version(int(status.getPath().getName()), described)
    return Version()


def publish(spark: SparkSession, table: str, version: Version) -> None:
    """Make ``version`` the current one."""
    path, files = file_system(spark, f"{table}/{VERSIONS}/{version.number:012d}")
    stream = files.create(path, False)
    try:
        stream.write(json.dumps(version.parts).encode())
    finally:
        stream.close()
