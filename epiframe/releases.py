"""Publish several tables together, so that readers see all of one release or all of the next.

Each release is written to a folder of its own::

    <output root>/<name>/data/<release>/<table>    the tables
    <output root>/<name>/committed/<number>~<release>    an empty file

The last step of a release creates its empty file, which happens entirely or
not at all on every file system.  Readers take the greatest number among these
files.  Until then they find the release before, also if the run dies at any
point; what a dead run wrote is in nobody's way and is never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from .session import delete_own_folder, output_root, run_token


def _listed(spark: SparkSession, folder: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


class Releases:
    """The releases called ``name`` under the session's output root, or those in the folder ``root``."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self._spark, self._root, self._own = spark, (root or f"{output_root(spark)}/{name}").rstrip("/"), []

    def _commits(self) -> list[str]:
        """``<number>~<release>`` of every committed release, oldest first."""
        return [c for c in _listed(self._spark, f"{self._root}/committed") if "~" in c and not c.startswith(".")]

    def current(self) -> str | None:
        """Folder of the newest complete release, or nothing if there is none."""
        commits = self._commits()
        return f"{self._root}/data/{commits[-1].split('~')[1]}" if commits else None

    def read(self, table: str) -> DataFrame:
        """A table of the newest release.  To read several tables of one release, take its folder from ``current`` once."""
        folder = self.current()
        if folder is None:
            raise FileNotFoundError(f"nothing was released under {self._root}")
        return self._spark.read.parquet(f"{folder}/{table}")

    def superseded(self) -> list[str]:
        """Folders that no new reader opens: older releases, and what is left of runs that died.

        A run that is still writing is listed as well.  They are left to the
        owner of the storage, who knows when the last reader is done.
        """
        current = self.current()
        folders = [f"{self._root}/data/{r}" for r in _listed(self._spark, f"{self._root}/data")]
        return [f for f in folders if f != current]

    @contextmanager
    def new(self, keep: int = 2) -> Iterator[str]:
        """Yield the folder of a new release, and let readers switch to it when the block ends without an error.

        Of the releases made through this object the last ``keep`` stay, so
        that a job which publishes again and again does not pile them up.
        """
        release = run_token()
        folder = f"{self._root}/data/{release}"
        try:
            yield folder
        except BaseException:
            delete_own_folder(self._spark, folder)
            raise
        commits = self._commits()
        number = int(commits[-1].split("~")[0]) + 1 if commits else 1
        marker = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._root}/committed/{number:012d}~{release}")
        marker.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
        self._own.append(folder)
        while len(self._own) > keep:
            delete_own_folder(self._spark, self._own.pop(0))
