"""Where jobs write their intermediate tables, models and reports.

Jobs write into the shared folder the cluster names in
``spark.checkpoint.dir``.  When the session names none (a local session in
tests, say), a fresh folder is made for local masters and the session's
warehouse folder is used otherwise; the choice is then set as the
checkpoint folder so that ``DataFrame.checkpoint`` uses it too.

Nothing here deletes or overwrites: every write goes to a folder no one
has used (``attempt_dir``), and progress is an append-only journal of
small JSON entries whose latest entry is the current one.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the session's shared work folder, setting one if none is set."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="autolot-")
    else:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/autolot-work"
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under the work root, for one job run."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def attempt_dir(prefix: str) -> str:
    """A fresh folder under ``prefix`` for one write attempt."""
    return f"{prefix.rstrip('/')}/attempt-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, asked through Hadoop's file system."""
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file; an existing file is an error, never replaced."""
    hpath, fs = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file; None when absent."""
    if not path_exists(spark, path):
        return None
    hpath, fs = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    if not path_exists(spark, folder):
        return []
    hpath, fs = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))


class ConflictError(RuntimeError):
    """Another run has changed a folder since this run began; nothing was changed by this one."""


class Journal:
    """Append-only JSON entries in a folder; the latest whole entry is the current value."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _names(self) -> list[str]:
        return [n for n in list_names(self.spark, self.folder) if n.endswith(".json")]

    def head(self) -> tuple[int, dict | None]:
        """Number and value of the current entry; 0 and None without one.

        An entry that was cut off by a crash, or is just being written, doesn't count.
        """
        for name in reversed(self._names()):
            try:
                return int(name.split(".")[0]), json.loads(read_text(self.spark, f"{self.folder}/{name}"))
            except ValueError:
                continue
        return 0, None

    def latest(self) -> dict | None:
        return self.head()[1]

    def append(self, value: dict, after: int | None = None) -> None:
        """Make ``value`` the current entry.

        With ``after``, the number of the entry that ``value`` builds on, only one
        of several runs that began from it can append; the others get a
        ``ConflictError``.
        """
        if after is not None and self.head()[0] != after:
            raise ConflictError(f"{self.folder} has changed since entry {after}")
        names = self._names()
        number = int(names[-1].split(".")[0]) + 1 if names else 1
        path = f"{self.folder}/{number:012d}.json"
        try:
            write_text(self.spark, path, json.dumps(value))
        except Py4JJavaError as error:
            if after is not None and path_exists(self.spark, path):
                raise ConflictError(f"{self.folder} was changed at the same time") from error
            raise
