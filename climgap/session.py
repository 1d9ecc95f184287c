"""Session helpers: the shared work folder and file-system checks.

Jobs that save intermediate tables or reports write them under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
The library never picks a machine-local folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for saved tables, from the session's checkpoint setting."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{_CHECKPOINT_KEY} is not set; point it at a folder all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the work root for one run of a job."""
    return f"{work_root(spark)}/climgap/{label}-{uuid.uuid4().hex}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def changed_at(spark: SparkSession, path: str) -> int | None:
    """When a file was last changed, in milliseconds; None if it does not exist."""
    fs, p = _fs_and_path(spark, path)
    return int(fs.getFileStatus(p).getModificationTime()) if fs.exists(p) else None


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder``; empty if it does not exist."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def file_state(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> str:
    """Name, size and time of change of every file of some Parquet tables, a line each."""
    lines = []
    for table in tables:
        fs, p = _fs_and_path(spark, f"{folder}/{table}.parquet")
        for s in fs.listStatus(p):
            lines.append(f"{table} {s.getPath().getName()} {s.getLen()} {s.getModificationTime()}")
    return "\n".join(sorted(lines))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically enough for bookkeeping (create, then close)."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a path this library created earlier in the same run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
