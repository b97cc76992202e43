"""Session helpers: building a session and finding a shared work folder.

Jobs that write tables (exports, staging, quarantine, layouts, checkpoints)
write below the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared by all executors, so a lost executor never loses a written
table.  Only in local mode may the setting be missing: a fresh temporary folder
is then registered as the checkpoint folder.  On a cluster that is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shopscope") -> SparkSession:
    """Return a session tuned for these jobs (adaptive execution on, UI off).

    On a cluster, pass the cluster master and size ``shuffle_partitions`` to
    about two to three times the executor cores; adaptive execution coalesces
    small partitions and splits skewed ones at run time.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="shopscope-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/shopscope-work/{purpose}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path class, its file system for ``path`` and the path itself."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make, make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system (local, HDFS, object store)."""
    _, fs, jpath = _file_system(spark, path)
    return bool(fs.exists(jpath))


def publish_text_file(spark: SparkSession, folder: str, text: str) -> None:
    """Add the next numbered file to ``folder``; it appears complete or not at all.

    If another run published at the same time, this one fails instead of hiding it.
    """
    make, fs, jfolder = _file_system(spark, folder)
    fs.mkdirs(jfolder)
    number = max([int(n) for n in _numbered(fs, jfolder)], default=0) + 1
    draft = make(jfolder, f".draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    target = make(jfolder, f"{number:012d}")
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"{target} was published by another run")


def latest_text_file(spark: SparkSession, folder: str) -> str | None:
    """The text of the highest numbered file in ``folder``; None if there is none."""
    make, fs, jfolder = _file_system(spark, folder)
    names = _numbered(fs, jfolder) if fs.exists(jfolder) else []
    if not names:
        return None
    stream = fs.open(make(jfolder, max(names)))
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def _numbered(fs, folder) -> list[str]:
    return [n for n in (status.getPath().getName() for status in fs.listStatus(folder)) if n.isdigit()]
