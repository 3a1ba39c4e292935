"""Session helpers: the shared work folder and run folders.

Jobs that write (sinks, stream checkpoints, lineage cuts) put their files under
the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
folder must be shared storage, so it is read from the session and never
invented.  Only a local-mode session without the setting gets a private
temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared work folder of this session, as a path or URI."""
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; a cluster job needs a shared folder for "
            "its checkpoints and written tables"
        )
    local = tempfile.mkdtemp(prefix="tidepool-")
    spark.conf.set(CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work folder.

    Every run gets its own folder, so reruns never read or clobber the files of
    an earlier run.
    """
    base = work_dir(spark)
    path = f"{base}/tidepool/{job}/{uuid.uuid4().hex}"
    make_folder(spark, path)
    return path


def table_path(tables_dir: str, name: str) -> str:
    """Location of one landed table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on the cluster file system (empty if absent)."""
    hpath, fs = _filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def modification_time(spark: SparkSession, path: str) -> int:
    hpath, fs = _filesystem(spark, path)
    return int(fs.getFileStatus(hpath).getModificationTime())


def make_folder(spark: SparkSession, path: str) -> None:
    hpath, fs = _filesystem(spark, path)
    fs.mkdirs(hpath)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that is complete as soon as it can be seen."""
    target, fs = _filesystem(spark, path)
    unseen, _ = _filesystem(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    out = fs.create(unseen, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(target) or not fs.rename(unseen, target):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    hpath, fs = _filesystem(spark, path)
    source = fs.open(hpath)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def move_folder(spark: SparkSession, path: str, to: str) -> None:
    """Move a folder that this run has made; one that is not there (an empty slice) is left out."""
    source, fs = _filesystem(spark, path)
    target, _ = _filesystem(spark, to)
    if fs.exists(source):
        fs.mkdirs(target.getParent())
        fs.rename(source, target)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has made with :func:`run_dir`."""
    hpath, fs = _filesystem(spark, path)
    fs.delete(hpath, True)
