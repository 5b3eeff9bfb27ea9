"""Access to the input tables of a data folder and to the job's working folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<name>.parquet``) of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def workspace(spark: SparkSession) -> str:
    """The shared folder for tables written by jobs: the session's checkpoint folder.

    When the session names none and runs in local mode, a fresh local folder is
    created and set as checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="biotope-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job inside the workspace."""
    return f"{workspace(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder of a stored table that belongs to a data folder. It is the same in every run and
    session that uses the same ``spark.checkpoint.dir``, so each run replaces the table of the one before."""
    base = spark.conf.get("spark.checkpoint.dir", None) or workspace(spark)
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/tables/{key}/{name}"


def table_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """A short text that changes whenever the files of a table do (paths, sizes or times)."""
    files = read_table(spark, data_dir, name).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    n, total = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha256(f"{n} {total}".encode()).hexdigest()[:16]


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path, through the session's configuration."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: write a side file, then rename it over the old
    one, so that on HDFS readers find either the old or the new text at any time."""
    fs, p = hadoop_fs(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    tmp = hadoop.Path(p.getParent(), "." + p.getName() + "." + uuid.uuid4().hex)
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration()).rename(tmp, p, options)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark._jvm
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, its lineage cut there, so a
    lost executor recomputes from the stored rows; the folder is resolved first."""
    workspace(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again. The planner knows the size of its files, and sends it to
    every task only if that is small."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
