"""Where jobs keep their written tables.

Jobs that store results (clean corpora, quarantines, fold tables, score files)
write below one shared folder.  On a cluster that is the folder the cluster
names in ``spark.checkpoint.dir``; ``commentlab.output.dir`` overrides it.
Only a local session without either setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session."""
    for key in ("commentlab.output.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="commentlab-")
    return _LOCAL_FALLBACK[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping a folder that is already set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, so results of earlier runs stay readable."""
    return os.path.join(shared_dir(spark), "commentlab", name, uuid.uuid4().hex)


def state_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which a job that resumes keeps its state about one source.

    The state belongs to the source's files as they are: once one of them has
    another length or modification time, the job starts afresh.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime")
    version = files.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    return os.path.join(shared_dir(spark), "commentlab", name, f"source={version}")
