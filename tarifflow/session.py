"""Where jobs keep checkpoints and stored tables.

On a cluster ``spark.checkpoint.dir`` names a shared folder; it is read from
the session and used as is.  Only when it is unset (a local session) does the
library create one of its own.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark import RDD
from pyspark.sql import SparkSession

STORE_CONF = "spark.tarifflow.store.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(conf)
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not re.match(r"local($|\[)", spark.sparkContext.master):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tarifflow-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def store_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the tables stored for one data folder: below the store setting, else under
    checkpoints.  Each data folder has its own, so models and marts of two never mix."""
    root = spark.conf.get(STORE_CONF, None) or checkpoint_dir(spark).rstrip("/") + "/tables"
    return f"{root.rstrip('/')}/{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def remove_checkpoint(rdd: RDD) -> None:
    """Delete the files of a checkpoint that this session wrote and no longer reads."""
    file = rdd.getCheckpointFile()
    if file:
        path = rdd.ctx._jvm.org.apache.hadoop.fs.Path(file)
        path.getFileSystem(rdd.ctx._jsc.hadoopConfiguration()).delete(path, True)
