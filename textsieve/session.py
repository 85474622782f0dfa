"""Session-level helpers: working folders, checkpoint folder and small file IO.

Every job writes its tables, models and streaming checkpoints below one
working folder. By default that folder lives under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``); ``spark.textsieve.workspace``
overrides it. A checkpoint folder is only created here when none is configured
and Spark runs in local mode, as in tests.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.textsieve.workspace"

# Settings the jobs are designed for on a cluster; pass them to the session builder.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def local_session(app_name: str = "textsieve", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, taking it from the session.

    Uses the folder already set on the SparkContext, else ``spark.checkpoint.dir``
    from the configuration. Only a local-mode session without either gets a
    fresh temporary folder; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="textsieve-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running textsieve jobs")
    return sc.getCheckpointDir()


def workspace(spark: SparkSession, root: str) -> str:
    """Working folder for the outputs of jobs that read the tables under ``root``."""
    base = spark.conf.get(WORKSPACE_CONF, None)
    if not base:
        # Spark checkpoints go to a new folder below this one in each application; the jobs' own outputs must outlive it.
        shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
        base = shared.rstrip("/") + "/textsieve"
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base}/{tag}"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    _, fs, p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty if it does not exist."""
    _, fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))
