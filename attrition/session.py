"""Where jobs keep state: the cluster's shared checkpoint folder.

Jobs never pick a machine-local folder themselves.  They read
``spark.checkpoint.dir`` from the session; the cluster (or a test) sets it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    On a cluster it raises when the session names none, because lineage cuts,
    saved models and stream checkpoints must live on storage every executor
    can reach.  A local-mode session without one uses its warehouse folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Connect) session has no SparkContext; its configuration names the folder.
        configured = spark.conf.get(CHECKPOINT_CONF, None)
        if not configured:
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at shared storage")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage before running this job")
        configured = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "attrition-checkpoints")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint folder."""
    root = checkpoint_dir(spark)
    return os.path.join(root, "attrition", name, uuid.uuid4().hex)


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the configured checkpoint folder, the same for every process.

    The folder that a SparkContext registers for checkpoints has a random
    part of its own, so it is used only where none is configured.
    """
    registered = checkpoint_dir(spark)
    return os.path.join(spark.conf.get(CHECKPOINT_CONF, None) or registered, "attrition", *parts)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the checkpoint folder and read it back.

    Cuts the lineage: later stages read the written files, so the upstream
    plan runs once and a lost executor costs a re-read, not a recompute.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


HUGE_METHOD_CONF = "spark.sql.codegen.hugeMethodLimit"
HUGE_METHOD_DEFAULT = "65535"
# The JVM does not JIT-compile methods above 8000 bytes of bytecode.
JIT_METHOD_LIMIT = "8000"
REPEATED_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_session(spark: SparkSession) -> None:
    """Set the options that jobs rely on.  Every job calls this first, so their order doesn't matter.

    - Generated methods stay small enough to be JIT-compiled, unless the user
      chose a limit: a compiled tree model makes a whole-stage method of tens
      of kilobytes, which the JVM would interpret several times slower.
    - The last of repeated keys in a JSON object counts.
    - Streams keep their state in RocksDB, off the JVM heap, unless the user
      chose another provider.
    """
    if spark.conf.get(HUGE_METHOD_CONF, HUGE_METHOD_DEFAULT) == HUGE_METHOD_DEFAULT:
        spark.conf.set(HUGE_METHOD_CONF, JIT_METHOD_LIMIT)
    spark.conf.set(REPEATED_KEYS_CONF, "true")
    if not spark.conf.get(STATE_PROVIDER_CONF, "") or "HDFSBacked" in spark.conf.get(STATE_PROVIDER_CONF):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)
