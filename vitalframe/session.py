"""Session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder. Written tables go under the folder
named by the session setting `spark.vitalframe.output.dir`; lineage is cut in
the folder named by `spark.checkpoint.dir`. Both are read from the session, and
a caller (a test, a notebook) sets them only where the cluster leaves them
unset.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.vitalframe.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "vitalframe") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables, from the session setting."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/vitalframe"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, as the cluster names it in spark.checkpoint.dir."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return root.rstrip("/")


def ensure_dirs(spark: SparkSession, default_root: str) -> None:
    """Set the output and checkpoint folders under `default_root` where the session has none."""
    if not spark.conf.get(OUTPUT_DIR_KEY, None):
        spark.conf.set(OUTPUT_DIR_KEY, f"{default_root.rstrip('/')}/out")
    sc = spark.sparkContext
    if not (sc.getConf().get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(f"{default_root.rstrip('/')}/checkpoints")
