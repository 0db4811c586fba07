"""SparkSession setup with defaults tuned for the fitloom jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from fitloom.plans.checkpoints import get_checkpoint_dir

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark delete its checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column takes longer than running many of the small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Over TCP, a task and its Python worker often wait 40 ms for a delayed ACK.
    "spark.python.unix.domain.socket.enabled": "true",
    # A container's default temp directory often exceeds the Unix socket path length limit.
    "spark.python.unix.domain.socket.dir": "/tmp",
    # Without heap padding, Python workers return each freed array to the OS and page-fault on the next allocation.
    "spark.executorEnv.MALLOC_TOP_PAD_": str(64 << 20),
    # The JVM does not JIT-compile larger methods. Whole-stage codegen would produce one for a stage that cleans
    # and encodes thirty columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming vocabulary state outgrows the heap. RocksDB keeps it on disk and checkpoints only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(
    app_name: str = "fitloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from ``spark-submit`` or from ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
    get_checkpoint_dir(spark)
    return spark
