"""SparkSession defaults for tillflow. All jobs also run on an externally created session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Checkpoints are written and read with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Loads and micro-batches repeat a few dozen plans. Cache their generated code and share it with streaming queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Don't record a Python call site for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and resource settings come from ``spark-submit`` or ``conf``."""
    return (
        SparkSession.builder.appName("tillflow")
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )
