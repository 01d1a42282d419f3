"""Create a Spark session tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.app.name": "troyline",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Sorted series compress 10x or more, so a default-sized split would contain too many rows.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "256k",
    # Many stages explode their input or fit models, and cost far more than their input size suggests.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs repeat the same plans for each kind, batch and stage, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # NumPy allocates and frees megabytes at a time within a task. Let Python workers keep that memory mapped.
    "spark.executorEnv.MALLOC_TOP_PAD_": str(2**26),
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(2**25),
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Precedence: ``settings``, then ``spark-submit`` and cluster config, then defaults."""
    settings = dict(settings or {})
    # The submitted settings only become visible once the JVM is up.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(settings.items())))
    submitted_conf = SparkConf()
    defaults = {
        key: value
        for key, value in _DEFAULTS.items()
        if not submitted_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults | settings).getOrCreate()
