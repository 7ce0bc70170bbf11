"""SparkSession builders for the CLI and local runs.

Library functions use the caller's session; results do not depend on these settings.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs checkpoint on every iteration; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which hides join skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
}


def get_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session whose master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("flightmill")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for small inputs on local disk."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.buffer.pageSize": "2m",
        # Both add overhead to every plan and only benefit shared servers and notebooks.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Listing a local directory on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
    return get_cluster_session({**local_settings, **(settings or {})})


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
