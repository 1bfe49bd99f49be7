"""Build a Spark session tuned for these jobs.

The settings only affect performance. Results are the same in any session, regardless of time zone
or ANSI mode.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Lets adaptive execution detect skewed blocks in shuffles of more than 2,000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # The ICU case mapping tables take several seconds to build in every new JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, each streaming query gets its own class loader and recompiles its stages.
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state has a row for every id ever seen, which the default store keeps on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; ``settings`` extend or override the recommended settings."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("clinicstar")
        .config(map=merged_settings)
        .getOrCreate()
    )
