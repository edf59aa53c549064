"""State store configuration for stateful streaming queries."""

from pyspark.sql import SparkSession

from hourvane.session import SQL_DEFAULTS, apply_session_defaults

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Evict expired state in the next batch with data rather than in a no-data micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def create_stateful_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Create a new session that uses the RocksDB state store, so state can exceed memory.

    Spark fixes the number of state partitions in the checkpoint when a query first starts, so
    size `num_partitions` for the stream's expected growth.
    """
    session = apply_session_defaults(spark.newSession(), SQL_DEFAULTS | _STATE_DEFAULTS)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session
