"""Sale messages from a topic, as a batch or as a stream.

In production the topic is read with Spark's Kafka source and mapped to the
column names below with :func:`from_kafka_records`. A topic can also be
replayed from Parquet files holding those columns (an archive of the topic),
which is what :func:`read_topic_stream` reads when given a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = (
    "topic_partition INT, record_offset BIGINT, record_key STRING, "
    "record_value STRING, record_time TIMESTAMP"
)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map rows of Spark's Kafka source (partition, offset, key, value, timestamp) to topic columns."""
    return records.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("record_offset"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
        F.col("timestamp").alias("record_time"),
    )


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Streaming DataFrame of topic messages, from the earliest available record.

    Give either ``kafka_options`` (passed to the Kafka source, e.g.
    ``kafka.bootstrap.servers`` and ``subscribe``) or ``path``, a folder of
    Parquet topic records with the columns of ``TOPIC_SCHEMA``; ``file_glob``
    restricts which file names in it are read.
    """
    if kafka_options is not None:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        for key, value in kafka_options.items():
            reader = reader.option(key, value)
        return from_kafka_records(reader.load())
    if path is None:
        raise ValueError("read_topic_stream needs a path or kafka_options")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)
