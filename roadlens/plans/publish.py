"""Publish stored reading lines as feed messages.

Every line becomes one message whose value is the line plus a line feed,
encoded as a JSON string literal -- the wire format of the live senders.
Messages carry no key. The write is distributed: each task publishes its own
rows, in line order within each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.text import encode_message
from roadlens.session import new_work_dir
from roadlens.sources.tables import read_reading_lines


def encode_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, value) with ``value`` the encoded message."""
    return lines.select("file_name", "line_no", encode_message(F.col("line")).alias("value"))


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Write messages as Parquet, ordered by (file_name, line_no) across and within part files.

    A range partitioning on (file_name, line_no) keeps a long file in order even
    when it spans several tasks: part files follow one another in key order.
    """
    ordered = messages.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    ordered.write.mode("overwrite").parquet(path)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, partitions: int) -> None:
    """Send messages to a Kafka topic with no key, one line order per file.

    Kafka keeps order only within a topic partition and for one producer, so all
    lines of a file go to the same topic partition from the same task, sorted.
    Requires the Spark Kafka connector on the classpath.
    """
    target = F.pmod(F.xxhash64("file_name"), F.lit(partitions)).cast("int")
    ordered = (
        messages.withColumn("partition", target)
        .repartition("partition")
        .sortWithinPartitions("file_name", "line_no")
    )
    (
        ordered.select("value", "partition")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def publish_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored line to a message folder and return what was published."""
    out = new_work_dir(spark, "published")
    publish_to_folder(encode_lines(read_reading_lines(spark, data_dir)), out)
    return spark.read.parquet(out)
