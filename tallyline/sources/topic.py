"""Publishing lines to a topic and replaying it from the first message.

With Kafka, publishing writes one record per line and replay reads from the
earliest offset. Offline, a topic is a folder of Parquet segments: each
publish appends new segments, and replay streams the folder from its first
segment with an ``availableNow`` trigger into a sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.streaming.source import TopicSource


def publish(df: DataFrame, topic: TopicSource, value_col: str = "value") -> None:
    """Publish one message per row with ``value_col`` as its value."""
    values = df.select(F.col(value_col).cast("string").alias("value"))
    if topic.format == "kafka":
        options = {k: v for k, v in topic.options.items()
                   if k.startswith("kafka.")}
        (values.write.format("kafka").options(**options)
         .option("topic", topic.options["subscribe"]).save())
        return
    values.write.mode("append").format(topic.format).save(topic.path)


def replay(spark: SparkSession, topic: TopicSource, out: str,
           checkpoint: str) -> DataFrame:
    """Read the topic from its first message to its end into ``out``."""
    if topic.format == "kafka":
        stream = (spark.readStream.format("kafka").options(**topic.options)
                  .option("startingOffsets", "earliest").load()
                  .select(F.col("value").cast("string").alias("value")))
    else:
        stream = (spark.readStream.schema("value string").format(topic.format)
                  .options(**topic.options).load(topic.path))
    query = (stream.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(out))
    query.awaitTermination()
    return spark.read.schema("value string").parquet(out)
