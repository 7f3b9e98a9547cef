"""Streaming source for message topics with JSON object payloads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.times import from_instant
from cupel.sources.datasets import SCHEMAS
from cupel.sources.formats import JsonLines

MESSAGE_SCHEMA = SCHEMAS["order_messages"]


@dataclass(frozen=True)
class TopicSource:
    """A topic whose payloads follow ``schema`` (a DDL string).

    The ``kafka`` format requires Spark's Kafka connector and passes ``options`` to it. Any file format reads an
    archived topic from the ``path`` option, one row per message.
    """

    schema: str
    format: str = "kafka"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream ``partition_no``, ``message_offset``, ``appended_at``, ``message_key`` and ``payload``."""
        reader = spark.readStream.format(self.format)
        if self.format == "kafka":
            return from_kafka(
                reader.options(**{"startingOffsets": "earliest", **self.options}).load()
            )
        return reader.options(**self.options).schema(MESSAGE_SCHEMA).load()


def from_kafka(messages: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka connector to the output schema of ``TopicSource.stream``."""
    return messages.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("message_offset"),
        from_instant(F.col("timestamp")).alias("appended_at"),
        F.col("key").alias("message_key"),
        F.col("value").alias("payload"),
    )


def payload_text() -> Column:
    """Decode a message's payload as a string, returning null for a tombstone or invalid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def parse_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add the ``outcome`` (``parsed``, ``tombstone`` or ``unreadable``) and the payload's columns to each message."""
    payload_format = JsonLines(schema)
    records = payload_format.with_fields(messages.withColumn("line", payload_text()))
    outcome = (
        F.when(F.col("payload").isNull(), "tombstone")
        .when(F.col("fields").isNull(), "unreadable")
        .otherwise("parsed")
    )
    return records.select(
        *messages.columns,
        outcome.alias("outcome"),
        *payload_format.values(records, schema),
    )
