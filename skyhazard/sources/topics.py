"""Message topics backed by Kafka or by a directory of Parquet files.

Both backends expose the message payload as ``value`` and its arrival order as ``seq``, ``lane`` and ``offset``.
For Kafka records and published polls, ``seq`` is a timestamp in microseconds, so it is comparable across topics.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyhazard.schemas import LONG, MESSAGE, TOPIC_ORDER, TOPIC_POSITION, concat_schemas
from skyhazard.sources.files import read_metadata, write_metadata
from skyhazard.sources.sinks import AppendTable, BatchId
from skyhazard.sources.tables import parse_location, stream_repartitioned

TOPIC_MESSAGE = concat_schemas(MESSAGE, TOPIC_POSITION)

# Producer settings: five retries and a ten-second request timeout.
_PRODUCER_OPTIONS = {"kafka.retries": "5", "kafka.request.timeout.ms": "10000"}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the topic message schema."""
    columns = (
        F.unix_micros("timestamp"),
        F.col("value").cast("string"),
        F.col("partition").cast(LONG),
        "offset",
    )
    return records.select(*columns).toDF(*TOPIC_MESSAGE.names)


def from_folder_rows(df: DataFrame) -> DataFrame:
    """Convert folder topic rows to messages, defaulting null ``lane`` and ``offset`` values to 0."""
    return df.fillna(0, TOPIC_POSITION.names)


class FolderTopic(AppendTable):
    """A topic stored as Parquet files."""

    def stream(
        self, start: str = "earliest", bookmark_dir: str | None = None
    ) -> DataFrame:
        """Stream messages starting from ``earliest`` or ``latest``.

        For ``latest``, the first run saves the topic's end position in ``bookmark_dir``, so that a
        restart does not skip messages published while the job was down.
        """
        messages = from_folder_rows(
            stream_repartitioned(self.spark, self.path, TOPIC_MESSAGE)
        )
        if start == "earliest":
            return messages
        if start != "latest" or bookmark_dir is None:
            raise ValueError(
                f"a folder topic starts at 'earliest', or at 'latest' with a bookmark, not at {start!r}"
            )
        bookmark = [
            F.lit(value).cast(LONG) for value in self._last_at_first_start(bookmark_dir)
        ]
        return (
            messages.filter(F.array(*TOPIC_ORDER) > F.array(*bookmark))
            if bookmark
            else messages
        )

    def _last_at_first_start(self, bookmark_dir: str) -> list[int]:
        if read_metadata(self.spark, bookmark_dir, "last") is None:
            retained = from_folder_rows(
                AppendTable(
                    self.spark, parse_location(self.path)[0], TOPIC_MESSAGE
                ).read()
            )
            write_metadata(
                self.spark,
                bookmark_dir,
                "last",
                retained.agg(F.max(F.array(*TOPIC_ORDER))).first()[0] or [],
            )
        return read_metadata(self.spark, bookmark_dir, "last")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of unkeyed UTF-8 messages with at-least-once delivery. Requires Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame, batch_id: BatchId = None) -> None:
        """Publish the ``value`` of each row."""
        options = self._options(topic=self.name, **_PRODUCER_OPTIONS)
        df.select("value").write.save(format="kafka", mode="append", **options)

    def read(self) -> DataFrame:
        """Read all messages retained by the broker."""
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self._options(subscribe=self.name))
        )

    def stream(
        self, start: str = "earliest", bookmark_dir: str | None = None
    ) -> DataFrame:
        """Stream messages from ``earliest`` or ``latest``. Offsets are checkpointed, so no bookmark is needed."""
        options = self._options(subscribe=self.name, startingOffsets=start)
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def open_topic(
    spark: SparkSession, location: str, schema: StructType = MESSAGE
) -> FolderTopic | KafkaTopic:
    """Open a Kafka topic at ``kafka://host:port/name?option=value``, or a folder topic with the given ``schema``."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(
            spark, url.netloc, url.path.lstrip("/"), dict(parse_qsl(url.query))
        )
    return FolderTopic(spark, location, schema)
