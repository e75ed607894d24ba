"""Definitions of the four polled feeds and their shared ingestion steps.

A *poll* is one landed HTTP response. ``explode_items`` turns polls into items, each feed's own module decodes
the items and adds ``accepted`` and ``reason``, and the functions below split and count the decoded rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.json_values import JsonValue, json_root, parse_json_columns
from skyhazard.schemas import (
    DOUBLE,
    LONG,
    POLL_ITEM,
    STRING,
    concat_schemas,
    make_schema,
)

QUARANTINE_SCHEMA = concat_schemas(
    make_schema(feed=STRING), POLL_ITEM, make_schema(reason=STRING, payload=STRING)
)
POLL_COUNT_SCHEMA = make_schema(
    feed=STRING,
    poll_id=LONG,
    fetched_at=DOUBLE,
    outcome=STRING,
    items=LONG,
    accepted=LONG,
)


@dataclass(frozen=True)
class Feed:
    """Feed configuration: polling interval, accepted HTTP statuses and location of the items in the response body."""

    name: str
    pause_s: int
    only_status_200: bool = False
    body_may_be_list: bool = True
    list_key: str | None = None

    @property
    def table(self) -> str:
        """The input table that holds this feed's polls."""
        return f"{self.name}_polls"

    @property
    def answered(self) -> Column:
        """Whether a poll's HTTP status counts as a success for this feed; null if no response was received."""
        status = F.col("http_status")
        return status == 200 if self.only_status_200 else status < 400


STATE = Feed("state", pause_s=10, body_may_be_list=False, list_key="states")
PIREP = Feed("pirep", pause_s=120, only_status_200=True)
ISIGMET = Feed("isigmet", pause_s=60)
GAIRMET = Feed("gairmet", pause_s=60, list_key="features")

FEEDS = (STATE, PIREP, ISIGMET, GAIRMET)
ADVISORY_FEEDS = (ISIGMET, GAIRMET)


def parse_polls(polls: DataFrame, feed: Feed) -> DataFrame:
    """Add ``feed``, the parsed ``response`` and an ``outcome`` of ok, unreadable or failed."""
    parsed = parse_json_columns(polls, response=F.when(feed.answered, F.col("body")))
    outcome = (
        F.when(F.col("response").isNotNull(), "ok")
        .when(feed.answered, "unreadable")
        .otherwise("failed")
    )
    return parsed.withColumns({"feed": F.lit(feed.name), "outcome": outcome})


def explode_items(polls: DataFrame, feed: Feed) -> DataFrame:
    """Explode each poll's item array into one row per element of any JSON type; access the element with ``item``.

    A poll without items keeps one row with a null ``item_index``, so that it can be counted and quarantined
    without a join. ``wrapped`` indicates that the array was nested under the feed's ``list_key``.
    """
    body = json_root("response")
    candidate_arrays = [body.elements] if feed.body_may_be_list else []
    if feed.list_key:
        candidate_arrays.append(body[feed.list_key].elements)
    parsed = parse_polls(polls, feed).withColumns(
        {
            "wrapped": body.is_object,
            "unreadable_body": F.when(F.col("outcome") == "unreadable", F.col("body")),
        }
    )
    poll_columns = [
        "feed",
        "poll_id",
        "poller_id",
        "fetched_at",
        "outcome",
        "wrapped",
        "unreadable_body",
    ]
    return parsed.select(
        *poll_columns,
        F.posexplode_outer(F.coalesce(*candidate_arrays)).alias("item_index", "item"),
    )


def item() -> JsonValue:
    """Return the ``item`` column produced by ``explode_items`` as a ``JsonValue``."""
    return JsonValue("item")


def stamp_ingestion_time(
    items: DataFrame, name: str = "ingestion_timestamp"
) -> DataFrame:
    """Add the fetch time as the ingestion timestamp. Unlike wall-clock time, it is stable across task retries."""
    return items.withColumn(name, F.col("fetched_at"))


def with_rejected_payloads(decoded: DataFrame) -> DataFrame:
    """Set a ``reason`` for unreadable responses and store the text of every rejected record in ``payload``."""
    is_unreadable = F.col("outcome") == "unreadable"
    payload = F.when(is_unreadable, F.col("unreadable_body")).when(
        F.col("reason").isNotNull(), item().json
    )
    reason = F.when(is_unreadable, "unreadable_response").otherwise(F.col("reason"))
    return decoded.withColumns({"payload": payload, "reason": reason})


def count_items_per_poll(decoded: DataFrame) -> DataFrame:
    """Count the total and accepted items per poll, including polls with no items."""
    return decoded.groupBy("feed", "poll_id", "fetched_at", "outcome").agg(
        F.count("item_index").alias("items"), F.count_if("accepted").alias("accepted")
    )
