"""Feed health monitoring: outages, schema drift and snapshot diffs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyhazard.functions.evaluation import evaluate_once
from skyhazard.functions.json_values import JsonValue, json_root
from skyhazard.operators.feeds import Feed, item, parse_polls, explode_items
from skyhazard.operators.keys import union_all
from skyhazard.operators.timeline import Timeline, last_before, sum_before
from skyhazard.sources.workspace import materialize

_POLL_ORDER = ["fetched_at", "poll_id"]


def find_outages(
    polls_by_feed: Mapping[Feed, DataFrame], max_gap_intervals: float = 3
) -> DataFrame:
    """Find gaps longer than ``max_gap_intervals`` polling intervals between successful polls, per feed and poller."""
    responses = materialize(
        union_all(
            parse_polls(polls, feed).select(
                "feed",
                "poller_id",
                *_POLL_ORDER,
                (F.col("outcome") == "ok").alias("good"),
                F.lit(max_gap_intervals * feed.pause_s).alias("patience_s"),
            )
            for feed, polls in polls_by_feed.items()
        )
    )
    timeline = Timeline.of(responses, ["feed", "poller_id"], _POLL_ORDER)
    successful_polls = timeline.scan(
        responses, bad_so_far=sum_before((~F.col("good")).cast("int"))
    ).filter("good")
    with_previous = timeline.scan(
        successful_polls, previous=last_before(F.struct(*_POLL_ORDER, "bad_so_far"))
    )
    previous = F.col("previous")
    return with_previous.filter(
        F.col("fetched_at") - previous.fetched_at > F.col("patience_s")
    ).select(
        "feed",
        "poller_id",
        previous.poll_id.alias("from_poll_id"),
        F.col("poll_id").alias("to_poll_id"),
        previous.fetched_at.alias("started_at"),
        F.col("fetched_at").alias("ended_at"),
        (F.col("bad_so_far") - previous.bad_so_far).alias("bad_polls"),
    )


def profile_keys(polls_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the item count and first and last seen times per feed, field and JSON type."""
    map_type = "map<string,variant>"
    entries = F.explode(
        F.coalesce(item()["properties"].coerced(map_type), item().coerced(map_type))
    )
    fields = union_all(
        explode_items(polls, feed).select(
            "feed", "fetched_at", entries.alias("field", "value")
        )
        for feed, polls in polls_by_feed.items()
    )
    return fields.groupBy("feed", "field", JsonValue("value").kind.alias("kind")).agg(
        F.count("*").alias("items"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def diff_snapshots(polls: DataFrame, feed: Feed) -> DataFrame:
    """Diff each full snapshot against the previous one from the same poller.

    ``issued`` and ``withdrawn`` hold the added and removed items as JSON strings. Each snapshot stays in a single
    row throughout, so no group is larger than the response it came from.
    """
    serialized = F.transform(
        json_root("response").elements, lambda element: F.to_json(element)
    )
    distinct_items = F.array_distinct(
        F.transform(
            F.filter(serialized, lambda text: text.startswith("{")),
            _normalize_json_numbers,
        )
    )
    snapshots = evaluate_once(parse_polls(polls, feed), items=distinct_items).filter(
        F.isnotnull("items")
    )
    timeline = Timeline.of(polls, ["poller_id"], _POLL_ORDER, wide_values=True)
    with_previous = timeline.scan(
        snapshots.select("poller_id", *_POLL_ORDER, "items"),
        previous=last_before(F.struct("poll_id", "items")),
    )
    previous_items = F.coalesce(F.col("previous.items"), F.array())
    return with_previous.select(
        "poll_id",
        "poller_id",
        "fetched_at",
        F.col("previous.poll_id").alias("previous_poll_id"),
        F.size("items").cast("bigint").alias("listed"),
        F.array_except("items", previous_items).alias("issued"),
        F.array_except(previous_items, "items").alias("withdrawn"),
    )


def _normalize_json_numbers(text: Column) -> Column:
    """Normalize number formatting so that equal JSON values have identical strings.

    Serializing a variant already sorts keys and normalizes whitespace and escapes, but a number sent with an
    exponent serializes as ``100.0`` or ``1.0E7``, while its plain form serializes as ``100`` or ``10000000``.
    """

    def normalize_token(token: Column) -> Column:
        decimal_value = token.try_cast("decimal(38,18)")
        is_lossless = decimal_value.cast("double") == token.try_cast("double")
        return F.when(
            token.rlike(r"\A-?[0-9]") & is_lossless,
            F.to_json(decimal_value.cast("variant")),
        ).otherwise(token)

    tokens = F.regexp_extract_all(
        text, F.lit(r'"(?:[^"\\]++|\\.)*+"|[-0-9][-0-9.E]*+|[^-0-9"]++'), 0
    )
    has_double = text.rlike(r"(?:\.0|E-?[0-9]++)[,}\]]")
    return F.when(
        has_double, F.array_join(F.transform(tokens, normalize_token), "")
    ).otherwise(text)
