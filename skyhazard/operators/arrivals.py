"""Assign global sequence numbers to the records of all feeds in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyhazard.operators.feeds import FEEDS, Feed
from skyhazard.operators.timeline import Timeline, sum_before
from skyhazard.sources.workspace import materialize


def poll_offsets(polls: DataFrame, first_seq: int) -> DataFrame:
    """Compute the ``seq`` of each poll's first item from ``feed``, ``poll_id``, ``fetched_at`` and ``items``.

    Polls are ordered by fetch time, then feed (positions before weather), then ID. Only polls are sorted, not
    their records, and ``Timeline`` distributes the running sum of item counts across all tasks.
    """
    feed_rank = F.array_position(F.lit([feed.name for feed in FEEDS]), F.col("feed"))
    ranked = materialize(
        polls.withColumns({"everything": F.lit(0), "feed_rank": feed_rank})
    )
    timeline = Timeline.of(
        ranked, ["everything"], ["fetched_at", "feed_rank", "poll_id"]
    )
    running_totals = timeline.scan(ranked, earlier_items=sum_before(F.col("items")))
    return materialize(
        running_totals.select(
            "feed", "poll_id", (F.col("earlier_items") + first_seq).alias("offset")
        )
    )


def assign_sequence_numbers(
    records: DataFrame, offsets: DataFrame, feed: Feed
) -> DataFrame:
    """Add ``feed`` and ``seq`` to a feed's records. Rejected items leave gaps in the sequence."""
    joined = records.join(offsets.filter(F.col("feed") == feed.name), "poll_id")
    return joined.withColumn("seq", F.col("offset") + F.col("item_index")).drop(
        "offset"
    )
