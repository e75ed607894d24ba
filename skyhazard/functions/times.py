"""Epoch-second arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyhazard.functions.numbers import column, is_full_match

HOUR_S = 3600
DAY_S = 86400

# Input timestamps can be far out of range. Values up to this magnitude leave headroom for BIGINT arithmetic.
MAX_EPOCH_S = 9 * 10**18

_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_INSTANT = rf"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_HOUR_MINUTE}:[0-5][0-9](?:Z|[+-]{_HOUR_MINUTE})"


def utc_day(epoch_s: Column | str) -> Column:
    """Return the UTC date as a YYYY-MM-DD string."""
    return F.date_from_unix_date(F.floor(column(epoch_s) / DAY_S).try_cast("int")).cast(
        "string"
    )


def on_utc_day(epoch_s: Column | str, day: str) -> Column:
    """Check whether the timestamp falls on a YYYY-MM-DD UTC date, using a range filter for Parquet pushdown."""
    start = (date.fromisoformat(day) - date(1970, 1, 1)).days * DAY_S
    return (column(epoch_s) >= start) & (column(epoch_s) < start + DAY_S)


def time_shard(epoch_s: Column | str, width_s: int = HOUR_S) -> Column:
    """Return the shard id for a timestamp: its time bucket modulo 65,536, or -1 for null."""
    return F.coalesce(
        F.pmod(F.floor(column(epoch_s) / width_s), F.lit(2**16)), F.lit(-1)
    ).cast("int")


def observed_at(time_observed: Column | str = "time_observed") -> Column:
    """Parse a digit string, or YYYY-MM-DDThh:mm:ss with Z or an offset, to epoch seconds. Return null if invalid."""
    text = column(time_observed)

    def parse_two_digits(position: int) -> Column:
        return F.substring(text, position, 2).try_cast("bigint")

    days = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("bigint")
    local_s = (
        days * DAY_S
        + parse_two_digits(12) * HOUR_S
        + parse_two_digits(15) * 60
        + parse_two_digits(18)
    )
    offset_s = F.coalesce(
        parse_two_digits(21) * HOUR_S + parse_two_digits(24) * 60, F.lit(0)
    )
    sign = F.when(F.substring(text, 20, 1) == "-", -1).otherwise(1)
    return F.when(is_full_match(text, "[0-9]+"), text.try_cast("bigint")).when(
        is_full_match(text, _ISO_INSTANT), local_s - sign * offset_s
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Compute ``end - start`` as a double to avoid integer overflow on extreme timestamps."""
    return column(end).cast("double") - column(start).cast("double")
