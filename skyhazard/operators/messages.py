"""Decode messages from the telemetry and turbulence topics.

Nearly all messages are canonical records and take a single-pass fast path. Only the rest are parsed as variants
and validated field by field.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyhazard.functions.evaluation import evaluate_once
from skyhazard.functions.json_values import (
    json_root,
    is_canonical_record,
    parse_json_columns,
)
from skyhazard.operators.keys import alias_columns
from skyhazard.schemas import (
    DOUBLE,
    FLIGHT,
    LONG,
    REPORT,
    STRING,
    TOPIC_ORDER,
    make_schema,
)

DEAD_LETTER_SCHEMA = make_schema(topic=STRING, seq=LONG, reason=STRING, value=STRING)

_MESSAGE = json_root("message")


def decode_flights(
    messages: DataFrame, columns: Collection[str] = tuple(FLIGHT.names)
) -> DataFrame:
    """Decode each telemetry message into the given flight columns, with a reject ``reason`` if it is invalid.

    Missing and wrongly typed fields become null, except that a missing ``ingestion_timestamp`` defaults to 0.
    """
    fields = {
        field.name: _MESSAGE[field.name].typed(field.dataType) for field in FLIGHT
    }
    fields["ingestion_timestamp"] = _MESSAGE["ingestion_timestamp"].typed_or(
        DOUBLE, 0.0
    )
    missing_field_reason = F.when(F.isnull(_MESSAGE["icao24"].value), "no_icao24")
    decoded = _parse_records(
        messages, FLIGHT, {name: fields[name] for name in columns}, missing_field_reason
    )
    return _select_with_reject_reason(decoded, "telemetry", F.col("reason"), columns)


def decode_turbulence(
    messages: DataFrame, columns: Collection[str] = tuple(REPORT.names)
) -> DataFrame:
    """Decode each turbulence message into the given report columns, with a reject ``reason`` if it is invalid."""
    fields = {
        field.name: _MESSAGE[field.name].typed(field.dataType) for field in REPORT
    }
    fields["time_observed"] = _MESSAGE["time_observed"].text_or_digits
    decoded = _parse_records(
        messages,
        REPORT,
        {name: fields[name] for name in (*columns, "latitude", "longitude")},
    )
    missing_position_reason = F.when(
        F.isnull("latitude") | F.isnull("longitude"), "no_position"
    )
    return _select_with_reject_reason(
        decoded, "turbulence", F.coalesce("reason", missing_position_reason), columns
    )


def usable(decoded: DataFrame) -> DataFrame:
    """Return the decoded records with their ``seq``, excluding invalid and empty messages."""
    return decoded.filter(F.isnull("reason")).drop("topic", "reason", "value")


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw payload and reject reason."""
    return decoded.filter(F.isnotnull("reason")).select(
        "topic", *_arrival_order_columns(decoded), "reason", "value"
    )


def _parse_records(
    messages: DataFrame,
    schema: StructType,
    fields: dict[str, Column],
    missing_field_reason: Column | None = None,
) -> DataFrame:
    """Parse the fields and set ``reason`` if a message is not a non-empty object or has a ``missing_field_reason``."""
    payload = F.col("value")
    canonical_record = F.col("plain")
    pruned_schema = StructType([schema[name] for name in fields])
    fast_parsed = evaluate_once(
        messages,
        plain=F.when(
            is_canonical_record(payload, schema), F.from_json(payload, pruned_schema)
        ),
    )
    parsed = parse_json_columns(
        fast_parsed, message=F.when(F.isnull(canonical_record), payload)
    )
    reason = (
        F.when(F.isnotnull(canonical_record), None)
        .when(F.isnull("message"), "invalid_json")
        .when(_MESSAGE.json.isin("null", "{}"), "empty")
        .when(~_MESSAGE.is_object, "not_object")
        .otherwise(missing_field_reason)
    )
    decoded = evaluate_once(
        parsed,
        reason=reason,
        content=F.coalesce(canonical_record, F.struct(*alias_columns(fields))),
    )
    return decoded.select(
        *_arrival_order_columns(messages), "value", "reason", "content.*"
    )


def _select_with_reject_reason(
    decoded: DataFrame, topic: str, reason: Column, columns: Collection[str]
) -> DataFrame:
    rejected_payload = F.when(F.isnotnull(reason), F.col("value")).alias("value")
    metadata_columns = F.lit(topic).alias("topic"), *_arrival_order_columns(decoded)
    return decoded.select(
        *metadata_columns, reason.alias("reason"), rejected_payload, *columns
    )


def _arrival_order_columns(messages: DataFrame) -> list[str]:
    return [name for name in TOPIC_ORDER if name in messages.columns]
