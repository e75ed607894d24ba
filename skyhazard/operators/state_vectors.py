"""Parse aircraft state vectors (positional JSON arrays) into typed flight records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from skyhazard.functions.evaluation import evaluate_once
from skyhazard.functions.json_values import JsonValue
from skyhazard.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, is_full_match
from skyhazard.operators.feeds import STATE, item, explode_items, stamp_ingestion_time
from skyhazard.schemas import DOUBLE, FLIGHT, LONG

# Maps each array index (slot) to its flight column. Slot 12 and slots after 13 are not stored.
SLOT_FIELDS = dict(zip([*range(12), 13], FLIGHT))

_QUOTED_PATTERNS = {LONG: INTEGER_PATTERN, DOUBLE: DECIMAL_PATTERN}


def decode_state_polls(polls: DataFrame) -> DataFrame:
    """Decode polls into one row per state vector, with the flight columns and an ``accepted`` flag."""
    vectors = project_state_vectors(explode_items(polls, STATE))
    return (
        vectors.transform(reject_bad_flights)
        .transform(clean_callsigns)
        .transform(stamp_ingestion_time)
    )


def project_state_vectors(items: DataFrame) -> DataFrame:
    """Project ``slots`` into named, typed columns. Values incompatible with the column type become null."""
    values = {
        field.name: _slot_value(index, field.dataType)
        for index, field in SLOT_FIELDS.items()
    }
    return items.withColumn("slots", item().elements).withColumns(values)


def reject_bad_flights(vectors: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on vectors that do not match the flight schema, and flag the rest as ``accepted``.

    ``slot_count`` is the vector length, and ``bad_slot`` is the index of the first slot that failed type conversion.
    """
    slot_count = F.col("slot_count")
    bad_slot = F.col("bad_slot")
    invalid_slots = (
        F.when(F.isnull(field.name) & _slot(index).filled, index)
        for index, field in SLOT_FIELDS.items()
    )
    checked_vectors = evaluate_once(
        vectors, slot_count=F.array_size("slots"), bad_slot=F.coalesce(*invalid_slots)
    ).drop("slots")
    is_complete = slot_count > max(SLOT_FIELDS)
    reason = (
        F.when(item().present & F.isnull(slot_count), "not_array")
        .when(~is_complete, "too_short")
        .when(F.isnotnull(bad_slot), "bad_slot")
    )
    validation_columns = {
        "reason": reason,
        "accepted": is_complete & F.isnull(bad_slot),
        "bad_slot": F.when(is_complete, bad_slot),
    }
    return checked_vectors.withColumns(validation_columns)


def clean_callsigns(flights: DataFrame) -> DataFrame:
    """Trim callsigns. An empty callsign becomes null, while a whitespace-only one becomes an empty string."""
    trimmed = F.regexp_replace("callsign", r"(?U)\A\s++|(?<!\s)\s++\z", "")
    return flights.withColumn("callsign", F.when(F.col("callsign") != "", trimmed))


def _slot(index: int) -> JsonValue:
    return JsonValue(f"get(slots, {index})")


def _slot_value(index: int, data_type: DataType) -> Column:
    slot = _slot(index)
    if data_type not in _QUOTED_PATTERNS:
        return slot.typed(data_type)
    parsed_number = F.when(
        is_full_match(slot.text, _QUOTED_PATTERNS[data_type]),
        slot.text.try_cast(data_type),
    )
    return F.coalesce(slot.typed(data_type), parsed_number)
