"""Strictly typed access to schemaless JSON.

The feeds distinguish between a missing key, a JSON null and a value of the wrong type, which ``from_json``
cannot do. JSON strings are therefore parsed as variants and type-checked on every read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from skyhazard.functions.evaluation import bind_once, evaluate_once
from skyhazard.functions.numbers import finite_or_null, is_full_match
from skyhazard.schemas import BOOLEAN, DOUBLE, LONG, STRING

# Maps the type names that ``schema_of_variant`` returns for parsed JSON to JSON types.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}

# JSON literal regex for each column type. Integers of up to 18 digits always fit in 64 bits.
_LITERAL_PATTERNS = {
    STRING: r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"',
    LONG: r"-?(?:0|[1-9][0-9]{0,17}+)",
    DOUBLE: r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+",
    BOOLEAN: "true|false",
}


@dataclass(frozen=True)
class JsonValue:
    """A JSON path into a variant column. Indexing only extends the path, so no intermediate values are copied.

    The typed accessors return null if the value is missing, JSON null or of a different type.
    """

    column: str
    path: str = "$"

    def __getitem__(self, key: str | int) -> JsonValue:
        return JsonValue(
            self.column,
            self.path + (f"[{key}]" if isinstance(key, int) else f'["{key}"]'),
        )

    def coerced(self, sql_type: str) -> Column:
        """Cast the value to ``sql_type`` using Spark's lenient rules, returning null on failure."""
        return F.expr(self._get(sql_type))

    @property
    def value(self) -> Column:
        """The value as a variant; SQL null only if it is missing."""
        return F.expr(self._variant)

    @property
    def present(self) -> Column:
        """Whether the value exists, even if it is JSON null."""
        return F.isnotnull(self.value)

    @property
    def filled(self) -> Column:
        """Whether the value exists and is not JSON null."""
        return F.isnotnull(self.coerced("string"))

    @property
    def kind(self) -> Column:
        """The JSON type: string, number, boolean, null, array or object."""
        base_type = F.substring_index(
            F.substring_index(F.expr(self._type_name), "<", 1), "(", 1
        )
        return F.create_map(
            *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
        )[base_type]

    @property
    def is_object(self) -> Column:
        """Whether the value is a JSON object, including an empty one."""
        return F.isnotnull(self.coerced("struct<>"))

    @property
    def is_non_object(self) -> Column:
        """Whether the value exists but is not an object. True for JSON null."""
        return F.isnull(self.coerced("struct<>")) & self.present

    @property
    def elements(self) -> Column:
        """The array elements as variants."""
        return self.coerced("array<variant>")

    @property
    def text(self) -> Column:
        """The string value. Read via binary because any type casts to string, but only strings cast to binary."""
        return F.expr(f"CAST({self._get('binary')} AS STRING)")

    @property
    def number(self) -> Column:
        """The numeric value as a double."""
        is_number = f"substring_index({self._type_name}, '(', 1) IN ('DECIMAL', 'BIGINT', 'DOUBLE')"
        return F.expr(f"CASE WHEN {is_number} THEN {self._get('double')} END")

    @property
    def text_or_digits(self) -> Column:
        """The string value, or an integer cast to string. Variants preserve up to 38 digits."""
        is_integer = F.expr(self._type_name).rlike(r"^BIGINT|^DECIMAL\((19|[23]\d),0\)")
        return F.coalesce(
            self.text, F.when(is_integer, self.coerced("decimal(38, 0)").cast("string"))
        )

    def typed(self, data_type: DataType) -> Column:
        """Return the value as a string, double, 64-bit integer or boolean, or null if its JSON type differs."""
        if data_type == STRING:
            return self.text
        if data_type == DOUBLE:
            return self.number
        sql_type = data_type.simpleString().upper()
        return F.expr(
            f"CASE WHEN {self._type_name} = '{sql_type}' THEN {self._get(sql_type)} END"
        )

    def typed_or(self, data_type: DataType, default: str | float) -> Column:
        """Like ``typed``, but return ``default`` for a missing key. A JSON null stays null."""
        return F.coalesce(self.typed(data_type), F.when(F.isnull(self.value), default))

    @property
    def json(self) -> Column:
        """The value as a compact JSON string, or the string ``null`` if it is missing."""
        return F.expr(f"coalesce(to_json({self._variant}), 'null')")

    @property
    def _variant(self) -> str:
        return self.column if self.path == "$" else self._get("variant")

    @property
    def _type_name(self) -> str:
        return f"schema_of_variant({self._variant})"

    def _get(self, sql_type: str) -> str:
        return f"try_variant_get({self.column}, '{self.path}', '{sql_type}')"


def parse_json_columns(df: DataFrame, **json_columns: Column) -> DataFrame:
    """Parse each JSON string column into a variant column, to be read with ``json_root``.

    The result is null unless the entire string is a single JSON value. For duplicate keys, the last value is
    kept. Spark only supports this through a session setting, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return evaluate_once(
        df, **{name: _parse_json_strict(text) for name, text in json_columns.items()}
    )


def json_root(name: str) -> JsonValue:
    """Return the root value of a column added by ``parse_json_columns``."""
    return JsonValue(name)[0]


def _parse_json_strict(text: Column) -> Column:
    # Spark stops reading after the first value. Parsing ``[text, sentinel]`` and checking the second element
    # rejects trailing content in the same pass. The input will not contain its own hash by accident.
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    return bind_once(
        wrapped,
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "bigint") == sentinel, parsed
        ),
    )


def encode_record(schema: StructType) -> Column:
    """Serialise the ``schema`` columns as a JSON object. Null fields are kept; NaN and infinities become null."""
    fields = [
        (
            finite_or_null(field.name).alias(field.name)
            if field.dataType == DOUBLE
            else F.col(field.name)
        )
        for field in schema
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def is_canonical_record(text: Column, schema: StructType) -> Column:
    """Check whether a string matches the ``encode_record`` format: every key once, in order and correctly typed.

    Such strings are unambiguous for ``from_json``, which is several times faster than reading a variant.
    """
    members = (
        f'"{field.name}": ?+(?:{_LITERAL_PATTERNS[field.dataType]}|null)'
        for field in schema
    )
    return is_full_match(text, r"\{" + ", ?+".join(members) + r"\}")
