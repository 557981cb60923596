"""Decode the collector's raw JSON lines into typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STATUS_OK = "ok"
RECORD_COLUMNS = (
    "record_type",
    "interaction_id",
    "post_id",
    "user_id",
    "ts",
    "content",
)

_FIELDS = ("interaction_id", "post_id", "user_id", "ts", "content")
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"

# Populated on parse errors, which would otherwise silently leave a field null.
_CORRUPT_RECORD_COLUMN = "\0fault"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Captures a JSON string, or the first 100 digits of a longer digit sequence outside a string.
_STRING_OR_LONG_NUMBER_PATTERN = r'("(?:[^"\\]++|\\.)*+"?)|(\d{100})\d++'


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add `status` and the `RECORD_COLUMNS` to a batch or stream of lines with a `payload`.

    The status is the first that applies: 'malformed' (not exactly one JSON object),
    'unknown_type' (not a post, like or comment), 'bad_field' (a required field is missing, or a
    known field has an invalid value), otherwise 'ok'. Record columns are null unless it is 'ok'.
    """
    fields = F.col("_fields")
    decoded_df = _with_parsed_fields(lines).withColumns(
        {
            "record_type": F.col("_type"),
            "interaction_id": _strict_cast(fields["interaction_id"], "BIGINT"),
            "post_id": _strict_cast(fields["post_id"], "BIGINT"),
            "user_id": _strict_cast(fields["user_id"], "BIGINT"),
            "ts": _parse_timestamp(_strict_cast(fields["ts"], "STRING")),
            "content": _strict_cast(fields["content"], "STRING"),
        }
    )

    def has_value(name: str) -> Column:
        return fields[name].isNotNull() & ~F.is_variant_null(fields[name])

    has_bad_field = (
        fields[_CORRUPT_RECORD_COLUMN].isNotNull()
        | F.isnull("post_id")
        | F.isnull("ts")
        | (
            F.isnull("interaction_id")
            & (has_value("interaction_id") | F.expr("record_type != 'post'"))
        )
        | (F.isnull("user_id") & has_value("user_id"))
        | (F.isnull("content") & has_value("content"))
    )
    is_known_type = F.col("record_type").isin("post", "like", "comment")
    status = (
        F.when(~F.col("_is_object"), "malformed")
        .when(is_known_type & has_bad_field, "bad_field")
        .when(is_known_type, STATUS_OK)
        .otherwise("unknown_type")
    )
    is_valid = F.col("status") == STATUS_OK
    return decoded_df.withColumn("status", status).select(
        *lines.columns,
        "status",
        *[F.when(is_valid, F.col(name)).alias(name) for name in RECORD_COLUMNS],
    )


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add `_is_object` and `_type` from a syntax check, and `_fields` as a struct of variants.

    The syntax check is a separate parse, because variant parsing also fails on some valid JSON,
    such as duplicate keys. `from_json` ignores anything after the first value, so the payload is
    wrapped in an array whose second element is a sentinel derived from its hash. The sentinel is
    parsed as the second element only if the payload is exactly one complete value.
    """
    # The parser rejects numbers over 1,000 digits. After truncation they are still invalid as IDs.
    truncated = F.regexp_replace("payload", _STRING_OR_LONG_NUMBER_PATTERN, "$1$2")
    payload = F.when(F.octet_length("payload") > 1000, truncated).otherwise(
        F.col("payload")
    )
    sentinel = F.xxhash64("_json").cast("string")
    wrapped = F.concat(
        F.lit('{"all":['), "_json", F.lit(',{"type":"'), sentinel, F.lit('"}]}')
    )
    variant_schema = ", ".join(f"{name} variant" for name in _FIELDS)
    parsed_df = lines.withColumn("_json", payload).withColumns(
        {
            "_syntax": _parse(wrapped, "`all` array<struct<type: string>>"),
            "_fields": _parse(F.col("_json"), variant_schema),
        }
    )
    syntax = F.col("_syntax")
    first = F.get(syntax["all"], 0)
    second = F.get(syntax["all"], 1)
    is_object = (
        syntax[_CORRUPT_RECORD_COLUMN].isNull()
        & first.isNotNull()
        & second["type"].eqNullSafe(sentinel)
    )
    return parsed_df.withColumns({"_is_object": is_object, "_type": first["type"]})


def _parse(json: Column, schema: str) -> Column:
    return F.from_json(
        json,
        StructType.fromDDL(schema).add(_CORRUPT_RECORD_COLUMN, "string"),
        _STRICT_JSON_OPTIONS,
    )


def _strict_cast(variant: Column, type_name: str) -> Column:
    """Return the value only if its JSON type matches, so neither "7" nor 7.5 is coerced to an ID."""
    return F.when(
        F.schema_of_variant(variant) == type_name,
        F.try_variant_get(variant, "$", type_name),
    )


def _parse_timestamp(text: Column) -> Column:
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
