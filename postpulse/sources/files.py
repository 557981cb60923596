"""Readers and writers for the collector's text formats, CSV and JSON lines.

Both round-trip losslessly: quotes, backslashes, line breaks, padding and microseconds are preserved,
and null is distinct from the empty string. Files are UTF-8 and may be compressed. Readers return
one row per record with its `file_name` and `status`, plus `raw_text` for rejected records.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.session import create_local_df
from postpulse.sources import schemas
from postpulse.sources.feed import STATUS_OK, decode_lines
from postpulse.storage.location import Location

# Multiline CSV is not splittable, so a single task must read each file.
MAX_CSV_RECORDS = 1_000_000

# Compressed JSON lines files are not splittable either.
MAX_JSON_RECORDS = 250_000

_WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Every table's last column is a timestamp, so the format must accept the trailing CR of a CRLF.
_READ_TIMESTAMP_FORMAT = "yyyy-MM-dd['T'][' ']HH:mm:ss[.SSSSSS]['\r']"

# RFC 4180. An explicit line separator stops the parser from normalizing line endings inside quotes.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_REQUIRED_COLUMNS = {
    "posts": ("post_id", "created_at"),
    "interactions": ("interaction_id", "post_id", "ts", "collected_at"),
}


def write_csv(df: DataFrame, folder: Location, compression: str = "none") -> None:
    """Write CSV files with headers. Null is written as an empty field and the empty string as `""`."""
    writer = df.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=MAX_CSV_RECORDS, compression=compression
    )
    writer.option("timestampNTZFormat", _WRITE_TIMESTAMP_FORMAT).csv(
        folder.path, "overwrite", header=True
    )


def write_json_lines(
    records: DataFrame, folder: Location, compression: str = "none"
) -> None:
    """Write one JSON object per row, omitting null fields."""
    writer = records.write.options(
        timestampNTZFormat=_WRITE_TIMESTAMP_FORMAT, compression=compression
    )
    writer.option("maxRecordsPerFile", MAX_JSON_RECORDS).json(folder.path, "overwrite")


def to_collector_records(posts: DataFrame) -> DataFrame:
    """Convert posts to the collector's JSON record schema."""
    return posts.selectExpr(
        "'post' AS type", "post_id", "user_id", "content", "created_at AS ts"
    )


def read_csv(spark: SparkSession, paths: Sequence[str], table: str) -> DataFrame:
    """Read 'posts' or 'interactions' CSV files using that table's schema.

    The status is 'header' for the expected header, 'malformed' for the wrong number of fields,
    'bad_field' for an invalid or missing required value, otherwise 'ok'. Materialize the result
    before selecting columns, because Spark does not detect parse errors in pruned columns.
    """
    schema = StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[table])
    columns = list(schema.names)
    raw_text = F.col("raw_text")
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "maxColumns": 1 << 20,
        "timestampNTZFormat": _READ_TIMESTAMP_FORMAT,
        "columnNameOfCorruptRecord": "raw_text",
        # Unquoted empty fields are always null. A random marker keeps quoted ones as empty strings.
        "nullValue": uuid.uuid4().hex,
    }
    parsed_df = spark.read.options(**options).csv(
        list(paths), schema.add("raw_text", "string")
    )

    n_fields = 1 + F.regexp_count(
        F.regexp_replace(raw_text, '"[^"]*"?', ""), F.lit(",")
    )
    is_complete = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS[table])
    )
    status = (
        F.when(raw_text.isNull() & is_complete, STATUS_OK)
        .when(F.translate(raw_text, '"\r\n\ufeff', "") == ",".join(columns), "header")
        .when(n_fields != len(columns), "malformed")
        .otherwise("bad_field")
    )
    payload = F.coalesce(
        F.regexp_replace(raw_text, r"\A\n+|\r?\n\z", ""),
        _reconstruct_raw_record(columns),
    )
    classified_df = parsed_df.withColumns(
        {"file_name": F.col("_metadata.file_path"), "status": status}
    )
    return classified_df.withColumn("raw_text", _payload_if_rejected(payload))


def validate_and_drop_headers(
    records: DataFrame, n_files: int | None = None
) -> DataFrame:
    """Drop headers from materialized `read_csv` output, and reject files without a valid header.

    Column order in such files is unknown, so all their records get the status 'bad_header'.
    Records are not shuffled; only the file names, which the driver has listed, are broadcast.
    Headers are collected once, eagerly. If all `n_files` have one, the join is skipped, so filters
    on the status can still be pushed down to the scan.
    """
    columns = records.columns[:-3]
    is_header = F.col("status") == "header"
    headers = (
        records.filter(is_header).selectExpr("file_name", "true").distinct().collect()
    )
    if len(headers) == n_files:
        return records.filter(~is_header)
    valid_files_df = create_local_df(
        records.sparkSession, headers, "file_name string, has_header boolean"
    )
    return (
        records.filter(~is_header)
        .join(F.broadcast(valid_files_df), "file_name", "left")
        .withColumn("status", F.expr("if(has_header, status, 'bad_header')"))
        .withColumn(
            "raw_text",
            _payload_if_rejected(
                F.coalesce("raw_text", _reconstruct_raw_record(columns))
            ),
        )
        .drop("has_header")
    )


def read_json_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read every line, including empty ones, and validate and decode it with `decode_lines`."""
    lines = spark.read.text(list(paths), lineSep="\n")
    decoded_df = decode_lines(
        lines.selectExpr("_metadata.file_path AS file_name", "value AS payload")
    )
    return decoded_df.withColumn(
        "raw_text", _payload_if_rejected(F.col("payload"))
    ).drop("payload")


def _reconstruct_raw_record(columns: Sequence[str]) -> Column:
    """Serialize a record back to CSV, since Spark discards the raw text when parsing succeeds."""
    options = {name: str(value) for name, value in _CSV_OPTIONS.items()}
    return F.to_csv(
        F.struct(*columns), options | {"timestampNTZFormat": _WRITE_TIMESTAMP_FORMAT}
    )


def _payload_if_rejected(payload: Column) -> Column:
    return F.when(F.col("status") != STATUS_OK, payload)
