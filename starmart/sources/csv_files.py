"""Read CSV deliveries as raw strings.

Fields are comma-delimited. Only double-quoted fields may contain commas, line breaks or quotes,
and embedded quotes are escaped by doubling. Backslashes are literal. An unquoted empty field is
null, while a quoted one is the empty string. Each record is validated independently, whether it
comes from a file or from a table of records.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    isnull,
    last,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from starmart.concurrency import run_concurrently
from starmart.operators.numbering import POSITION, sequential_id, with_position
from starmart.operators.skew import deduplicate_hot_keys
from starmart.sources.scratch import materialize

RECORD_KEY = ("file_name", "record_no")
# A quoted field that spans more lines than this is treated as unclosed.
MAX_RECORD_LINES = 1_000_000

# A field is either quoted or contains no quotes, commas or line breaks.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'"{_QUOTED_TEXT}"|[^",\r\n]*+'
_ENDS_IN_QUOTES = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'

_DIALECT = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # If unset, this defaults to the NUL character, which would be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    # Spark reads this value as null. The default is the empty string, which must be preserved
    # when quoted, so use a sentinel with Unicode noncharacters that won't appear in the data.
    "nullValue": "\ufdd0null\ufdd1",
}


class Delivery(NamedTuple):
    """Parsed records from a set of CSV files, excluding headers.

    ``rows`` has ``row_no`` (1-based, ordered by file and record), followed by the string columns.
    ``rejected`` has the ``file_name``, ``record_no``, ``body`` and ``reason`` ('field_count' or
    'bad_quoting') of each malformed record. ``keys`` has the file name and number of every record.
    """

    rows: DataFrame
    rejected: DataFrame
    keys: DataFrame


class InvalidDeliveryError(RuntimeError):
    """Raised when a delivery can't be ingested. None of its data has been published."""


def text_schema(columns: Sequence[str]) -> StructType:
    """Build an all-string schema to prevent type inference and casting."""
    return StructType([StructField(name, StringType()) for name in columns])


def is_well_formed(body_column: str, fields: int | None = None) -> Column:
    """Check a record's quoting and, if given, field count. Spark's parser accepts stray quotes."""
    quantifier = "*+" if fields is None else f"{{{fields - 1}}}"
    return col(body_column).rlike(rf"\A(?:{_FIELD})(?:,(?:{_FIELD})){quantifier}\z")


def split_fields(body_column: str) -> Column:
    """Split a well-formed record into an array of unquoted fields.

    ``from_csv`` would truncate the record at a U+FFFF and drop a leading U+FEFF.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).when(field != "", field)

    raw_fields = regexp_extract_all(concat(body_column, lit(",")), lit(f"({_FIELD}),"))
    return transform(raw_fields, unquote)


def validate_records(records: DataFrame, fields: int) -> DataFrame:
    """Deduplicate and materialize non-header records with a rejection ``reason`` or a position.

    Record bodies are shuffled once, by range partitioning on the record key, which co-locates
    duplicates. Valid records sort first in each partition so that their positions are contiguous.
    """
    data = deduplicate_hot_keys(records.filter("record_no != 0"), RECORD_KEY)
    reject_reason = when(is_well_formed("body"), "field_count").otherwise("bad_quoting")
    validated = (
        data.repartitionByRange(*RECORD_KEY)
        .dropDuplicates(list(RECORD_KEY))
        .withColumn("reason", when(~is_well_formed("body", fields), reject_reason))
        .sortWithinPartitions("reason", *RECORD_KEY)
    )
    indexed = with_position(validated).withColumn(
        POSITION, when(isnull("reason"), col(POSITION))
    )
    return materialize(indexed, "records")


def parse_records(records: DataFrame, columns: Sequence[str]) -> Delivery:
    """Parse (file_name, record_no, body) records into a delivery, preserving non-body columns."""
    validated = validate_records(records, len(columns))
    valid_records = validated.dropna(subset=POSITION).withColumns(
        {"row_no": sequential_id(validated), "fields": split_fields("body")}
    )
    fields = (col("fields")[index].alias(name) for index, name in enumerate(columns))
    return _build_delivery(
        valid_records.select("row_no", *fields, *records.drop("body").columns),
        validated,
    )


def read_csv_records(
    records: DataFrame, columns: Sequence[str], folder: str
) -> Delivery:
    """Write (file_name, record_no, body) records as CSV files in ``folder`` and read them back.

    Output files are evenly sized regardless of the source file sizes, and each record is prefixed
    with its position in the delivery. Only records with bad quoting are excluded, because a stray
    quote would make the parser merge adjacent records.
    """
    spark = records.sparkSession
    validated = validate_records(records.select(*RECORD_KEY, "body"), len(columns))
    lines = validated.filter("reason IS DISTINCT FROM 'bad_quoting'")
    lines = lines.select(concat_ws("", POSITION, lit(","), "body"))
    field_count_errors = validated.filter("reason = 'field_count'")
    max_commas_df = field_count_errors.agg(F.max(regexp_count("body", lit(","))))
    _, row_no, (max_commas,) = run_concurrently(
        spark,
        lambda: lines.write.text(folder),
        lambda: sequential_id(validated),
        max_commas_df.first,
    )

    parsed = spark.read.options(**_DIALECT).csv(
        folder,
        schema=text_schema([POSITION, *columns]),
        multiLine=True,
        lineSep="\n",
        mode="DROPMALFORMED",
        maxColumns=len(columns) + (max_commas or 0) + 2,
    )
    parsed = parsed.withColumn(POSITION, col(POSITION).cast("long")).dropna(
        subset=POSITION
    )
    return _build_delivery(parsed.select(row_no.alias("row_no"), *columns), validated)


def read_csv_files(
    spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool = True
) -> Delivery:
    """Read the CSV files at ``path`` as a delivery; see :func:`records_in_files`."""
    delivery = parse_records(records_in_files(spark, path, multi_line), columns)
    return delivery._replace(rows=delivery.rows.drop(*RECORD_KEY))


def records_in_files(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read UTF-8 files as (file_name, record_no, body), with each file's header as record 0.

    Lines end with LF or CRLF. With ``multi_line``, quoted fields may span lines and each file is
    processed by a single task. If a multiline record has bad quoting, a stray quote may have merged
    valid records into it, so the delivery is rejected. Without ``multi_line``, every line is a
    record and files of any size can be split across tasks.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("body"),
    )
    lines = materialize(with_position(lines), "lines")
    records = _join_lines(lines) if multi_line else _number_lines(lines)
    records = records.select(
        *RECORD_KEY, regexp_replace("body", r"\r\z", "").alias("body")
    )

    # A file with CR-only line endings would otherwise be read as one long header.
    header_has_cr = (col("record_no") == 0) & col("body").contains("\r")
    spans_lines = col("body").contains("\n") | header_has_cr
    if (
        malformed := records.filter(spans_lines & ~is_well_formed("body"))
        .drop("body")
        .first()
    ):
        raise InvalidDeliveryError(
            f"Record {malformed.record_no} of {malformed.file_name} has bad quoting and spans lines"
        )
    return records


def _build_delivery(rows: DataFrame, validated: DataFrame) -> Delivery:
    return Delivery(
        rows,
        validated.dropna(subset="reason").drop(POSITION),
        validated.select(*RECORD_KEY),
    )


def _number_lines(lines: DataFrame) -> DataFrame:
    splits = lines.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max(POSITION).alias("last")
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = splits.select(
        "file_name", "split", (running_count - 1 - col("last")).alias("shift")
    )
    numbered = lines.join(materialize(offsets, "splits"), ["file_name", "split"])
    return numbered.withColumn("record_no", col(POSITION) + col("shift"))


def _join_lines(lines: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file_name").orderBy("split", POSITION)
    cumulative, preceding = (
        file_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    opens = col("opens")
    stays_open = col("stays_open")
    # Each line preserves, toggles or resets the quote state (open or closed). Only toggles after
    # the most recent reset affect the current state.
    toggle_count = F.sum((opens > stays_open).cast("int")).over(cumulative)
    last_reset = last(when(opens == stays_open, opens + col("flips")), True).over(
        cumulative
    )
    ends_record = (coalesce(last_reset, lit(0)) + col("flips")) % 2 == 0
    previous_end = coalesce(
        F.max(when(col("ends"), col("line"))).over(preceding), lit(0)
    )
    records = (
        lines.withColumn("opens", col("body").rlike(_ENDS_IN_QUOTES).cast("int"))
        .withColumn(
            "stays_open", concat(lit('"'), "body").rlike(_ENDS_IN_QUOTES).cast("int")
        )
        .withColumns({"flips": toggle_count, "line": count("*").over(cumulative)})
        .withColumn("ends", ends_record)
        .withColumns(
            {"record_no": count_if("ends").over(preceding), "start": previous_end}
        )
        .filter(col("line") - col("start") <= MAX_RECORD_LINES)
        .groupBy(*RECORD_KEY)
        .agg(sort_array(collect_list(struct("line", "body"))).alias("lines"))
    )
    joined = records.select(*RECORD_KEY, array_join("lines.body", "\n").alias("body"))
    return materialize(joined, "records")
