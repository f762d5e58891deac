"""CSV sources: fixed-schema loads, schema inference for exploration, and
text-to-timestamp coercion.

Fixed-schema loads follow the source files' conventions: a header line, comma
delimiter, fields bound by position, quotes escaped by doubling, and only an
unquoted empty field read as NULL (a quoted empty string stays empty). A
value that does not fit its type fails the load. Fields may hold line breaks:
``csv_records`` finds the records of such files while many tasks share a file;
``load_csv`` reads them with Spark's multi-line mode, one task per file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import TableSpec, ddl

# Sources whose text fields may hold line breaks.
MULTILINE_SOURCES = frozenset({"raw_reviews"})

# A NULL marker that never occurs in the files, so only the bare empty field
# becomes NULL and a quoted empty string stays an empty string.
_UNUSED_NULL = "\u0000<null>\u0000"

# The rows of a window before the current one.
_EARLIER = (Window.unboundedPreceding, -1)


def load_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read one source file with its fixed schema; a malformed value fails the read."""
    return (spark.read.schema(spec.schema)
            .option("header", True)
            .option("sep", ",")
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", _UNUSED_NULL)
            .option("emptyValue", "")
            .option("multiLine", spec.name in MULTILINE_SOURCES)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a CSV file by its header names with column types inferred from the values.

    Meant for exploring a new source before its fixed schema is written;
    inference reads the data an extra time, so production loads use
    ``load_csv``.
    """
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("quote", '"').option("escape", '"')
            .option("multiLine", multiline)
            .csv(path))


def parse_timestamps(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn text columns into timestamps without zone; unparsable text becomes NULL.

    Surrounding spaces are ignored. Other columns pass through unchanged.
    """
    wanted = set(cols)
    return df.select(*[
        F.trim(F.col(c)).try_cast("timestamp_ntz").alias(c) if c in wanted else F.col(c)
        for c in df.columns
    ])


def _placed_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with what their block of the file tells about their place.

    ``before_block`` counts the file's lines with an odd number of quotes before
    the block. A ``plain`` line is a record of its own, whatever its place in the
    block. The header line is never plain, nor are lines that look like it.
    """
    text = F.when(F.col("block") == 0, F.xxhash64("value"))
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("in_block"), F.min_by(text, "line").alias("header")).select(
        "file", "block", "in_block", "header", F.dense_rank().over(Window.orderBy("file")).alias("file_number"),
        F.coalesce(F.sum("in_block").over(Window.partitionBy("file").orderBy("block").rowsBetween(*_EARLIER)), F.lit(0)).alias("before_block"))
    # A block is one split of a file, so there are about as many rows here as the scan has tasks.
    return lines.join(F.broadcast(blocks), ["file", "block"]).withColumn(
        "plain", (F.col("in_block") == 0) & (F.col("before_block") % 2 == 0) & ((F.col("block") > 0) | (text != F.col("header"))))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Each record of the CSV files under ``path`` as one text, without each file's header line.

    A quoted field may hold line breaks, so a record can span lines, yet many
    tasks read one file in blocks. A line with an odd number of quotes opens or
    closes such a record. Counting these lines, first per block and then within
    the blocks that have any, tells every line's place: an even number before it
    means that it begins a record, and half the number names the record. Blocks
    without such lines are neither sorted nor moved. Lines that are moved carry
    their file's number instead of its long path.
    """
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), (quotes % 2).alias("odd"))
    placed = _placed_lines(lines)

    order = Window.partitionBy("file_number", "block").orderBy("line")
    sorted_lines = placed.where(~F.col("plain")).select(
        "file_number", "block", "line", "value", "odd", F.row_number().over(order).alias("nth"),
        (F.col("before_block") + F.coalesce(F.sum("odd").over(order.rowsBetween(*_EARLIER)), F.lit(0))).alias("before")) \
        .where((F.col("block") > 0) | (F.col("nth") > 1))
    whole = (F.col("before") % 2 == 0) & (F.col("odd") == 0)
    joined = sorted_lines.where(~whole).groupBy("file_number", F.floor(F.col("before") / 2)).agg(
        F.array_sort(F.collect_list(F.struct("block", "line", "value")))["value"].alias("lines"))
    records = placed.where("plain").select("value").union(sorted_lines.where(whole).select("value")) \
        .union(joined.select(F.array_join("lines", "\n")))
    # A file written with \r\n leaves \r behind the last field.
    return records.select(F.regexp_replace("value", r"\r\z", "").alias("record")).where(F.col("record") != "")


def parse_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of ``csv_records`` in the columns of ``spec``, bound by position.

    ``malformed`` holds the record's text where a value does not fit its column's
    type or the number of fields is wrong, else NULL.
    """
    parsed = F.from_csv("record", f"{ddl(spec.schema)}, malformed string", {
        "sep": ",", "quote": '"', "escape": '"', "nullValue": _UNUSED_NULL, "emptyValue": "", "multiLine": "true",
        "maxCharsPerColumn": "-1", "columnNameOfCorruptRecord": "malformed",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"})
    return records.select(parsed.alias("row")).select("row.*")
