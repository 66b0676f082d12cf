"""Read and parse CSV exports of the source sheet. A malformed line does not affect any other line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.schema import RAW_COLUMN_TYPES
from riskloom.session import stage

STATUS_OK = "ok"
STATUS_FIELD_COUNT = "field_count"
STATUS_BAD_NUMBER = "bad_number"

_HEADER_PREFIX = "client_id,"
_CSV_OPTIONS = {"quote": '"', "escape": '"', "columnNameOfCorruptRecord": "unparsed"}
_NON_SEPARATOR_PATTERN = '"[^"]*"|[^,"]+|"'

# Spark's CSV parser also accepts values such as NaN, Inf and 12d as numbers, but they are invalid in the sheet.
_DECIMAL_PATTERN = r"([+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d\d?)?)?"
_INTEGER_PATTERN = r"([+-]?\d++)?"
_FIELD_PATTERNS = {
    "string": '("[^"]*+")++|(?!")[^,]*+',
    "double": f'{_DECIMAL_PATTERN}|"{_DECIMAL_PATTERN}"',
    "int": f'{_INTEGER_PATTERN}|"{_INTEGER_PATTERN}"',
}
_VALID_LINE_PATTERN = (
    r"\A"
    + ",".join(
        f"({_FIELD_PATTERNS[data_type]})" for data_type in RAW_COLUMN_TYPES.values()
    )
    + r"\z"
)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files into the ``export_lines`` schema: ``(file_name, line_no, line)``.

    Large files are split into blocks and read in parallel. Lines are numbered within each block, then
    offset by the number of lines in the file's preceding blocks.
    """
    lines_df = stage(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("block")
    offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(F.count("*").alias("n"), F.max("place").alias("last_place"))
        .select(
            "file_name",
            "block",
            (F.sum("n").over(cumulative_window) - F.col("last_place")).alias("shift"),
        )
    )
    return lines_df.join(offsets_df, ["file_name", "block"]).selectExpr(
        "file_name", "place + shift AS line_no", "line"
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``status`` and the sheet's typed columns, which are null unless the status is ``ok``.

    Empty lines and headers are dropped at any position because exports may be concatenated.
    """
    line = F.col("line")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RAW_COLUMN_TYPES.items()
    )
    parsed = F.from_csv(line, f"{schema}, unparsed string", _CSV_OPTIONS)
    n_fields = F.length(F.regexp_replace(line, _NON_SEPARATOR_PATTERN, "")) + 1
    status = (
        F.when(
            line.rlike(_VALID_LINE_PATTERN) & F.col("parsed.unparsed").isNull(),
            STATUS_OK,
        )
        .when(n_fields != len(RAW_COLUMN_TYPES), STATUS_FIELD_COUNT)
        .otherwise(STATUS_BAD_NUMBER)
    )
    return (
        lines_df.filter((line != "") & ~line.startswith(_HEADER_PREFIX))
        .withColumn("parsed", parsed)
        .withColumn("status", status)
        .withColumn("parsed", F.when(F.col("status") == STATUS_OK, F.col("parsed")))
        .select(
            *lines_df.columns,
            "status",
            *[f"parsed.{name}" for name in RAW_COLUMN_TYPES],
        )
    )
