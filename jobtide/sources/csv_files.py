"""CSV I/O for spreadsheets and dashboards: UTF-8, a header row, doubled quotes and CRLF line endings."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    from_csv,
    ifnull,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from jobtide.schemas import column_names
from jobtide.session import together
from jobtide.sources import files

LINE_TERMINATOR = "\r\n"

# A record ends at the first unquoted line break.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+")++'
# The low bits of `monotonically_increasing_id` hold the zero-based row index within a partition.
_IDS_PER_PARTITION = 1 << 33


def write_csv(df: DataFrame, folder: str) -> int:
    """Write `df` as CSV to a new `folder` and return the row count.

    Each partition becomes a part file with a header, preserving row order. Lines are formatted
    manually because Spark's CSV writer replaces line feeds inside values with the record separator.
    """
    header = ",".join(df.columns)
    line = concat_ws(
        ",",
        *[
            ifnull(_format_field(col(column), dtype), lit(""))
            for column, dtype in df.dtypes
        ],
    )
    is_first_row = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    lines = df.select(
        concat(when(is_first_row, header + LINE_TERMINATOR).otherwise(""), line)
    )

    spark = df.sparkSession
    observation = Observation()
    lines.observe(observation, count("*").alias("rows")).write.text(
        folder, lineSep=LINE_TERMINATOR
    )
    row_count = observation.get["rows"]
    if row_count == 0:
        files.write_text_atomic(
            spark, folder, "part-00000.csv", header + LINE_TERMINATOR
        )
        return row_count
    parts = [f"{folder}/{part}" for part in files.list_visible_children(spark, folder)]
    together(
        spark,
        *[
            partial(files.publish, spark, part, part.removesuffix(".txt") + ".csv")
            for part in parts
        ],
    )
    return row_count


def _format_field(value: Column, dtype: str) -> Column:
    text = value.cast("string")
    if dtype == "double":
        # Avoid scientific notation: a plain cast would write a salary of twelve million as 1.2E7.
        decimal_text = regexp_replace(
            value.try_cast("decimal(26,10)").cast("string"), r"(?<=\d)0+$", ""
        )
        return when(
            (F.abs(value) >= 1e7) & (F.abs(value) < 1e16), decimal_text
        ).otherwise(text)
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[",\r\n]'), quoted).otherwise(text)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the CSV files at `path`. Empty fields become null, and a header mismatch is an error."""
    options = {
        "escape": '"',
        "lineSep": LINE_TERMINATOR,
        "multiLine": "true",
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(schema)
        .options(header="true", enforceSchema="false", **options)
        .csv(path)
    )


def has_header(schema: str) -> Column:
    """Check whether `file_text` starts with a header matching the columns of `schema` exactly and in order."""
    header_pattern = ",".join(f'"?{name}"?' for name in column_names(schema))
    return coalesce(
        col("file_text").rlike(rf"\A\uFEFF?{header_pattern}(?:[\r\n]|\z)"), lit(False)
    )


def parse_csv_files(text_files: DataFrame, schema: str) -> DataFrame:
    """Parse files that pass `has_header` into string columns. Callers must handle the skipped files."""
    string_schema = ", ".join(f"{name} string" for name in column_names(schema))
    lines = posexplode(regexp_extract_all("file_text", lit(_RECORD_PATTERN), 0)).alias(
        "line_no", "line"
    )
    return (
        text_files.filter(has_header(schema))
        .select("file_name", lines)
        .filter("line_no > 0")
        .select(
            "file_name", inline(array(from_csv("line", string_schema, {"escape": '"'})))
        )
    )
