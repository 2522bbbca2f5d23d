"""Report files stored as text lines: selecting, parsing and merging them.

The input has one row per line: ``line_id, file_id, report, file_name,
line_no, line``. Line 1 of a file is its header. Parsing happens in the JVM
with regular expressions, and every step works on all files at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carelake.functions.csv_fields import parse_fields, split_records, strip_carriage_return

# The six columns every report file carries, in order.
REPORT_COLUMNS = ("facility", "site_id", "indicator", "gender", "age_band", "patients")
EXPECTED_HEADER = ",".join(REPORT_COLUMNS)


def select_report_files(lines: DataFrame, report: str) -> DataFrame:
    """Lines of the files named ``<report>_...`` (case-sensitive).

    The underscore keeps ``REPORT_10`` files out of ``REPORT_1``. A report with
    no files simply gives no rows.
    """
    return lines.where(F.col("file_name").startswith(f"{report}_"))


def tag_reports(lines: DataFrame, reports: Sequence[str]) -> DataFrame:
    """Add ``report`` (replacing any stored one) from the file-name prefix; unmatched files drop.

    One pass over all lines: each line is matched against every report name
    at once, so a file belonging to two reports would appear under both.
    """
    names = F.array(*[F.lit(r) for r in reports])
    matches = F.filter(names, lambda r: F.col("file_name").startswith(F.concat(r, F.lit("_"))))
    return lines.drop("report").withColumn("report", F.explode(matches))


def header_lines(lines: DataFrame) -> DataFrame:
    """(file_id, header) with the header's carriage return removed."""
    return lines.where(F.col("line_no") == 1).select("file_id", strip_carriage_return("line").alias("header"))


def header_mismatch_files(lines: DataFrame, expected: str = EXPECTED_HEADER) -> DataFrame:
    """Files whose header line differs exactly from ``expected``, with their data line count.

    One grouping by file: the header and the line count are found together.
    """
    files = (lines.groupBy("file_id")
             .agg(F.first("report").alias("report"), F.first("file_name").alias("file_name"),
                  F.max(F.when(F.col("line_no") == 1, strip_carriage_return("line"))).alias("header"),
                  F.count_if(F.col("line_no") != 1).alias("data_lines")))
    return (files.where(~F.col("header").eqNullSafe(F.lit(expected)))
            .select("file_id", "report", "file_name", "header", "data_lines"))


def parse_report_files(lines: DataFrame, columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """Every non-header line as ``columns`` of text, matched to its file's header by name.

    A file whose header swaps two names still lands right. Headers are one
    row per file; they are joined to the data lines on ``file_id``.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_id").alias("_hfile"), parse_fields("line").alias("_names"))
    data = lines.where(F.col("line_no") != 1).select(
        "file_id", "line_no", "report", parse_fields("line").alias("_values"))
    joined = data.join(headers, F.col("file_id") == F.col("_hfile"), "left")

    def value(name: str):
        pos = F.array_position(F.col("_names"), name)
        return F.when(pos > 0, F.try_element_at(F.col("_values"), pos.cast("int"))).alias(name)

    return joined.select("file_id", "line_no", "report", *[value(c) for c in columns])


def parse_by_position(lines: DataFrame, columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """Each line's first fields as ``columns``, whatever the file's own header says."""
    fields = parse_fields("line")
    return lines.select(*[F.try_element_at(fields, F.lit(i + 1)).alias(c) for i, c in enumerate(columns)])


def drop_header_rows(rows: DataFrame, column: str = "facility", mode: str = "contains") -> DataFrame:
    """Drop header lines left inside merged data.

    ``contains`` (the default) drops a row whose ``column`` is NULL or holds
    the column name anywhere (case-sensitive), so names such as 'Main
    facility' go too; ``exact`` drops only rows equal to the name.
    """
    if mode == "contains":
        return rows.where(F.col(column).isNotNull() & ~F.col(column).contains(column))
    if mode == "exact":
        return rows.where(~F.col(column).eqNullSafe(F.lit(column)))
    raise ValueError(f"unknown header filter mode {mode!r}")


def amalgamate(lines: DataFrame, report: str, columns: Sequence[str] = REPORT_COLUMNS,
               expected: str = EXPECTED_HEADER) -> DataFrame:
    """All lines of one report's files as one CSV table, fields by position.

    As a plain concatenation of files would, exactly one line equal to the
    expected header is taken as the header and left out; every other line,
    other files' headers included, is a row. The header line to leave out is
    one scalar (the smallest matching ``line_id``).
    """
    selected = select_report_files(lines, report)
    is_header = strip_carriage_return("line") == F.lit(expected)
    first_header = selected.where(is_header).agg(F.min("line_id").alias("_hid")).first()["_hid"]
    if first_header is not None:
        selected = selected.where(F.col("line_id") != F.lit(first_header))
    return parse_by_position(selected, columns)


def merge_reports(lines: DataFrame, reports: Sequence[str], columns: Sequence[str] = REPORT_COLUMNS,
                  expected: str = EXPECTED_HEADER) -> tuple[DataFrame, DataFrame]:
    """Merge each report's files into rows tagged with the report, dropping header rows.

    Files whose header differs from ``expected`` are left out; they are
    returned as the second result so the caller can list them.
    """
    tagged = tag_reports(lines, reports)
    bad = header_mismatch_files(tagged, expected)
    good = tagged.join(bad.select(F.col("file_id").alias("_bad")), F.col("file_id") == F.col("_bad"), "left_anti")
    rows = drop_header_rows(parse_report_files(good, columns))
    return rows.select("report", *columns), bad


# What a merge leaves beside the files it read; never an input itself.
MERGED_FILE = "_amalgamated.csv"


def _whole_files(spark: SparkSession, folder: str, name_glob: str) -> DataFrame:
    """(path, file_name, records) of the folder's matching files, without merged ones.

    Each file is one row, split into CSV records where a line ends outside quotes. Files of one
    site and report are small; many of them are read in parallel.
    """
    files = (spark.read.schema(StructType([StructField("value", StringType())]))
             .option("wholetext", "true").option("pathGlobFilter", name_glob).format("text").load(folder)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"), "value"))
    return (files.where(~F.col("file_name").endswith(MERGED_FILE))
            .select("path", "file_name", split_records("value").alias("records")))


def read_report_file_lines(spark: SparkSession, folder: str, name_glob: str = "REPORT_*.results.csv") -> DataFrame:
    """Report CSV files of a flat folder as rows shaped like a stored line table.

    Files are picked by name (``name_glob``; a glob with no match gives no rows), so the merge
    functions above work on them unchanged. A line is a CSV record: a quoted value may hold line
    breaks. ``report`` is the name up to the last ``_<site>.results.csv``.
    """
    lines = _whole_files(spark, folder, name_glob).select("path", "file_name", F.posexplode("records").alias("_pos", "line"))
    return lines.select(
        F.xxhash64("path", "_pos").alias("line_id"),
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("file_name", r"^(.*)_[^_]*$", 1).alias("report"),
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "line",
    )


def read_report_files(spark: SparkSession, folder: str, reports: Sequence[str]) -> DataFrame:
    """(report, path, file_name, header, records) of each file named ``<report>_...`` in a folder.

    Files of the same name in different subfolders stay apart by their path. ``records`` leaves the header out.
    """
    files = tag_reports(_whole_files(spark, folder, "*"), reports)
    return files.select("report", "path", "file_name", strip_carriage_return(F.get("records", F.lit(0))).alias("header"),
                        F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0))).alias("records"))


def merge_files(files: DataFrame, columns: Sequence[str] = REPORT_COLUMNS,
                expected: str = EXPECTED_HEADER) -> tuple[DataFrame, DataFrame]:
    """Rows of all files with the expected header, without header rows; and the files with another header.

    A file's records are still together, so nothing is joined or shuffled: each file is judged
    and parsed where it was read.
    """
    fits = F.col("header").eqNullSafe(F.lit(expected))
    records = files.where(fits).select("report", F.explode("records").alias("line"))
    values = records.select("report", parse_fields("line").alias("_values"))
    rows = values.select("report", *[F.get("_values", F.lit(i)).alias(c) for i, c in enumerate(columns)])
    return drop_header_rows(rows), files.where(~fits).select("report", "path", "file_name", "header")
