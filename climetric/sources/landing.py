"""The landing folder: daily CSV files as a listing and as numbered lines.

A landing folder is represented by two DataFrames:

* ``files``: ``file_path, size_bytes, modified_at`` - one row per file,
  including zero-byte files;
* ``lines``: ``file_path, line_no, line`` - the text of every CSV file, one row
  per line (without its newline), numbered from 1.

``read_landing_folder`` builds both from a real folder with splittable text
scans; stored copies of the two tables work the same way. Every reader below
parses lines with built-in expressions (quote-aware split, decimal parse), so a
file is never loaded whole into one task or through the driver.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climetric.functions.text import (
    csv_fields, empty_to_null, field_at, file_name, missing_to_null, parse_measure,
    strip_carriage_return, unescaped_path,
)
from climetric.operators.cleaning import attach_group_stat
from climetric.session import materialize
from climetric.schema import FIXED_COLUMNS, MEASURES, NULL_THRESHOLD_PCT, REQUIRED_COLUMNS

log = logging.getLogger("climetric.landing")

FILE_PATH = "file_path"
LINE_NO = "line_no"
LINE = "line"
#: Most file splits whose first line numbers are broadcast: at 128 MB each, 190 TB of text.
SPLIT_BROADCAST_LIMIT = 1_500_000


def list_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """The folder's files with size and modification time, zero-byte files included.

    This is the same file-status listing Spark's file sources make on the
    driver; file scans themselves skip empty files, which the audit must see.
    Raises FileNotFoundError when the folder does not exist.
    """
    sc = spark.sparkContext
    root = sc._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(root):
        raise FileNotFoundError(f"landing folder does not exist: {folder}")
    entries = []
    statuses = fs.listFiles(root, recursive)
    while statuses.hasNext():
        status = statuses.next()
        modified = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
        entries.append((status.getPath().toString(), int(status.getLen()), modified))
    return spark.createDataFrame(entries, "file_path string, size_bytes bigint, modified_at timestamp")


def read_landing_folder(spark: SparkSession, folder: str,
                        recursive: bool = False) -> tuple[DataFrame, DataFrame]:
    """List a folder and read its CSV files as numbered lines.

    Line numbers are exact on split files: within a file split, a line's
    position follows from its row id; the lines of earlier splits of the same
    file (a small per-split count) are added to it.
    """
    listing = list_folder(spark, folder, recursive)
    text = (spark.read.option("lineSep", "\n")
            .option("recursiveFileLookup", str(recursive).lower())
            .option("pathGlobFilter", "*.csv")
            .text(folder)
            .select(unescaped_path(F.col("_metadata.file_path")).alias(FILE_PATH),
                    F.col("_metadata.file_block_start").alias("__block"),
                    F.monotonically_increasing_id().alias("__id"),
                    F.col("value").alias(LINE)))
    blocks = text.groupBy(FILE_PATH, "__block").agg(
        F.min("__id").alias("__first_id"), F.count(F.lit(1)).alias("__n"))
    earlier = F.sum("__n").over(Window.partitionBy(FILE_PATH).orderBy("__block")
                                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select(FILE_PATH, "__block", "__first_id",
                            F.coalesce(earlier, F.lit(0)).alias("__before"))
    lines = (attach_group_stat(text, offsets, [FILE_PATH, "__block"], SPLIT_BROADCAST_LIMIT, how="inner")
             .select(FILE_PATH,
                     (F.col("__before") + F.col("__id") - F.col("__first_id") + 1).alias(LINE_NO),
                     LINE))
    return listing, lines


def csv_scan(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Every input CSV file of a folder read by position with the fixed schema."""
    _, lines = read_landing_folder(spark, folder, recursive)
    return fixed_schema_read(lines)


def is_input_file(path: Column) -> Column:
    """A landing input: the path ends in '.csv' (exact case) and the file name does
    not start with '_' or '.' (hidden or in-progress files)."""
    name = file_name(path)
    return path.endswith(".csv") & ~name.startswith("_") & ~name.startswith(".")


def input_files(files: DataFrame) -> DataFrame:
    """The listing restricted to input CSV files."""
    return files.where(is_input_file(F.col(FILE_PATH))).select(FILE_PATH, "size_bytes",
                                                                "modified_at")


def landing_input_check(files: DataFrame) -> DataFrame:
    """List the CSV inputs; warn when there is none. Never generates data."""
    inputs = input_files(files)
    if inputs.limit(1).count() == 0:
        log.warning("landing folder holds no CSV input file")
    return inputs


def _input_lines(lines: DataFrame) -> DataFrame:
    return (lines.where(is_input_file(F.col(FILE_PATH)))
            .select(FILE_PATH, LINE_NO, strip_carriage_return(F.col(LINE)).alias(LINE)))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after line 1 of input files that are not empty (carriage return dropped)."""
    return _input_lines(lines).where((F.col(LINE_NO) > 1) & (F.col(LINE) != ""))


def fixed_schema_read(lines: DataFrame) -> DataFrame:
    """Bind fields by position to Date, City and the five measures.

    Line 1 is skipped whatever it says; missing trailing fields are null and
    extra fields are ignored. Date and City keep their text (empty is null); a
    measure is its decimal number, NaN for exactly 'NaN', null otherwise.
    """
    parsed = data_lines(lines).withColumn("__f", csv_fields(F.col(LINE)))
    text_cols = [empty_to_null(field_at(F.col("__f"), i + 1)).alias(c)
                 for i, c in enumerate(FIXED_COLUMNS[:2])]
    measure_cols = [parse_measure(field_at(F.col("__f"), i + 3)).alias(m)
                    for i, m in enumerate(MEASURES)]
    return parsed.select(FILE_PATH, LINE_NO, *text_cols, *measure_cols)


def file_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per input file: ``header`` text of line 1 (null for a zero-byte file)
    and ``columns``, its comma-separated names in order."""
    first = (_input_lines(lines).where(F.col(LINE_NO) == 1)
             .select(FILE_PATH, F.col(LINE).alias("header")))
    return (input_files(files).join(first, FILE_PATH, "left")
            .select(FILE_PATH, "size_bytes", "header",
                    F.when(F.col("header").isNotNull(), csv_fields(F.col("header")))
                    .alias("columns")))


def file_row_counts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data rows per input file, including zero-byte and header-only files."""
    counts = data_lines(lines).groupBy(FILE_PATH).agg(F.count(F.lit(1)).alias("rows"))
    return (input_files(files).join(counts, FILE_PATH, "left")
            .select(FILE_PATH, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    (F.col("size_bytes") == 0).alias("empty_file")))


def header_variants(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct header layouts, the files using each and their data rows."""
    headers = file_headers(files, lines).join(file_row_counts(files, lines), FILE_PATH)
    fixed = F.array(*[F.lit(c) for c in FIXED_COLUMNS])
    return (headers.groupBy("header").agg(
        F.first("columns").alias("columns"),
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").cast("bigint").alias("rows"))
        .select("header", "columns", "files", "rows",
                F.coalesce(F.col("columns") == fixed, F.lit(False)).alias("matches_fixed_schema")))


def _with_header(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines of input files joined to their file's header names."""
    headers = file_headers(files, lines).where(F.col("columns").isNotNull()).select(
        FILE_PATH, "columns")
    return attach_group_stat(data_lines(lines), headers, [FILE_PATH], how="inner")


def read_by_header(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per (file, data line, header column) with the field as text.

    The value is null when the field is absent, empty or a missing-value token.
    """
    joined = _with_header(files, lines).withColumn("__f", csv_fields(F.col(LINE)))
    exploded = joined.select(FILE_PATH, LINE_NO, "__f",
                             F.posexplode("columns").alias("__pos", "column_name"))
    pos = (F.col("__pos") + 1).cast("int")
    return exploded.select(FILE_PATH, LINE_NO, pos.alias("column_pos"), "column_name",
                           missing_to_null(field_at(F.col("__f"), pos)).alias("value"))


def file_profile(files: DataFrame, lines: DataFrame,
                 required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per input file: its header ``columns`` (null for a zero-byte file),
    data ``rows``, and ``missing_<i>`` values for each required column, in one
    pass over the data lines. Materialised, since the audit reads it several times.
    """
    headers = file_headers(files, lines)
    named = headers.where(F.col("columns").isNotNull()).select(FILE_PATH, "columns")
    joined = (attach_group_stat(data_lines(lines), named, [FILE_PATH], how="inner")
              .withColumn("__f", csv_fields(F.col(LINE))))
    positions = {c: F.array_position(F.col("columns"), c).cast("int") for c in required}
    missing = [F.count_if((positions[c] > 0)
                          & missing_to_null(field_at(F.col("__f"), positions[c])).isNull())
               .alias(f"missing_{i}") for i, c in enumerate(required)]
    counts = joined.groupBy(FILE_PATH).agg(F.count(F.lit(1)).alias("rows"), *missing)
    profile = headers.select(FILE_PATH, "columns").join(counts, FILE_PATH, "left").select(
        FILE_PATH, "columns", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        *[F.coalesce(f"missing_{i}", F.lit(0)).cast("bigint").alias(f"missing_{i}")
          for i in range(len(required))])
    return materialize(profile, "file-profile")


def _null_profile(profile: DataFrame, required: tuple[str, ...]) -> DataFrame:
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.array_position(F.col("columns"), c) > 0).alias("present"),
                 F.col(f"missing_{i}").alias("missing"))
        for i, c in enumerate(required)])
    long = (profile.where(F.col("columns").isNotNull())
            .select(FILE_PATH, "rows", F.inline(entries)).where("present"))
    pct = F.when(F.col("rows") > 0, F.lit(100.0) * F.col("missing") / F.col("rows"))
    return long.select(
        FILE_PATH, "column_name", "rows", "missing", pct.alias("missing_pct"),
        F.coalesce(pct > F.lit(NULL_THRESHOLD_PCT), F.lit(False)).alias("over_threshold"))


def null_profile_by_file(files: DataFrame, lines: DataFrame,
                         required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Per input file and required column named in its header: rows, missing values,
    their percentage and whether it exceeds the audit threshold. When a header
    names a column twice, its first occurrence counts."""
    return _null_profile(file_profile(files, lines, required), required)


def missing_columns(files: DataFrame, lines: DataFrame,
                    required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Per input file, the required names its header lacks, sorted (all of them for
    a zero-byte file); extra columns are allowed."""
    need = F.array(*[F.lit(c) for c in required])
    have = F.coalesce(F.col("columns"), F.array().cast("array<string>"))
    return file_headers(files, lines).select(
        FILE_PATH, F.array_sort(F.array_except(need, have)).alias("missing"))


def _missing_column_issues(profile: DataFrame, required: tuple[str, ...]) -> DataFrame:
    need = F.array(*[F.lit(c) for c in required])
    have = F.coalesce(F.col("columns"), F.array().cast("array<string>"))
    return (profile.select(FILE_PATH, F.array_sort(F.array_except(need, have)).alias("__missing"))
            .where(F.size("__missing") > 0)
            .select(F.concat(file_name(F.col(FILE_PATH)), F.lit(": Missing columns "),
                             F.array_join("__missing", ", ")).alias("issue")))


def _null_rate_issues(profile: DataFrame, required: tuple[str, ...],
                      threshold_pct: float) -> DataFrame:
    return (_null_profile(profile, required)
            .where((F.col("rows") > 0) & (F.col("missing_pct") > F.lit(threshold_pct)))
            .select(F.concat(file_name(F.col(FILE_PATH)), F.lit(": "), F.col("column_name"),
                             F.lit(" has "), F.format_number("missing_pct", 1),
                             F.lit("% missing values")).alias("issue")))


def missing_column_issues(files: DataFrame, lines: DataFrame,
                          required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """'<file>: Missing columns A, B' for each input file lacking required columns
    (a zero-byte file lacks them all)."""
    return _missing_column_issues(file_headers(files, lines), required)


def null_rate_issues(files: DataFrame, lines: DataFrame,
                     threshold_pct: float = NULL_THRESHOLD_PCT,
                     required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """'<file>: <column> has <p>% missing values' above the threshold, p to one
    decimal with ties to even."""
    return _null_rate_issues(file_profile(files, lines, required), required, threshold_pct)


def quality_report(files: DataFrame, lines: DataFrame,
                   required: tuple[str, ...] = REQUIRED_COLUMNS,
                   threshold_pct: float = NULL_THRESHOLD_PCT) -> DataFrame:
    """One row: total data rows over the inputs and the sorted list of issues.

    Everything comes from one profile of the files (one pass over the data
    lines), so the audit reads the landing text once.
    """
    profile = file_profile(files, lines, required)
    counts = profile.select("rows", F.lit(None).cast("string").alias("issue"))
    issues = (_missing_column_issues(profile, required)
              .unionByName(_null_rate_issues(profile, required, threshold_pct))
              .select(F.lit(0).cast("bigint").alias("rows"), "issue"))
    return counts.unionByName(issues).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.array_sort(F.collect_list("issue")).alias("issues"))


def log_quality_report(report: DataFrame) -> dict:
    """Log the audit; issues are warnings and never stop a run."""
    row = report.first()
    result = {"total_rows": row["total_rows"], "issues": list(row["issues"] or [])}
    log.info("landing audit: %d data rows, %d issues", result["total_rows"],
             len(result["issues"]))
    for issue in result["issues"]:
        log.warning("landing audit: %s", issue)
    return result

