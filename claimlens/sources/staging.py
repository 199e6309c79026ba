"""The staging area: which entries are data files, which datasets can be
loaded, and reading a dataset from all of its files.

A listing has one row per entry: ``path, dataset, file_name, size_bytes,
modified_at``. It can come from a stored inventory table or from the file
system itself (``list_staging``, built on Spark's ``binaryFile`` source, which
lists and filters files on the executors without reading their contents).

A data file is an entry whose name does not start with '_' or '.' and whose
extension, the text after the last dot, is exactly 'csv' or 'parquet'. A
dataset is loadable when it has data files and all share one extension.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.csv import csv_values
from claimlens.operators.joins import broadcast_if_small
from claimlens.session import saved
from claimlens.sources import csv_lines

log = logging.getLogger("claimlens")

DATA_FORMATS = ("csv", "parquet")


def extension(file_name: Column) -> Column:
    """Text after the last dot, or NULL when the name has no dot."""
    return F.when(file_name.contains("."), F.substring_index(file_name, ".", -1))


def is_data_file(file_name: Column) -> Column:
    hidden = file_name.startswith("_") | file_name.startswith(".")
    return ~hidden & F.coalesce(extension(file_name).isin(*DATA_FORMATS), F.lit(False))


def classify(listing: DataFrame) -> DataFrame:
    """Adds ``is_data`` and ``format`` (the extension of a data file, else NULL)."""
    data = is_data_file(F.col("file_name"))
    return listing.withColumn("is_data", data).withColumn("format", F.when(data, extension(F.col("file_name"))))


def staging_inventory(listing: DataFrame) -> DataFrame:
    """Per dataset: data files by format, ignored entries, data bytes and a
    verdict: the format when all data files share it, 'empty' or 'mixed'."""
    c = classify(listing)
    per_dataset = c.groupBy("dataset").agg(
        F.count(F.when(F.col("format") == "csv", 1)).alias("csv_files"),
        F.count(F.when(F.col("format") == "parquet", 1)).alias("parquet_files"),
        F.count(F.when(~F.col("is_data"), 1)).alias("ignored_files"),
        F.coalesce(F.sum(F.when(F.col("is_data"), F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("data_bytes"),
    )
    verdict = (
        F.when((F.col("csv_files") > 0) & (F.col("parquet_files") > 0), "mixed")
        .when(F.col("csv_files") > 0, "csv")
        .when(F.col("parquet_files") > 0, "parquet")
        .otherwise("empty")
    )
    return per_dataset.withColumn("verdict", verdict)


def load_plan(listing: DataFrame) -> DataFrame:
    """One row per data file of each loadable dataset: dataset, path, format."""
    c = classify(listing)
    verdicts = staging_inventory(listing).where(F.col("verdict").isin(*DATA_FORMATS)).select("dataset")
    return c.where(F.col("is_data")).join(verdicts, "dataset", "left_semi").select("dataset", "path", "format")


def rejected_datasets(listing: DataFrame) -> list[tuple[str, str]]:
    """(dataset, verdict) of every dataset that cannot be loaded. One row per
    dataset reaches the driver."""
    rows = staging_inventory(listing).where(~F.col("verdict").isin(*DATA_FORMATS)).select("dataset", "verdict")
    return [(r.dataset, r.verdict) for r in rows.collect()]


class StagingError(ValueError):
    """A staged dataset is empty or mixes formats, or a format is unknown."""


def check_loadable(listing: DataFrame) -> None:
    """Raises StagingError naming each dataset that is empty or mixes formats."""
    bad = rejected_datasets(listing)
    if bad:
        names = ", ".join(f"{d} ({v})" for d, v in sorted(bad, key=lambda x: str(x[0])))
        raise StagingError(f"cannot load staged datasets: {names}")


def list_staging(spark: SparkSession, staging_root: str) -> DataFrame:
    """Lists ``staging_root/<dataset>/<file>`` entries as a listing. Spark's
    file listing skips names starting with '_' or '.', which are never data."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(staging_root)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )
    parts = F.split(F.col("path"), "/")
    return files.select(
        "path",
        F.element_at(parts, -2).alias("dataset"),
        F.element_at(parts, -1).alias("file_name"),
        "size_bytes",
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
    )


def _text_lines(files: DataFrameReader, dataset_dir: str) -> DataFrame:
    return files.text(dataset_dir).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"), "_metadata")


def _first_lines(files: DataFrameReader, dataset_dir: str) -> DataFrame:
    """``file_name`` and ``header``, the first line, of each text file that isn't empty."""
    lines = _text_lines(files, dataset_dir).where("_metadata.file_block_start = 0")
    lines = lines.withColumn("_place", F.monotonically_increasing_id())  # grows within a part of a file
    return lines.groupBy("file_name").agg(F.min_by("line", "_place").alias("header"))


def _read_by_name(lines: DataFrame, first: DataFrame, columns: list[str], infer_schema: bool) -> DataFrame:
    """Reads CSV files whose headers differ: each file's fields go under their own
    header's names, and a field that a file lacks is NULL."""
    rest = lines.join(broadcast_if_small(first), "file_name").where("line <> header")
    lines = first.select("file_name", F.lit(1).alias("line_no"), F.col("header").alias("line")).unionByName(
        rest.select("file_name", F.lit(2).alias("line_no"), "line")
    )
    rows = csv_lines.scan_with_header(lines, columns).select(*columns)
    if not infer_schema:
        return rows
    types = {row.column_name: row.inferred_type for row in csv_lines.infer_types(rows, columns).collect()}
    return rows.select(*(F.col(c).try_cast(types[c]).alias(c) for c in columns))


def read_staged_dataset(
    spark: SparkSession,
    dataset_dir: str,
    header: bool = True,
    infer_schema: bool = False,
) -> DataFrame:
    """Reads every data file of one staged dataset folder.

    Raises StagingError naming the folder when it has no data file or mixes
    formats. CSV is read with values exactly as written: no type inference
    unless asked, and no trimming of surrounding spaces. With ``header``, fields are
    named by each file's own header, so files may order their columns differently; to
    find the headers, the files' text is read once before."""
    listing = list_staging(spark, dataset_dir).withColumn("dataset", F.lit(dataset_dir))
    formats = {row.format for row in classify(listing).where(F.col("is_data")).select("format").distinct().collect()}
    if not formats:
        raise StagingError(f"no data file in {dataset_dir}")
    if len(formats) > 1:
        raise StagingError(f"mixed formats {sorted(formats)} in {dataset_dir}")
    fmt = formats.pop()
    log.info("Reading %s files from %s", fmt, dataset_dir)

    def files() -> DataFrameReader:
        return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*.{fmt}")

    if fmt == "parquet":
        return files().parquet(dataset_dir)
    if header:
        first = saved(_first_lines(files(), dataset_dir))
        # One row per way to write the header, of which a dataset has a few.
        headers = [row.names for row in first.select(csv_values("header").alias("names")).distinct().collect()]
        if len(headers) > 1:
            columns = sorted({name for names in headers for name in names if name})
            return _read_by_name(_text_lines(files(), dataset_dir), first, columns, infer_schema)
    return (
        files()
        .option("header", header)
        .option("inferSchema", infer_schema)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(dataset_dir)
    )


# Reference SQL (DuckDB dialect) over a listing registered as staged_files.
_CLASSIFIED_SQL = """
SELECT *, (NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
           AND coalesce(ext IN ('csv', 'parquet'), false)) AS is_data
FROM (SELECT *, CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '[^.]*$') END AS ext
      FROM staged_files)
"""

STAGING_INVENTORY_SQL = f"""
SELECT dataset, csv_files, parquet_files, ignored_files, data_bytes,
       CASE WHEN csv_files > 0 AND parquet_files > 0 THEN 'mixed' WHEN csv_files > 0 THEN 'csv'
            WHEN parquet_files > 0 THEN 'parquet' ELSE 'empty' END AS verdict
FROM (SELECT dataset,
             count(*) FILTER (WHERE is_data AND ext = 'csv') AS csv_files,
             count(*) FILTER (WHERE is_data AND ext = 'parquet') AS parquet_files,
             count(*) FILTER (WHERE NOT is_data) AS ignored_files,
             CAST(coalesce(sum(size_bytes) FILTER (WHERE is_data), 0) AS BIGINT) AS data_bytes
      FROM ({_CLASSIFIED_SQL}) GROUP BY dataset)
"""

LOAD_STAGED_DATASET_SQL = f"""
SELECT dataset, path, ext AS format FROM ({_CLASSIFIED_SQL})
WHERE is_data AND dataset IN (SELECT dataset FROM ({STAGING_INVENTORY_SQL}) WHERE verdict IN ('csv', 'parquet'))
"""
