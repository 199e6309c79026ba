"""Landed files that the source sent again: what differs, and taking them in.

The new copies come as lines, each file with a header of its own that names its
fields in any order. They are read by those names, so the order of columns never
matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.joins import broadcast_if_small
from claimlens.plans.current_versions import claim_months, in_months, replace_months
from claimlens.session import saved
from claimlens.sinks.files import write_overwrite
from claimlens.sources.csv_lines import scan_with_header
from claimlens.tables import PRESC_COLUMNS, PRESC_FILE_FIELDS, PRESC_SCHEMA

# Ranges into which a file's lines fall by their digest; only those that differ are compared line by line.
RANGES = 64

_HALF = 2**32 - 1


def _with_digest(rows: DataFrame) -> DataFrame:
    """Empty fields as nulls, and two 64-bit hashes of all fields that tell a missing one by its place."""
    filled = [F.expr(f"nullif({c}, '')").alias(c) for c in PRESC_FILE_FIELDS]
    rows = rows.select("source_file", "line_no", *filled)
    numbered = [part for i, c in enumerate(PRESC_FILE_FIELDS) for part in (F.lit(i), F.col(c))]
    return rows.withColumns({"_one": F.xxhash64(*numbered), "_two": F.xxhash64(F.lit(-1), *numbered)})


def _range() -> Column:
    return F.pmod("_one", F.lit(RANGES)).alias("_range")


def _unequal_ranges(landed: DataFrame, resent: DataFrame) -> DataFrame:
    """(file, range) pairs whose lines differ in number or in the sums of their hashes."""
    digests = ["source_file", "line_no", "_one", "_two"]
    signed = landed.select(*digests).distinct().withColumn("_sign", F.lit(-1)).unionByName(
        resent.select(*digests).withColumn("_sign", F.lit(1))
    )
    halves = [half for c in ("_one", "_two") for half in (F.col(c).bitwiseAND(F.lit(_HALF)), F.shiftrightunsigned(c, 32))]
    sums = [F.sum(F.lit(1) * F.col("_sign")), *(F.sum(half * F.col("_sign")) for half in halves)]
    totals = signed.groupBy("source_file", _range()).agg(*(total.alias(f"_sum{i}") for i, total in enumerate(sums)))
    return totals.where(" OR ".join(f"_sum{i} <> 0" for i in range(len(sums)))).select("source_file", "_range")


def landed_copy_differences(presc_raw: DataFrame, resent_lines: DataFrame) -> DataFrame:
    """The lines on which landed files and their new copies differ: each content that
    the two hold a different number of times, with both numbers.

    Neither the order of lines nor that of columns matters, an empty field is a missing
    one, and a line landed twice is one line. Most copies say the same as the landed
    file. So a first pass adds up the hashes of the lines per file and range, which moves
    no text, and only ranges whose sums differ are compared by content."""
    names = broadcast_if_small(resent_lines.select(F.col("file_name").alias("source_file")).distinct())
    landed = _with_digest(presc_raw.join(names, "source_file", "left_semi"))
    resent = saved(_with_digest(scan_with_header(resent_lines).withColumnRenamed("file_name", "source_file")))
    unequal = broadcast_if_small(saved(_unequal_ranges(landed, resent)))

    def differing(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("_range", _range()).join(unequal, ["source_file", "_range"], "left_semi")
        return rows.select("source_file", "line_no", *PRESC_FILE_FIELDS)

    key, one, none = ["source_file", *PRESC_FILE_FIELDS], F.lit(1), F.lit(0)
    both = differing(landed).distinct().select(*key, one.alias("landed"), none.alias("resent"))
    both = both.unionByName(differing(resent).select(*key, none.alias("landed"), one.alias("resent")))
    counts = both.groupBy(*key).agg(F.sum("landed").alias("landed_lines"), F.sum("resent").alias("resent_lines"))
    return counts.where("landed_lines <> resent_lines")


def resent_rows(resent_lines: DataFrame) -> DataFrame:
    """Data lines of the new copies in the landed table's shape, stamped with the landing
    time; the claim month comes from the ``presc_YYYYMM`` that begins a file's name."""
    month = F.regexp_extract("file_name", r"^presc_([0-9]{4})([0-9]{2})", 0)
    month = F.when(month != "", F.concat(F.substr(month, F.lit(7), F.lit(4)), F.lit("-"), F.substr(month, F.lit(11), F.lit(2))))
    return scan_with_header(resent_lines).select(
        *PRESC_FILE_FIELDS,
        month.alias("claim_month"),
        F.col("file_name").alias("source_file"),
        "line_no",
        F.localtimestamp().alias("loaded_at"),
    )


def read_landed(spark: SparkSession, landed_path: str) -> DataFrame:
    """The landed table that ``replace_resent_files`` works on."""
    return spark.read.schema(PRESC_SCHEMA).parquet(landed_path).select(*PRESC_COLUMNS)


def replace_resent_files(resent_lines: DataFrame, landed_path: str) -> None:
    """Puts the new content of files sent again in place of their landed lines.

    The landed table at ``landed_path`` is partitioned by claim month. Only months that
    hold one of these files are rewritten: first beside the table, then, once all are
    complete, over the old ones. A file lies in one month, so it is replaced wholly or
    not at all; a run that broke off is simply run again, and running it once more
    changes nothing but the landing time."""
    spark = resent_lines.sparkSession
    names = broadcast_if_small(resent_lines.select(F.col("file_name").alias("source_file")).distinct())
    new, landed = resent_rows(resent_lines), read_landed(spark, landed_path)
    months = claim_months(new.unionByName(landed.join(names, "source_file", "left_semi")))
    if not months:
        return
    kept = landed.where(in_months(months)).join(names, "source_file", "left_anti").select(*PRESC_COLUMNS)
    staged = f"{landed_path}_staged"
    write_overwrite(kept.unionByName(new), staged)
    rows = read_landed(spark, staged)
    replace_months(rows, landed_path)
    for month in set(months) - set(claim_months(rows)):  # months left without a line
        folder = f"claim_month={month}" if month else "claim_month=__HIVE_DEFAULT_PARTITION__"
        write_overwrite(rows.limit(0).drop("claim_month"), f"{landed_path}/{folder}")


# Reference SQL (DuckDB dialect).

_FIELDS = ", ".join(PRESC_FILE_FIELDS)
_UNQUOTED = (
    "nullif(CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
    "THEN replace({x}[2:-2], '\"\"', '\"') ELSE {x} END, '')"
)
_RESENT_SQL = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM resent_csv_lines),
p AS (SELECT *, list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: {_UNQUOTED.format(x="x")}) AS f
      FROM l WHERE text <> ''),
h AS (SELECT file_name, text AS header, f AS names FROM p WHERE line_no = 1),
n AS (SELECT file_name AS source_file, line_no, {", ".join(f"f[list_position(names, '{c}')] AS {c}" for c in PRESC_FILE_FIELDS)}
      FROM p JOIN h USING (file_name) WHERE line_no <> 1 AND text <> header)
"""

REPLACE_RESENT_FILES_SQL = f"""{_RESENT_SQL}
SELECT {_FIELDS}, source_file[7:10] || '-' || source_file[11:12] AS claim_month, source_file, line_no FROM n
UNION ALL
SELECT {_FIELDS}, claim_month, source_file, line_no FROM presc_raw
WHERE source_file NOT IN (SELECT file_name FROM resent_csv_lines)
"""

LANDED_COPY_DIFFERENCES_SQL = f"""{_RESENT_SQL},
o AS (SELECT DISTINCT source_file, line_no, {", ".join(f"nullif({c}, '') AS {c}" for c in PRESC_FILE_FIELDS)} FROM presc_raw
      WHERE source_file IN (SELECT file_name FROM resent_csv_lines)),
b AS (SELECT source_file, {_FIELDS}, 1 AS landed, 0 AS resent FROM o
      UNION ALL SELECT source_file, {_FIELDS}, 0, 1 FROM n)
SELECT source_file, {_FIELDS}, CAST(sum(landed) AS BIGINT) AS landed_lines, CAST(sum(resent) AS BIGINT) AS resent_lines
FROM b GROUP BY ALL HAVING sum(landed) <> sum(resent)
"""
