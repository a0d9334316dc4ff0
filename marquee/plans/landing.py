"""Loading landed catalogue files: validate, load good lines, quarantine bad ones.

Landed files arrive as raw lines ``(fileName, lineNo, line)``. A load:

1. classifies every line (header check per file, field count per line);
2. skips files an earlier load already took (a ledger of loaded files);
3. writes accepted lines, typed per kind, rejected lines with a reason, and the
   ledger entries of its files, each under a partition ``load_id=<id>``.

Each partition is written with overwrite, and the ledger last. Loads are numbered by
the finished ones before them, so a load that stopped half way is redone under the same
id and replaces what it left; readers see only loads whose ledger entries are complete.
A file landed twice (the same name) is loaded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.catalog import CATALOG_COLUMNS
from marquee.sources.files import finished_folders
from marquee.sources.tsv import file_summary, typed_fields, validate_landed_lines

LEDGER = "loaded_files"
QUARANTINE = "quarantine"


def _partition_path(root: str, table: str, load_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/load_id={load_id}"


def finished_loads(spark: SparkSession, root: str) -> list[str]:
    """Partition folders of the loads whose ledger entries are complete."""
    return finished_folders(spark, f"{root.rstrip('/')}/{LEDGER}/load_id=*")


def committed(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Rows of ``table`` from finished loads; None before the first."""
    folder = f"{root.rstrip('/')}/{table}"
    loads = [f"{folder}/{load}" for load in finished_loads(spark, root)]
    return spark.read.option("basePath", folder).parquet(*loads) if loads else None


def loaded_files(spark: SparkSession, root: str) -> DataFrame | None:
    """The ledger: one row per file loaded so far, with its summary and load id."""
    return committed(spark, root, LEDGER)


def load_landed_lines(spark: SparkSession, lines: DataFrame, out_root: str, load_id: str | None = None) -> DataFrame:
    """Validate and load landed lines into per-kind tables under ``out_root``.

    Returns the summary rows of the files taken by this load: ``file_name,
    kind, status, accepted_lines, rejected_lines``.
    """
    load_id = load_id or f"load-{len(finished_loads(spark, out_root)):012d}"
    classified, files = validate_landed_lines(lines)
    ledger = loaded_files(spark, out_root)
    if ledger is not None:
        done = ledger.where(F.col("load_id") != load_id).select("file_name")
        classified = classified.join(done, "file_name", "left_anti")
        files = files.join(done, "file_name", "left_anti")
    classified = classified.checkpoint()
    files = files.checkpoint()

    accepted = classified.where(F.col("accepted"))
    for kind in CATALOG_COLUMNS:
        typed_fields(accepted, kind).write.mode("overwrite").parquet(_partition_path(out_root, kind, load_id))
    (
        classified.where(~F.col("accepted"))
        .select("file_name", "line_no", "line", "reason")
        .write.mode("overwrite")
        .parquet(_partition_path(out_root, QUARANTINE, load_id))
    )
    summary = file_summary(classified, files)
    summary.write.mode("overwrite").parquet(_partition_path(out_root, LEDGER, load_id))
    return spark.read.parquet(_partition_path(out_root, LEDGER, load_id))


def ledger_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """Every loaded file's summary: ``file_name, kind, status, accepted_lines, rejected_lines``."""
    ledger = loaded_files(spark, out_root)
    if ledger is None:
        raise FileNotFoundError(f"nothing loaded under {out_root}")
    return ledger.select("file_name", "kind", "status", "accepted_lines", "rejected_lines")


# The per-file summary, as a DuckDB statement over the raw lines.
_EXPECTED = (
    "CASE kind WHEN 'titles' THEN 'tconst' || chr(9) || 'titleType' || chr(9) || 'primaryTitle' || chr(9) || "
    "'originalTitle' || chr(9) || 'isAdult' || chr(9) || 'startYear' || chr(9) || 'endYear' || chr(9) || "
    "'runtimeMinutes' || chr(9) || 'genres' "
    "WHEN 'ratings' THEN 'tconst' || chr(9) || 'averageRating' || chr(9) || 'numVotes' "
    "WHEN 'people' THEN 'nconst' || chr(9) || 'primaryName' || chr(9) || 'birthYear' || chr(9) || "
    "'deathYear' || chr(9) || 'primaryProfession' || chr(9) || 'knownForTitles' END"
)
_FIELDS = "CASE kind WHEN 'titles' THEN 9 WHEN 'ratings' THEN 3 WHEN 'people' THEN 6 END"

TSV_INGEST_VALIDATED_SQL = f"""
WITH u AS (
  SELECT DISTINCT fileName AS file_name, lineNo AS line_no,
         regexp_replace(line, '\\r$', '') AS line
  FROM tsv_lines
),
f AS (
  SELECT file_name, regexp_replace(split_part(file_name, '/', -1), '\\.tsv$', '') AS kind
  FROM u GROUP BY file_name
),
h AS (
  SELECT file_name, regexp_replace(line, '^' || chr(65279), '') AS header FROM u WHERE line_no = 1
),
fs AS (
  SELECT f.file_name, f.kind,
         CASE WHEN h.header IS NOT NULL AND h.header = ({_EXPECTED}) THEN 'ok' ELSE 'bad_header' END AS status
  FROM f LEFT JOIN h ON h.file_name = f.file_name
),
b AS (
  SELECT fs.file_name, fs.status,
         fs.status = 'ok' AND len(string_split(u.line, chr(9))) = ({_FIELDS}) AS accepted
  FROM u JOIN fs ON fs.file_name = u.file_name
  WHERE u.line_no > 1 AND u.line <> ''
)
SELECT fs.file_name, fs.kind, fs.status,
       CAST(coalesce(sum(CASE WHEN b.accepted THEN 1 ELSE 0 END), 0) AS BIGINT) AS accepted_lines,
       CAST(coalesce(sum(CASE WHEN NOT b.accepted THEN 1 ELSE 0 END), 0) AS BIGINT) AS rejected_lines
FROM fs LEFT JOIN b ON b.file_name = fs.file_name
GROUP BY fs.file_name, fs.kind, fs.status
"""

TSV_SCAN_SQL = """
WITH u AS (
  SELECT DISTINCT fileName, lineNo, regexp_replace(line, '\\r$', '') AS line
  FROM tsv_lines WHERE suffix(fileName, '/titles.tsv')
),
s AS (SELECT fileName, lineNo, string_split(line, chr(9)) AS f FROM u WHERE lineNo > 1 AND line <> '')
SELECT fileName AS file_name, lineNo AS line_no,
       nullif(f[1], '') AS tconst, nullif(f[2], '') AS titleType, nullif(f[3], '') AS primaryTitle,
       nullif(f[4], '') AS originalTitle, nullif(f[5], '') AS isAdult, nullif(f[6], '') AS startYear,
       nullif(f[7], '') AS endYear, nullif(f[8], '') AS runtimeMinutes, nullif(f[9], '') AS genres
FROM s
"""
