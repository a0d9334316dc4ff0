"""Keeping the stored catalogue current from landed files.

Landed files hold newer records of titles, ratings and people. For every id the record of the
last file counts, and within a file the last line. It replaces the row that the catalogue has, or
is added. The three merged tables appear together, as one release, with a table that says what
became of every landed record; the next merge builds on them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import present
from marquee.plans import sql_text as q
from marquee.session import stored
from marquee.sources.catalog import CATALOG_COLUMNS, CatalogTables
from marquee.sources.releases import Releases
from marquee.sources.tsv import validate_landed_lines

RECORDS = "landed_records"


def newest_records(lines: DataFrame) -> DataFrame:
    """kind, record_id, file_name, line_no and fields of the last accepted record of each id.

    Records without an id are left out. The last is a maximum, so neither the reading order nor a
    file that landed twice changes it.
    """
    classified, _ = validate_landed_lines(lines)
    records = classified.where("accepted").select("kind", "file_name", "line_no", F.split("line", "\t", -1).alias("fields"))
    record_id = F.get("fields", 0)
    return (
        records.where(present(record_id).isNotNull())
        .groupBy("kind", record_id.alias("record_id"))
        .agg(F.max(F.struct("file_name", "line_no", "fields")).alias("r"))
        .select("kind", "record_id", "r.*")
    )


def _fields(kind: str) -> list[Column]:
    """A record's fields as columns of its table; as in files read as text, empty ones are null."""
    return [F.nullif(F.get("fields", i), F.lit("")).alias(name) for i, name in enumerate(CATALOG_COLUMNS[kind])]


def record_outcomes(records: DataFrame, table: DataFrame, kind: str) -> DataFrame:
    """The records of one kind with their outcome: inserted, updated or unchanged.

    Missing values (null, empty, ``\\N``) equal each other; anything else must be the same text.
    """
    key, *others = CATALOG_COLUMNS[kind]
    old = table.select(F.col(key).alias("record_id"), F.struct(*others).alias("old"))
    values = {name: value for name, value in zip(CATALOG_COLUMNS[kind], _fields(kind))}
    same = reduce(Column.__and__, [present(values[c]).eqNullSafe(present(F.col(f"old.{c}"))) for c in others])
    outcome = F.when(F.col("old").isNull(), "inserted").when(same, "unchanged").otherwise("updated")
    joined = records.where(F.col("kind") == kind).join(old, "record_id", "left")
    return joined.select("kind", "record_id", outcome.alias("outcome"), "file_name", "line_no", "fields")


def merge_landed(spark: SparkSession, lines: DataFrame, base: CatalogTables, out_root: str) -> DataFrame:
    """Merge landed lines into the newest release under ``out_root``, or into ``base`` before the first.

    Returns what became of each record: kind, record_id, outcome, file_name, line_no.
    """
    releases = Releases(spark, out_root)
    current = releases.current()
    tables = CatalogTables(spark, current) if current else base
    records = stored(newest_records(lines), "newest-records")
    judged = reduce(DataFrame.unionByName, [record_outcomes(records, tables.read(kind), kind) for kind in CATALOG_COLUMNS])
    judged = stored(judged, "judged-records")

    release = releases.begin()
    for kind, columns in CATALOG_COLUMNS.items():
        of_kind = judged.where(F.col("kind") == kind)
        replaced = of_kind.where("outcome = 'updated'").select(F.col("record_id").alias(columns[0]))
        kept = tables.read(kind).select(*columns).join(replaced, columns[0], "left_anti")
        release.save(kept.unionByName(of_kind.where("outcome != 'unchanged'").select(*_fields(kind))), kind)
    outcomes = release.save(judged.drop("fields"), RECORDS)
    release.finish()
    return outcomes


def _outcomes_sql(kind: str) -> str:
    key, *others = CATALOG_COLUMNS[kind]
    same = " AND ".join(
        f"{q.present(f'f[{i}]')} IS NOT DISTINCT FROM {q.present(f't.{c}')}" for i, c in enumerate(others, 2)
    )
    return f"""
SELECT '{kind}' AS kind, f[1] AS record_id,
       CASE WHEN t.{key} IS NULL THEN 'inserted' WHEN {same} THEN 'unchanged' ELSE 'updated' END AS outcome,
       file_name, line_no
FROM newest LEFT JOIN {kind} t ON t.{key} = f[1] WHERE kind = '{kind}'"""


def _header_sql(kind: str) -> str:
    return f"WHEN '{kind}' THEN '" + "' || chr(9) || '".join(CATALOG_COLUMNS[kind]) + "'"


# What becomes of every landed record, as a DuckDB statement over the raw tables.
LANDED_CATALOG_MERGE_SQL = f"""
WITH lines AS (
  SELECT DISTINCT fileName AS file_name, lineNo AS line_no, regexp_replace(line, '\\r$', '') AS line,
         regexp_replace(split_part(fileName, '/', -1), '\\.tsv$', '') AS kind
  FROM tsv_lines
),
good AS (
  SELECT file_name FROM lines
  WHERE line_no = 1 AND regexp_replace(line, '^' || chr(65279), '') =
        CASE kind {" ".join(map(_header_sql, CATALOG_COLUMNS))} END
),
newest AS (
  SELECT kind, file_name, line_no, string_split(line, chr(9)) AS f
  FROM lines SEMI JOIN good USING (file_name)
  WHERE line_no > 1 AND line <> ''
    AND len(string_split(line, chr(9))) = CASE kind {" ".join(f"WHEN '{k}' THEN {len(c)}" for k, c in CATALOG_COLUMNS.items())} END
    AND NOT {q.missing("split_part(line, chr(9), 1)")}
  QUALIFY row_number() OVER (PARTITION BY kind, split_part(line, chr(9), 1) ORDER BY file_name DESC, line_no DESC) = 1
)
{" UNION ALL ".join(map(_outcomes_sql, CATALOG_COLUMNS))}
"""
