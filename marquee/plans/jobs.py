"""The catalogue batch as stored steps: ingest, credits, report, and a full refresh.

Each step reads only what the step before stored, so steps can run as separate
processes. ``catalog_refresh`` runs all three and records each finished step
with a marker table written after the step's tables; started again after a
stop, it skips steps finished for the same input and redoes the others.
Every write replaces its table, so repeating a step changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans import analyses, prepare
from marquee.plans import sql_text as q
from marquee.sources.catalog import CATALOG_COLUMNS, CatalogTables
from marquee.sources.store import TableStore

STAGE_TABLES = ("clean_titles", "ratings", "performers")
CREDIT_TABLES = ("credits", "title_types")
REPORT_TABLE = "report"

def stored_counts(store: TableStore, names: tuple[str, ...]) -> DataFrame:
    """One row per stored table: ``table_name`` and the ``row_count`` stored."""
    parts = [
        store.load(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_catalog(spark: SparkSession, raw_root: str, stage_root: str, file_format: str = "parquet") -> DataFrame:
    """Clean and type the raw tables and store clean titles, ratings and performers.

    All three inputs are opened first, so a missing file or column replaces nothing.
    """
    raw = CatalogTables(spark, raw_root, file_format)
    titles, ratings, people = raw.titles, raw.ratings, raw.people
    store = TableStore(spark, stage_root)
    store.save(prepare.clean_titles(titles), "clean_titles")
    store.save(prepare.typed_ratings(ratings), "ratings")
    store.save(prepare.performers(people), "performers")
    return stored_counts(store, STAGE_TABLES)


def build_credits(spark: SparkSession, stage_root: str) -> DataFrame:
    """From the stored stage tables, store the credits table and the title types."""
    store = TableStore(spark, stage_root)
    clean = store.load("clean_titles")
    store.save(prepare.credits(store.load("performers"), store.load("ratings"), clean), "credits")
    store.save(prepare.title_types(clean), "title_types")
    return stored_counts(store, CREDIT_TABLES)


def _section(
    df: DataFrame,
    section_no: int,
    section: str,
    label: Column,
    value: Column,
    order: list[Column],
    pct: Column | None = None,
) -> DataFrame:
    """One analysis result as report rows, numbered in the analysis's own order.

    The input is already reduced to a short result, so numbering it with a
    single window is cheap.
    """
    return df.select(
        F.lit(section_no).cast("int").alias("section_no"),
        F.lit(section).alias("section"),
        F.lit(None).cast("string").alias("title_type"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
        (pct if pct is not None else F.lit(None)).cast("double").alias("pct"),
    )


def report_rows(clean: DataFrame, credits: DataFrame, min_genre_count: int = analyses.MIN_GENRE_CREDITS) -> DataFrame:
    """The seven analyses as one long table of report rows."""
    c = F.col
    parts = [
        _section(
            analyses.titles_per_decade(clean), 1, "titles per decade",
            c("decade"), c("title_count"), [c("decade").asc_nulls_first()],
        ),
        _section(
            analyses.top_genres_by_rating(credits), 2, "top genres by rating",
            c("genre"), c("avg_rating"), [c("avg_rating").desc_nulls_last(), c("genre").asc_nulls_last()],
        ),
        _section(
            analyses.top_performers_by_rating(credits), 3, "top performers by rating",
            c("performer"), c("avg_rating"),
            [c("avg_rating").desc_nulls_last(), c("performer").asc_nulls_last()],
        ),
        _section(
            analyses.genre_counts(credits, min_genre_count), 4, "genres by credit count",
            c("genre"), c("credit_count"), [c("credit_count").desc(), c("genre").asc_nulls_last()], c("pct"),
        ),
        _section(
            analyses.titles_per_type(clean), 5, "titles per type",
            c("title_type"), c("title_count"),
            [c("title_count").desc(), c("title_type").asc_nulls_last()], c("pct"),
        ),
        _section(
            analyses.most_credited_performers(credits), 6, "most credited performers",
            c("performer"), c("credit_count"), [c("credit_count").desc(), c("performer").asc_nulls_last()],
        ),
        analyses.top_titles_per_type(credits).select(
            F.lit(7).cast("int").alias("section_no"),
            F.lit("top titles per type").alias("section"),
            c("title_type"),
            c("rank").cast("int").alias("position"),
            c("title").alias("label"),
            c("avg_rating").cast("double").alias("value"),
            F.lit(None).cast("double").alias("pct"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_report(spark: SparkSession, stage_root: str, min_genre_count: int = analyses.MIN_GENRE_CREDITS) -> DataFrame:
    """Run the seven analyses on the stored tables and store them as one report table."""
    store = TableStore(spark, stage_root)
    rows = report_rows(store.load("clean_titles"), store.load("credits"), min_genre_count)
    store.save(rows.orderBy("section_no", "title_type", "position").coalesce(1), REPORT_TABLE)
    return store.load(REPORT_TABLE)


def _marker(step: str) -> str:
    return f"_done_{step}"


def input_fingerprint(raw: CatalogTables) -> str:
    """Changes when a file of the three catalogue tables is added, removed or rewritten.

    Reads file names, sizes and times, no columns.
    """
    about = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    parts = []
    for name in CATALOG_COLUMNS:
        files = raw.files(name).select(F.xxhash64(*about).alias("file")).distinct()
        parts.append(str(files.agg(F.coalesce(F.bit_xor("file"), F.lit(0))).first()[0]))
    return " ".join(parts)


def _finished(store: TableStore, step: str, source: str) -> bool:
    """Whether a step has finished for this very input."""
    return store.exists(_marker(step)) and not store.load(_marker(step)).where(F.col("source") == source).isEmpty()


def catalog_refresh(spark: SparkSession, raw_root: str, out_root: str, file_format: str = "parquet") -> DataFrame:
    """The whole batch from raw tables to the report, resumable after a stop.

    A step that finished for the same input is skipped; any other is done, replacing
    what an earlier run stored. So new input brings a new report.
    """
    store = TableStore(spark, out_root)
    source = input_fingerprint(CatalogTables(spark, raw_root, file_format))
    steps = (
        ("ingest", lambda: ingest_catalog(spark, raw_root, out_root, file_format)),
        ("credits", lambda: build_credits(spark, out_root)),
        ("report", lambda: catalog_report(spark, out_root)),
    )
    for step, run in steps:
        if not _finished(store, step, source):
            run()
            marker = spark.range(1).select(F.lit(step).alias("step"), F.lit(source).alias("source"))
            store.save(marker, _marker(step))
    return store.load(REPORT_TABLE)


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines of two reports side by side, with each one's position and value.

    A line is known by its section, title type and label; it has nulls for a report it isn't in.
    """
    line = ["section_no", "title_type", "label"]
    old = before.select(*line, F.col("position").alias("old_position"), F.col("value").alias("old_value"))
    new = after.select(*line, F.col("position").alias("new_position"), F.col("value").alias("new_value"))
    both = old.join(new, [old[c].eqNullSafe(new[c]) for c in line], "full_outer")
    return both.select(
        *[F.coalesce(old[c], new[c]).alias(c) for c in line], "old_position", "new_position", "old_value", "new_value"
    )


def stage_table_roundtrip(spark: SparkSession, raw_root: str, store_root: str) -> DataFrame:
    """Store the raw tables by name under one folder and read them back.

    One row per table with the rows written and the rows read back.
    """
    raw = CatalogTables(spark, raw_root)
    store = TableStore(spark, store_root)
    parts = []
    for name in ("titles", "ratings", "people"):
        source = raw.read(name)
        store.save(source, name)
        written = source.agg(F.count(F.lit(1)).alias("rows_written"))
        read = store.load(name).agg(F.count(F.lit(1)).alias("rows_read"))
        parts.append(written.crossJoin(read).select(F.lit(name).alias("table_name"), "rows_written", "rows_read"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _section_sql(no: int, name: str, sql: str, label: str, value: str, order: str, pct: str = "NULL") -> str:
    return (
        f"SELECT {no} AS section_no, '{name}' AS section, CAST(NULL AS VARCHAR) AS title_type, "
        f"CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, "
        f"CAST({label} AS VARCHAR) AS label, CAST({value} AS DOUBLE) AS value, CAST({pct} AS DOUBLE) AS pct "
        f"FROM ({sql})"
    )


# The report's rows, as a DuckDB statement over the raw tables.
CATALOG_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _section_sql(1, "titles per decade", analyses.TITLES_PER_DECADE_SQL, "decade", "title_count",
                     "decade NULLS FIRST"),
        _section_sql(2, "top genres by rating", analyses.TOP_GENRES_BY_RATING_SQL, "genre", "avg_rating",
                     "avg_rating DESC NULLS LAST, genre NULLS LAST"),
        _section_sql(3, "top performers by rating", analyses.TOP_PERFORMERS_BY_RATING_SQL, "performer",
                     "avg_rating", "avg_rating DESC NULLS LAST, performer NULLS LAST"),
        _section_sql(4, "genres by credit count", analyses.GENRE_COUNTS_SQL, "genre", "credit_count",
                     "credit_count DESC, genre NULLS LAST", "pct"),
        _section_sql(5, "titles per type", analyses.TITLES_PER_TYPE_SQL, "title_type", "title_count",
                     "title_count DESC, title_type NULLS LAST", "pct"),
        _section_sql(6, "most credited performers", analyses.MOST_CREDITED_PERFORMERS_SQL, "performer",
                     "credit_count", "credit_count DESC, performer NULLS LAST"),
        "SELECT 7 AS section_no, 'top titles per type' AS section, title_type, rank AS position, "
        f"title AS label, CAST(avg_rating AS DOUBLE) AS value, CAST(NULL AS DOUBLE) AS pct FROM ({analyses.TOP_TITLES_PER_TYPE_SQL})",
    ]
)

INGEST_CATALOG_SQL = q.with_(
    {
        "clean_titles": prepare.CLEAN_TITLES_SQL,
        "typed_ratings": prepare.TYPED_RATINGS_SQL,
        "performers": prepare.PERFORMERS_SQL,
    },
    """
SELECT 'clean_titles' AS table_name, count(*) AS row_count FROM clean_titles
UNION ALL SELECT 'ratings', count(*) FROM typed_ratings
UNION ALL SELECT 'performers', count(*) FROM performers
""",
)

BUILD_CREDITS_SQL = q.with_(
    {"credits": prepare.CREDITS_SQL, "title_types": prepare.TITLE_TYPES_SQL},
    """
SELECT 'credits' AS table_name, count(*) AS row_count FROM credits
UNION ALL SELECT 'title_types', count(*) FROM title_types
""",
)

STAGE_TABLE_ROUNDTRIP_SQL = """
SELECT 'titles' AS table_name, count(*) AS rows_written, count(*) AS rows_read FROM titles
UNION ALL SELECT 'ratings', count(*), count(*) FROM ratings
UNION ALL SELECT 'people', count(*), count(*) FROM people
"""
