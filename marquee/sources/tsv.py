"""Tab-separated catalogue files: read from disk, or parse from landed lines.

Two entry shapes are supported:

* files on disk, read with Spark's CSV source (:func:`read_tsv`);
* the raw lines of landed files as rows ``(fileName, lineNo, line)``, parsed with
  column expressions (:func:`scan_title_lines`, :func:`validate_landed_lines`).

Both follow the same rules: a header line, fields split on every tab, double
quotes as ordinary characters, short rows padded with nulls and surplus fields
dropped, empty fields as null and ``\\N`` kept as text.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.skew import DEFAULT_HOT_ROWS, salted_join
from marquee.sources.catalog import CATALOG_COLUMNS, TITLE_COLUMNS

BYTE_ORDER_MARK = "\ufeff"


def read_tsv(spark: SparkSession, path: str, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Read tab-separated files with a header line into all-string columns.

    Columns are found by their names in the header, in any order; a missing one is an error.
    Each file of a folder has its own header. Files with equal headers are read together.
    """
    reader = (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    files_with = defaultdict(list)
    for file in sorted(unquote(f) for f in spark.read.text(path).inputFiles()):
        files_with[tuple(reader.csv(file).columns)].append(file)
    parts = []
    for header, files in files_with.items():
        names = {name.lstrip(BYTE_ORDER_MARK): name for name in header}
        if missing := [c for c in columns if c not in names]:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        parts.append(reader.csv(files).select(*[F.col(f"`{names[c]}`").alias(c) for c in columns]))
    return reduce(DataFrame.unionByName, parts)


def write_tsv(df: DataFrame, path: str, null: str = "\\N") -> None:
    """Write a table as tab-separated files with a header, nulls as ``\\N`` or another mark."""
    (
        df.write.mode("overwrite")
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("nullValue", null)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def file_kind(file_name: Column) -> Column:
    """The kind of a landed file: its last path part without ``.tsv``."""
    last = F.element_at(F.split(file_name, "/", -1), -1)
    return F.regexp_replace(last, r"\.tsv\z", "")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (fileName, lineNo): a file landed twice counts once."""
    return lines.dropDuplicates(["fileName", "lineNo"])


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def scan_title_lines(lines: DataFrame, columns: tuple[str, ...] = TITLE_COLUMNS, kind: str = "titles") -> DataFrame:
    """Parse landed ``<kind>.tsv`` lines into rows of the raw columns.

    Line 1 is the header and gives no row. Each later non-empty line, without one
    trailing carriage return, is split on every tab; field i fills column i,
    absent fields are null, surplus fields are dropped, and empty fields are null.
    """
    body = (
        distinct_lines(lines.where(F.col("fileName").endswith(f"/{kind}.tsv")))
        .where(F.col("lineNo") > 1)
        .select("fileName", "lineNo", strip_line_end(F.col("line")).alias("line"))
        .where(F.col("line") != "")
        .select("fileName", "lineNo", F.split("line", "\t", -1).alias("fields"))
    )
    fields = [
        F.nullif(F.get(F.col("fields"), i), F.lit("")).alias(name) for i, name in enumerate(columns)
    ]
    return body.select(
        F.col("fileName").alias("file_name"), F.col("lineNo").alias("line_no"), *fields
    )


# Types tried when inferring a column's type from its values, narrowest first.
_INFERENCE_ORDER = (
    ("int", r"^-?[0-9]+\z"),
    ("bigint", r"^-?[0-9]+\z"),
    ("double", r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"),
    ("boolean", r"^(?i)(true|false)\z"),
)


def infer_column_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """Infer a type per string column from all of its non-null values.

    One aggregation pass computes, per column and candidate type, whether every
    value reads as that type; the result is a single row of flags. A column whose
    values all read as integers becomes ``int`` (``bigint`` if one does not fit),
    then ``double``, then ``boolean``; anything else stays ``string``.
    """
    checks = []
    for c in columns:
        v = F.col(c)
        for type_name, pattern in _INFERENCE_ORDER:
            ok = v.isNull() | (v.rlike(pattern) & v.try_cast(type_name).isNotNull())
            checks.append(F.coalesce(F.bool_and(ok), F.lit(True)).alias(f"{c}__{type_name}"))
        checks.append(F.count(v).alias(f"{c}__n"))
    flags = df.agg(*checks).first().asDict()
    types = {}
    for c in columns:
        chosen = "string"
        if flags[f"{c}__n"] > 0:
            for type_name, _ in _INFERENCE_ORDER:
                if flags[f"{c}__{type_name}"]:
                    chosen = type_name
                    break
        types[c] = chosen
    return types


def scan_title_lines_inferred(lines: DataFrame) -> DataFrame:
    """Landed title lines with column types inferred from the values."""
    parsed = scan_title_lines(lines)
    types = infer_column_types(parsed, list(TITLE_COLUMNS))
    return parsed.select(
        "file_name",
        "line_no",
        *[F.col(c).try_cast(t).alias(c) if t != "string" else F.col(c) for c, t in types.items()],
    )


def expected_header(kind: Column) -> Column:
    """The header line each kind of file must start with, tab-joined."""
    expr = F.lit(None).cast("string")
    for name, columns in CATALOG_COLUMNS.items():
        expr = F.when(kind == F.lit(name), F.lit("\t".join(columns))).otherwise(expr)
    return expr


def expected_field_count(kind: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, columns in CATALOG_COLUMNS.items():
        expr = F.when(kind == F.lit(name), F.lit(len(columns))).otherwise(expr)
    return expr


def validate_landed_lines(lines: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> tuple[DataFrame, DataFrame]:
    """Classify every line of every landed file.

    Returns ``(lines, files)``. ``lines`` has one row per distinct (file, line
    number) after the header that is not empty: ``file_name, kind, line_no,
    line, status, reason, accepted``. ``files`` has one row per file:
    ``file_name, kind, status``. ``status`` is the file's: ``ok`` when its first line, without a
    leading byte-order mark and a trailing carriage return, equals the kind's
    column names joined by tabs, else ``bad_header``. A line is accepted when the
    file is ok and it splits into exactly the kind's number of fields. Lines
    meet their file's status through a salted join, so a file with more than
    ``hot_rows`` lines is checked by several tasks.
    """
    uniq = distinct_lines(lines).select(
        F.col("fileName").alias("file_name"),
        F.col("lineNo").alias("line_no"),
        strip_line_end(F.col("line")).alias("line"),
    )
    headers = (
        uniq.where(F.col("line_no") == 1)
        .select(
            "file_name",
            F.regexp_replace(F.col("line"), f"^{BYTE_ORDER_MARK}", "").alias("header"),
        )
    )
    body = uniq.where((F.col("line_no") > 1) & (F.col("line") != ""))
    kind = file_kind(F.col("file_name"))
    files = (
        uniq.select("file_name")
        .distinct()
        .join(headers, "file_name", "left")
        .select(
            "file_name",
            kind.alias("kind"),
            F.when(
                F.coalesce(F.col("header") == expected_header(kind), F.lit(False)), F.lit("ok")
            )
            .otherwise(F.lit("bad_header"))
            .alias("status"),
        )
    )
    n_fields = F.size(F.split(F.col("line"), "\t", -1))
    return (
        salted_join(body, files, ["file_name"], "inner", hot_rows)
        .select(
            "file_name",
            "kind",
            "line_no",
            "line",
            "status",
            F.when(F.col("status") != "ok", F.lit("bad_header"))
            .when(n_fields != expected_field_count(F.col("kind")), F.lit("field_count"))
            .alias("reason"),
        )
        .withColumn("accepted", F.col("reason").isNull())
    ), files


def file_summary(classified: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file: ``file_name, kind, status, accepted_lines, rejected_lines``."""
    counts = classified.groupBy("file_name").agg(
        F.count_if(F.col("accepted")).alias("accepted_lines"),
        F.count_if(~F.col("accepted")).alias("rejected_lines"),
    )
    return files.join(counts, "file_name", "left").select(
        "file_name",
        "kind",
        "status",
        F.coalesce(F.col("accepted_lines"), F.lit(0)).cast("bigint").alias("accepted_lines"),
        F.coalesce(F.col("rejected_lines"), F.lit(0)).cast("bigint").alias("rejected_lines"),
    )


def typed_fields(accepted: DataFrame, kind: str) -> DataFrame:
    """Split accepted lines of one kind into its columns; ``\\N`` and empty become null."""
    columns = CATALOG_COLUMNS[kind]
    fields = F.split(F.col("line"), "\t", -1)
    out = []
    for i, name in enumerate(columns):
        v = F.get(fields, i)
        out.append(F.when((v != F.lit("")) & (v != F.lit("\\N")), v).alias(name))
    return accepted.where(F.col("kind") == kind).select("file_name", "line_no", *out)
