"""Tab-separated files on disk: ragged rows, quotes, markers, round trips.

All rows are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from marquee.sources.catalog import PEOPLE_COLUMNS, TITLE_COLUMNS
from marquee.sources.tsv import read_tsv, write_tsv


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_ragged_rows_quotes_and_markers(spark, tmp_dir):
    path = os.path.join(tmp_dir, "people.tsv")
    _write(
        path,
        [
            "\t".join(PEOPLE_COLUMNS),
            "nm1\tAri Vale\t1970\t\\N\tactor\ttt1,tt2",
            # Nine fields for six columns: the surplus is dropped, actor does not count.
            "nm2\tBo\t1980\t\\N\tdirector\ttt3\tspare\tactor\t#",
            # Four fields: the missing columns are null.
            "nm3\t\"Open quote\t1990\t",
            "nm4\t Padded \t\t\\N\tactress\ttt5",
        ],
    )
    rows = {r.nconst: r for r in read_tsv(spark, path, PEOPLE_COLUMNS).collect()}
    assert rows["nm1"].deathYear == "\\N"
    assert rows["nm2"].primaryProfession == "director" and rows["nm2"].knownForTitles == "tt3"
    assert rows["nm3"].primaryName == '"Open quote' and rows["nm3"].birthYear == "1990"
    assert rows["nm3"].deathYear is None and rows["nm3"].knownForTitles is None
    assert rows["nm4"].primaryName == " Padded " and rows["nm4"].birthYear is None


def test_write_then_read_keeps_text(spark, tmp_dir):
    rows = [
        ("tt1", "movie", " Spaced ", "Spaced", "0", "1999", None, "90", "Drama,Crime"),
        ("tt2", "short", 'Say "hi"', "x", "1", "19x5", None, None, "Comedy"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TITLE_COLUMNS))
    path = os.path.join(tmp_dir, "titles")
    write_tsv(df, path)
    back = read_tsv(spark, path, TITLE_COLUMNS).collect()
    got = sorted(tuple(r) for r in back)
    # Nulls are written as the missing marker and read back as that text.
    want = sorted(tuple("\\N" if v is None else v for v in r) for r in rows)
    assert got == want


def test_catalog_reads_tsv_files(spark, tmp_dir):
    from marquee.catalog import Catalog
    from marquee.plans import analyses

    _write(
        os.path.join(tmp_dir, "titles.tsv"),
        ["\t".join(TITLE_COLUMNS), "tt1\tmovie\tA\tA\t0\t1999\t\\N\t90\tDrama", "tt2\tshort\tB\tB\t0\t2001\t\\N\t5\tComedy"],
    )
    out = [tuple(r) for r in analyses.titles_per_decade(Catalog(spark, tmp_dir, "tsv").clean_titles).collect()]
    assert out == [(1990, 1), (2000, 1)]


def test_command_line_writes_result(spark, tmp_dir):
    from marquee.__main__ import job_names, main

    assert "catalog_refresh" in job_names() and "titles_per_decade" in job_names()
    _write(
        os.path.join(tmp_dir, "titles.tsv"),
        ["\t".join(TITLE_COLUMNS), "tt1\tmovie\tA\tA\t0\t1999\t\\N\t90\tDrama"],
    )
    import pyarrow.csv as pcsv
    import pyarrow.parquet as pq

    table = pcsv.read_csv(
        os.path.join(tmp_dir, "titles.tsv"),
        parse_options=pcsv.ParseOptions(delimiter="\t"),
        convert_options=pcsv.ConvertOptions(column_types={c: "string" for c in TITLE_COLUMNS}),
    )
    pq.write_table(table, os.path.join(tmp_dir, "titles.parquet"))
    target = os.path.join(tmp_dir, "result")
    main(["titles_per_type", tmp_dir, "--output", target])
    assert [tuple(r)[:2] for r in spark.read.parquet(target).collect()] == [("movie", 1)]


def test_columns_are_found_by_header_name(spark, tmp_dir):
    path = os.path.join(tmp_dir, "ratings.tsv")
    _write(path, ["numVotes\textra\ttconst\taverageRating", "9\t?\ttt77\t7.5"])
    columns = ["tconst", "averageRating", "numVotes"]
    assert [tuple(r) for r in read_tsv(spark, path, columns).collect()] == [("tt77", "7.5", "9")]
    with pytest.raises(ValueError, match="titleType"):
        read_tsv(spark, path, ["tconst", "titleType"])
