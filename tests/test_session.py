"""Intermediate tables: written once, deleted only by the run that made them."""

from __future__ import annotations

import os

from marquee.session import drop_stored, stored


def _folder(table):
    return os.path.dirname(table.inputFiles()[0].removeprefix("file://"))


def test_only_own_tables_are_dropped(spark, tmp_path):
    table, other = stored(spark.range(3), "numbers"), stored(spark.range(4), "numbers")
    folder = _folder(table)
    given = str(tmp_path / "given")
    table.write.parquet(given)
    drop_stored(spark.read.parquet(given), table, table, other.where("id > 1"))
    assert not os.path.exists(folder)
    assert os.path.exists(given) and other.count() == 4
