"""Versions of saved tables, scratch tables, and CSV files read back by column name."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from vitalframe.sources import saved_files, store

ODD_TEXTS = ["", None, "a,b", 'say "x"', "two\nlines", "two\r\nlines", "  padded\t ", "Ünï 😀", "\\", '"', "null", "\\N", "#", "'"]


def test_csv_files_round_trip_whatever_the_texts(spark, tmp_path):
    schema = "name string, n long, x double, note string"
    rows = [(t, i if i % 3 else None, 0.1 * i if i % 2 else None, ODD_TEXTS[-i]) for i, t in enumerate(ODD_TEXTS)]
    df, path = spark.createDataFrame(rows, schema), str(tmp_path / "csv")
    saved_files.write_csv(df, path)
    saved_files.write_csv(df.select("note", F.lit("more").alias("unknown"), "x", "name"), path)
    (tmp_path / "csv" / "cut.csv").write_text('n,name\n7,"fine"\n8\n9,"a",b\n')  # made up: a line too short and one too long
    read, damaged = saved_files.read_csv(spark, path, df.schema)
    expected = [*rows, *((name, None, x, note) for name, _, x, note in rows), ("fine", 7, None, None)]
    assert sorted(map(repr, map(tuple, read.collect()))) == sorted(map(repr, expected))
    assert read.select("n").count() == len(expected)
    found = damaged.collect()
    assert sorted(r.line.strip() for r in found) == ["8", '9,"a",b'] and all(r.file.endswith("cut.csv") for r in found)


def test_a_large_table_is_saved_as_several_csv_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(saved_files, "ROWS_PER_FILE", 30)
    df, path = spark.range(100).coalesce(1), str(tmp_path / "csv")
    saved_files.write_csv(df, path)
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 4
    assert sorted(r.id for r in saved_files.read_csv(spark, path, df.schema)[0].collect()) == list(range(100))


def test_readers_see_whole_versions_only(spark, tmp_path):
    path = str(tmp_path / "table")
    assert store.current_version(spark, path) is None
    with pytest.raises(FileNotFoundError):
        store.read_saved(spark, path)
    assert store.write_table(spark.range(5), path) == 1
    assert store.write_table(spark.range(7), path) == 2
    breaks = spark.range(0, 100, 1, 10).select(F.when(F.col("id") == 99, F.raise_error(F.lit("broken off")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException):
        store.write_table(breaks, path)
    assert (store.current_version(spark, path), store.read_saved(spark, path).count()) == (2, 7)
    store.restore_version(spark, path, 1)
    assert (store.current_version(spark, path), store.read_saved(spark, path).count()) == (1, 5)
    assert store.write_table(spark.range(1), path) == 3
    assert [store.read_saved(spark, path, v).count() for v in (1, 2, 3)] == [5, 7, 1]


def test_temporary_tables_go_and_results_stay(spark):
    with store.temporary_tables(spark) as outlast:
        inner = store.checkpoint_table(spark, spark.range(3))
        with store.temporary_tables(spark) as keep:
            nested = keep(store.checkpoint_table(spark, inner))
        assert nested.count() == 3
        result = outlast(nested.union(inner))
    assert result.count() == 6
    for gone in (inner, nested):
        assert not any(store.path_exists(spark, f) for f in gone.inputFiles())
