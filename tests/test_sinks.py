import pytest
from pyspark.sql.functions import raise_error

from rarecast.runtime import create_small_dataframe
from rarecast.sources.sinks import read_output, write_csv, write_table
from tests.support import collect_sorted_tuples


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [" padded ", "", None, 'a "b", c', "two\nlines", "back\\slash", "text"]
    numbers = [0.1 + 0.2, 5e-324, None, 1.7976931348623157e308, -1e23, 1 / 3, 0.0]
    df = create_small_dataframe(
        spark, zip(texts, numbers), "text string, number double"
    )
    assert collect_sorted_tuples(
        write_csv(df.repartition(3), str(tmp_path))
    ) == collect_sorted_tuples(df)
    assert {path.read_text().splitlines()[0] for path in tmp_path.rglob("*.csv")} == {
        "text,number"
    }


def test_overwrite_keeps_previous_version_readable(spark, tmp_path):
    previous_df = write_table(spark.range(5), str(tmp_path))
    assert write_table(previous_df.filter("id < 2"), str(tmp_path)).count() == 2
    assert read_output(spark, str(tmp_path)).count() == 2 and previous_df.count() == 5


def test_failed_write_leaves_current_version_unchanged(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path))
    with pytest.raises(Exception, match="made to fail"):
        write_table(
            spark.range(1).select(
                raise_error("made to fail").cast("bigint").alias("id")
            ),
            str(tmp_path),
        )
    assert read_output(spark, str(tmp_path)).count() == 5
    write_table(spark.range(3), str(tmp_path))
    assert read_output(spark, str(tmp_path)).count() == 3


def test_refuses_to_overwrite_paths_not_created_by_sink(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    parquet_path = tmp_path / "table"
    notes_path.write_text("Keep this.")
    spark.range(7).write.parquet(str(parquet_path))
    for path in (tmp_path, notes_path, parquet_path):
        with pytest.raises(FileExistsError):
            write_table(spark.range(3), str(path))
    assert (
        notes_path.read_text() == "Keep this."
        and read_output(spark, str(parquet_path)).count() == 7
    )
