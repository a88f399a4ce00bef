import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, nullif, row_number, when

from rarecast.operators import lookup
from rarecast.operators.ordering import (
    add_row_positions,
    add_running_totals,
    top_n_per_group,
)
from tests.support import collect_sorted_tuples


@pytest.fixture
def rows(spark, many_partitions):
    """Return a skewed DataFrame with one hot key, a null key and many small groups."""
    group_key = when(col("id") % 3 > 0, "hot").when(
        col("id") % 2 == 0, (col("id") % 50).cast("string")
    )
    return spark.range(900).select(
        "id", group_key.alias("group"), (col("id") * 7 % 11).alias("amount")
    )


@pytest.mark.parametrize("by", [["group"], []])
def test_row_positions_match_window_functions(rows, by):
    sort_cols = [desc("amount"), "id"]
    window = Window.partitionBy(*by)
    expected_df = rows.select(
        "*", row_number().over(window.orderBy(*sort_cols)) - 1, count("*").over(window)
    )
    assert collect_sorted_tuples(
        add_row_positions(rows, by, sort_cols), "id"
    ) == collect_sorted_tuples(expected_df, "id")


@pytest.mark.parametrize("by", [["group"], []])
@pytest.mark.parametrize("order", [asc, desc])
def test_running_totals_match_window_functions(rows, by, order):
    rows = rows.withColumn("id", nullif("id", lit(500)))
    window = Window.partitionBy(*by)
    expected_df = rows.select(
        "*",
        F.sum("amount").over(window.orderBy(order("id"))),
        F.sum("amount").over(window),
    )
    assert collect_sorted_tuples(
        add_running_totals(rows, by, "id", ["amount"], order is desc), "id"
    ) == collect_sorted_tuples(expected_df, "id")


def test_running_totals_handle_empty_input(rows):
    assert add_running_totals(
        rows.filter("id < 0"), ["group"], "id", ["amount"]
    ).isEmpty()


def test_row_positions_handle_empty_input(rows):
    assert add_row_positions(rows.filter("id < 0"), ["group"], ["id"]).isEmpty()


def test_top_n_applies_partial_limit_before_shuffle(rows, capsys):
    top_df = top_n_per_group(rows, ["group"], ["id"], 2, "rank")
    assert collect_sorted_tuples(
        top_df.filter("group = 'hot'").select("id", "rank")
    ) == [(1, 1), (2, 2)]
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_lookup_matches_left_join_with_and_without_broadcast(rows, monkeypatch):
    counts_df = rows.groupBy("group").count().filter("group != '6'")
    broadcast_rows = collect_sorted_tuples(
        lookup.join_lookup(rows, counts_df, ["group"]), "id"
    )
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    assert (
        collect_sorted_tuples(lookup.join_lookup(rows, counts_df, ["group"]), "id")
        == broadcast_rows
    )
    assert broadcast_rows == collect_sorted_tuples(
        rows.join(counts_df, "group", "left"), "id"
    )
