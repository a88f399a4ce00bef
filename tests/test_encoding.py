import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from rarecast.jobs import features
from rarecast.models.matrix import MinMaxScaling
from rarecast.operators import lookup
from rarecast.operators.cleaning import encode_categories
from rarecast.operators.encoding import FeatureEncoder
from rarecast.runtime import create_small_dataframe
from rarecast.schema import GENDER
from rarecast.sources.sinks import read_output
from tests.support import make_patient, table, collect_sorted_tuples


@pytest.mark.parametrize(
    "broadcast_bytes", [lookup.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_categories_are_indexed_by_frequency_with_unseen_last(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    train_df = create_small_dataframe(
        spark, enumerate(["b", "a", "c", "c", None]), "id int, word string"
    )
    encoder = FeatureEncoder.fit(train_df, ["word"])
    test_df = create_small_dataframe(
        spark, enumerate(["c", "a", "b", "zz", None]), "id int, word string"
    )
    assert [row.word_idx for row in encoder.index(test_df).orderBy("id").collect()] == [
        0,
        1,
        2,
        3,
        3,
    ]
    assert collect_sorted_tuples(
        encoder.encode(test_df, "id", scaled=False).select("id", "slot")
    ) == [(0, 0), (1, 1), (2, 2)]


def test_scaling_does_not_centre_and_drops_constant_features(spark):
    df = create_small_dataframe(
        spark,
        [(1, "a", 1.0, 7.0), (2, "a", 3.0, 7.0)],
        "id int, word string, x double, y double",
    )
    encoded_df = FeatureEncoder.fit(df, ["word"], ["x", "y"]).encode(df, "id")
    assert collect_sorted_tuples(encoded_df) == [
        (row_id, 1, "x", None, pytest.approx(x / math.sqrt(2)))
        for row_id, x in ((1, 1), (2, 3))
    ]


def test_constant_columns_have_zero_std_across_partitions(spark):
    constant_cols = {f"x{i}": lit(27 + i / 10) for i in range(10)}
    df = spark.range(0, 343, numPartitions=7).withColumns(
        {"word": lit("a"), **constant_cols}
    )
    assert {
        feature.std
        for feature in FeatureEncoder.fit(df, ["word"], list(constant_cols)).numbers
    } == {0}


def test_rows_with_missing_numeric_inputs_are_quarantined_and_counted(
    spark, tmp_path, caplog
):
    patients_df = table(
        spark,
        "patients",
        [make_patient(1), make_patient(2, bmi=None), make_patient(3, age=math.inf)],
    )
    assert collect_sorted_tuples(
        features.assemble_features(patients_df, patients_df, str(tmp_path))
        .select("id")
        .distinct()
    ) == [(1,)]
    assert collect_sorted_tuples(
        read_output(spark, str(tmp_path / "set_aside")).select("id")
    ) == [(2,), (3,)]
    assert "2 rows lack a numeric input" in caplog.text


def test_saved_min_max_scaling_does_not_clip_and_zeroes_constant_features(
    spark, tmp_path
):
    MinMaxScaling.fit(
        table(spark, "patients", [make_patient(1, age=20.0), make_patient(2, age=60.0)])
    ).save(spark, str(tmp_path))
    scaled_df = MinMaxScaling.load(spark, str(tmp_path)).scale(
        table(spark, "patients", [make_patient(3, age=80.0, bmi=40.0)])
    )
    assert collect_sorted_tuples(scaled_df.select("age", "bmi")) == [(1.5, 0.0)]


def test_strict_encoding_rejects_unknown_categories_but_allows_null(spark):
    patients_df = table(
        spark,
        "patients",
        [make_patient(1), make_patient(2, gender=None), make_patient(3, gender="male")],
    )
    assert collect_sorted_tuples(
        encode_categories(patients_df.filter("id < 3"), [GENDER], strict=True).select(
            "id", "gender"
        )
    ) == [(1, 1), (2, None)]
    with pytest.raises(SparkRuntimeException, match="gender has no code for: male"):
        encode_categories(patients_df, [GENDER], strict=True).collect()
