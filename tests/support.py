"""Test data builders, brute-force reference metrics and approximate table comparison."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rarecast.models.matrix import build_training_examples
from rarecast.runtime import create_small_dataframe
from rarecast.sources.tables import SCHEMAS, read_table, table_path

# All patients and requests built here are synthetic test data.
TYPICAL_PATIENT = {
    "gender": "Female",
    "age": 50.0,
    "hypertension": 0,
    "heart_disease": 0,
    "ever_married": "Yes",
    "work_type": "Private",
    "residence_type": "Urban",
    "avg_glucose_level": 90.0,
    "bmi": 27.0,
    "smoking_status": "never smoked",
    "stroke": 0,
}
START = datetime(2025, 3, 3, tzinfo=UTC)


def make_patient(key, **overrides):
    return {"id": key, **TYPICAL_PATIENT, **overrides}


def body(**overrides):
    return json.dumps({"age": 60, "avg_glucose_level": 100.5, **overrides})


def make_request(key, payload, caller=1, patient_id=None, hour=0.0, delay_hours=0.0):
    requested_at = START + timedelta(hours=hour)
    return {
        "request_id": key,
        "caller_id": caller,
        "patient_id": patient_id,
        "requested_at": requested_at,
        "logged_at": requested_at + timedelta(hours=delay_hours),
        "body": payload,
    }


def make_archived_lines(lines, file_name="a.csv", first_id=1):
    return [
        {"line_id": line_id, "file_name": file_name, "line": line}
        for line_id, line in enumerate(lines, first_id)
    ]


def table(spark, table_name, rows):
    """Create a DataFrame with the named table's schema. Each row must be a dict in schema column order."""
    return create_small_dataframe(
        spark, [row.values() for row in rows], SCHEMAS[table_name]
    )


def write_rows(path, table_name, rows):
    """Write rows to a single Parquet file with the named table's schema. Requires an active Spark session."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def read_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def examples(spark, features, labels=None, folds=None, ids=None):
    n_rows = len(features)
    columns = (
        range(n_rows) if ids is None else ids,
        np.asarray(features, float).tolist(),
        np.zeros(n_rows, int) if labels is None else np.asarray(labels, int),
        np.zeros(n_rows, int) if folds is None else folds,
    )
    return create_small_dataframe(
        spark, zip(*columns), "id bigint, features array<double>, label int, fold int"
    )


def load_patient_arrays_with_folds(spark, data_dir):
    """Return the study patients' ids, scaled features, labels and stratified folds as arrays sorted by id."""
    examples_pdf = (
        build_training_examples(read_table(spark, data_dir, "patients"))[1]
        .toPandas()
        .sort_values("id")
    )
    ids_by_label = examples_pdf.groupby("label").id
    folds = 10 * ids_by_label.cumcount() // ids_by_label.transform("size")
    return (
        examples_pdf.id.values,
        np.stack(examples_pdf.features),
        examples_pdf.label.values,
        folds.values,
    )


def collect_sorted_tuples(df, *sort_cols):
    """Collect rows as plain tuples, sorted by the given columns (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


def compute_pairwise_auc(scores, labels):
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, float)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def collect_labelled_with_age(scored_df, data_dir, table_name="screenings"):
    """Return the labelled rows as a pandas DataFrame, joined with age as the baseline predictor."""
    ages_df = read_table(scored_df.sparkSession, data_dir, table_name).select(
        "id", "age"
    )
    return scored_df.join(ages_df, "id").where("stroke IN (0, 1)").toPandas()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order and rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for found, wanted in zip(_to_sorted_tuples(actual), _to_sorted_tuples(expected)):
        assert all(map(_values_match, found, wanted)), f"{found} is not {wanted}"


def _to_sorted_tuples(arrow_table):
    def sort_key(row):
        return [
            (
                value is not None,
                f"{value + 0.0:.5e}" if isinstance(value, float) else value,
            )
            for value in row
        ]

    columns_floats_last = sorted(
        arrow_table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(
        zip(*[column.to_pylist() for column in columns_floats_last]), key=sort_key
    )


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
