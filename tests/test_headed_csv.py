import csv
import random

import pytest

from rarecast.jobs import ingest, training
from rarecast.plans import scoring
from rarecast.schema import INPUTS, TEXT_INPUTS
from rarecast.sources.deliveries import COLUMNS
from rarecast.sources.sinks import read_output
from tests.support import make_patient, read_rows, collect_sorted_tuples, write_rows


def write_csv(path, columns, patients, trailing_text="", **options):
    """Write a CSV file with a header. The patients and deliberately malformed lines are synthetic."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=options.pop("encoding", "utf-8")) as file:
        rows = [
            [patient.get(name.lower(), 'seen, "ok"') for name in columns]
            for patient in patients
        ]
        csv.writer(file, **options).writerows([columns, *rows])
        file.write(trailing_text)


def run_file_ingest(spark, base_dir):
    return ingest.load_files(spark, str(base_dir / "in"), str(base_dir / "out"))


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    patient = make_patient(-7, avg_glucose_level=190.0, work_type=" Miner ")
    write_csv(
        tmp_path / "in" / "a b+[c].csv",
        [name.title() for name in COLUMNS],
        [patient],
        encoding="utf-8-sig",
    )
    write_csv(
        tmp_path / "in" / "deeper" / "reversed.csv",
        COLUMNS[::-1],
        [patient],
        ",".join(COLUMNS[::-1]),
    )
    write_csv(
        tmp_path / "in" / "extra.csv",
        ["note", *COLUMNS[:-1], "note", "line"],
        [patient],
    )
    write_csv(
        tmp_path / "in" / "bare.csv",
        sorted(INPUTS),
        [patient, {**patient, "bmi": "N/A", "gender": ""}],
    )
    write_csv(tmp_path / "in" / "header_only.csv", COLUMNS, [])
    (tmp_path / "in" / "empty.csv").touch()
    assert [
        row.asDict()
        for row in run_file_ingest(spark, tmp_path)
        .orderBy("file_name", "bmi")
        .collect()
    ] == [
        {"file_name": "a b+[c].csv", **patient},
        {
            "file_name": "bare.csv",
            **patient,
            "id": None,
            "stroke": None,
            "bmi": None,
            "gender": None,
        },
        {"file_name": "bare.csv", **patient, "id": None, "stroke": None},
        {"file_name": "extra.csv", **patient, "stroke": None},
        {"file_name": "reversed.csv", **patient},
    ]


def test_random_text_round_trips(spark, tmp_path):
    rng, alphabet = random.Random(1), [
        *" \t\r\n\x85#;'a1é\uffff\ufeff",
        "\\",
        *'",' * 3,
    ]
    text_overrides = [
        {name: "".join(rng.choices(alphabet, k=3)) for name in TEXT_INPUTS}
        for _ in range(2000)
    ]
    patients = [
        make_patient(patient_id, **overrides)
        for patient_id, overrides in enumerate(text_overrides)
    ]
    write_csv(tmp_path / "in" / "odd.csv", COLUMNS, patients, lineterminator="\n")
    assert [
        row.asDict()
        for row in run_file_ingest(spark, tmp_path)
        .drop("file_name")
        .orderBy("id")
        .collect()
    ] == patients


def test_lines_with_wrong_field_count_are_reported_and_quarantined(
    spark, tmp_path, caplog
):
    malformed_lines = ["," * len(INPUTS), "Male,67"]
    write_csv(
        tmp_path / "in" / "a.csv",
        INPUTS,
        [make_patient(1)],
        "\r\n".join(malformed_lines) + "\r\n",
    )
    assert (
        run_file_ingest(spark, tmp_path).count() == 1
        and "2 malformed lines were set aside" in caplog.text
    )
    assert collect_sorted_tuples(
        read_output(spark, str(tmp_path / "out" / "quarantine"))
    ) == [("a.csv", line) for line in malformed_lines]


@pytest.mark.parametrize(
    ("columns", "fault"),
    [(INPUTS[2:], "lacks.*gender, age"), ((*INPUTS, "BMI"), "repeats.*bmi")],
)
def test_rejects_header_with_missing_or_duplicate_input_columns(
    spark, tmp_path, columns, fault
):
    write_csv(tmp_path / "in" / "good.csv", INPUTS, [make_patient(1)])
    write_csv(tmp_path / "in" / "bad.csv", columns, [make_patient(1)])
    with pytest.raises(ValueError, match=f"bad.csv {fault}"):
        run_file_ingest(spark, tmp_path)


def test_dashboard_reads_csv_without_id_or_label(spark, small_dir, tmp_path):
    write_rows(
        tmp_path / "saved_models.parquet",
        "saved_models",
        read_rows(small_dir, "saved_models"),
    )
    write_csv(
        tmp_path / "screenings.csv", sorted(INPUTS), read_rows(small_dir, "screenings")
    )
    csv_result_df = scoring.risk_dashboard_job(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    parquet_result_df = scoring.risk_dashboard_job(spark, small_dir)
    assert collect_sorted_tuples(
        csv_result_df.select("risk_rank", "risk")
    ) == collect_sorted_tuples(parquet_result_df.select("risk_rank", "risk"))
    assert read_output(spark, str(tmp_path / "out" / "risk_histogram")).count() == 10


def test_training_splits_records_without_ids(spark, small_dir, tmp_path):
    write_csv(tmp_path / "a.csv", ["stroke", *INPUTS], read_rows(small_dir, "patients"))
    scored_df = training.train_from_files(
        spark, str(tmp_path / "a.csv"), str(tmp_path / "out"), n_trees=1, max_depth=1
    )
    assert scored_df.filter(
        "subset = 'test'"
    ).count() / scored_df.count() == pytest.approx(0.2, abs=0.05)
