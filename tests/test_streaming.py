import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rarecast.plans import streams_sql
from rarecast.runtime import create_small_dataframe
from rarecast.sources.versioned import SteppedTable, UpsertTable
from rarecast.streaming import ingest, service
from rarecast.streaming.batches import read_stream
from rarecast.streaming.ledger import SeenRequestStore
from tests.support import (
    assert_same_rows,
    body,
    read_rows,
    make_request,
    run_sql,
    table,
    collect_sorted_tuples,
    write_rows,
)

JOBS = {
    service.answer_requests: streams_sql.RESPONSES,
    service.daily_risk_bands: streams_sql.DAILY_BANDS,
    service.top_risks_per_caller: streams_sql.TOP_RISKS,
    service.latest_risks: streams_sql.LATEST_RISKS,
}


def run_with_restarts(spark, job, table_name, rows, base_dir):
    """Stream the rows in random order from three files, simulating a crash before the second batch commits."""
    rows = random.Random(0).sample(rows, len(rows))

    def write_and_run(*parts):
        for part in parts:
            write_rows(base_dir / "in" / f"{part}.parquet", table_name, rows[part::3])
        return job(
            read_stream(spark, str(base_dir / "in"), table_name, files_per_batch=1),
            str(base_dir / "out"),
        )

    write_and_run(0, 1)
    for name in ("1", ".1.crc"):
        (base_dir / "out" / "progress" / "commits" / name).unlink(
            missing_ok=name != "1"
        )
    return write_and_run(2)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_output_is_unaffected_by_order_batching_duplicates_and_replays(
    spark, small_dir, saved_model, tmp_path, job
):
    request_log = read_rows(small_dir, "score_requests")
    result_df = run_with_restarts(
        spark,
        lambda *args: job(saved_model, *args),
        "score_requests",
        request_log + request_log[::2],
        tmp_path,
    )
    assert_same_rows(
        result_df.drop("requested_at").toArrow(), run_sql(JOBS[job], small_dir)
    )


def test_ingests_each_line_exactly_once(spark, small_dir, tmp_path):
    lines = read_rows(small_dir, "patient_csv")
    report_df = run_with_restarts(
        spark, ingest.ingest_deliveries, "patient_csv", lines, tmp_path
    )
    assert_same_rows(report_df.toArrow(), run_sql(streams_sql.LOAD_REPORT, small_dir))
    stored_counts = [
        SteppedTable(spark, str(tmp_path / "out" / name)).read().count()
        for name in ("records", "quarantine")
    ]
    assert stored_counts == list(
        report_df.agg(F.sum("n_records"), F.sum("n_malformed")).first()
    )


def test_recovers_from_failure_between_sink_writes(
    spark, saved_model, tmp_path, monkeypatch
):
    def write_and_run(part, rows):
        write_rows(tmp_path / "in" / f"{part}.parquet", "score_requests", rows)
        request_stream = read_stream(spark, str(tmp_path / "in"), "score_requests")
        return service.answer_requests(
            saved_model, request_stream, str(tmp_path / "out")
        )

    def fail_on_rejects_write(
        versioned_table, batch_id, df, original_write=SteppedTable.write
    ):
        if versioned_table.path.endswith("rejects"):
            raise OSError("The store is unreachable.")
        original_write(versioned_table, batch_id, df)

    first_batch = [make_request(1, body()), make_request(2, "{")]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="unreachable"
    ):
        patch.setattr(SteppedTable, "write", fail_on_rejects_write)
        write_and_run(0, first_batch)
    assert collect_sorted_tuples(
        write_and_run(1, [*first_batch, make_request(3, body(), hour=9000)]).select(
            "request_id"
        )
    ) == [(1,), (3,)]
    assert write_and_run(2, []).count() == 2
    rejects_df = SteppedTable(spark, str(tmp_path / "out" / "rejects")).read()
    assert collect_sorted_tuples(rejects_df.select("request_id", "body")) == [(2, "{")]


def test_deduplication_prunes_unrelated_buckets_after_restart(spark, tmp_path):
    def deduplicate_batch(batch_id, *keys):
        batch_df = table(
            spark,
            "score_requests",
            [make_request(key, body(), hour=key) for key in keys],
        )
        with SeenRequestStore(str(tmp_path)).first_arrivals(
            batch_df, batch_id
        ) as unseen_df:
            return sorted(row.request_id for row in unseen_df.collect())

    assert [deduplicate_batch(0, 1, 2), deduplicate_batch(1, 30, 50)] == [
        [1, 2],
        [30, 50],
    ]
    assert deduplicate_batch(2, 2, 50, 75) == deduplicate_batch(2, 2, 50, 75) == [75]
    _, *middle_buckets, _ = sorted(tmp_path.glob("bucket=*"))
    for part_file in (
        part_file for bucket in middle_buckets for part_file in bucket.glob("part-*")
    ):
        part_file.write_text("Made unreadable for the test.")
    assert len(middle_buckets) == 2 and deduplicate_batch(3, 1, 75, 76) == [76]


def test_upsert_is_idempotent_across_snapshots_and_replays(spark, tmp_path):
    totals = UpsertTable(
        spark, str(tmp_path), lambda df: df.groupBy("key").agg(F.sum("n").alias("n")), 3
    )
    with pytest.raises(FileNotFoundError):
        totals.read()
    for batch_id in range(5):
        for replayed_id in (batch_id, batch_id, 0):
            totals.upsert(
                replayed_id,
                create_small_dataframe(
                    spark, [(-1, 1), (-1, 1), (batch_id, 7)], "key int, n bigint"
                ),
            )
        assert collect_sorted_tuples(totals.read()) == [
            (-1, 2 * batch_id + 2),
            *[(key, 7) for key in range(batch_id + 1)],
        ]
    assert SteppedTable(spark, str(tmp_path / "snapshots")).steps() == [0, 3]
