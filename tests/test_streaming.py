"""Streaming jobs on small landing folders built here: exactly once across copies, re-deliveries and restarts."""

from __future__ import annotations

import datetime as dt
import os


from starmart.streaming import flights as S

RECEIVED = dt.datetime(2024, 3, 10, 8, 0, 0)


# Booking lines below are made up for the tests: a few columns set, the rest null.
def _line(file, line_no, departure, status="ON_TIME", price="100,50", booked="2024-01-01 10:00:00", received=RECEIVED):
    row = {c: None for c in S.RAW_SCHEMA.fieldNames()}
    row.update(
        source_file=file,
        line_no=line_no,
        received_at=received,
        departure_datetime=departure,
        booking_datetime=booked,
        status=status,
        ticket_price_usd_est=price,
        delay_min="5",
        passenger_age="40",
    )
    return tuple(row[c] for c in S.RAW_SCHEMA.fieldNames())


def _land(spark, landing, name, rows, stamp):
    path = os.path.join(landing, name)
    spark.createDataFrame(rows, S.RAW_SCHEMA).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def test_ingest_is_exactly_once_across_copies_redelivery_and_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    run = S.StreamRun(landing, os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt"), max_files=1)
    a = [
        _line("a.csv", 2, "2024-03-01 10:00:00"),
        _line("a.csv", 2, "2024-03-01 10:00:00"),  # an exact repeat of the line above
        _line("a.csv", 3, "03/04/2024 11:00", status="cancelled "),
        _line("a.csv", 4, "junk"),
    ]
    _land(spark, landing, "f1", a, 1_000)
    first = S.stream_flight_ingest(spark, run)
    assert first.count() == 3
    # A second file arrives, plus a re-delivery of the first; the job restarts from its checkpoint.
    b = [_line("b.csv", 2, "2024-05-01 09:30:00", received=RECEIVED + dt.timedelta(days=1))]
    _land(spark, landing, "f2", b, 2_000)
    _land(spark, landing, "f3", a, 3_000)
    second = S.stream_flight_ingest(spark, run)
    rows = {(r.source_file, r.line_no): r for r in second.collect()}
    assert sorted(rows) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 2)]
    assert rows[("a.csv", 3)].status == "CANCELLED"
    assert rows[("a.csv", 3)].departure_datetime == dt.datetime(2024, 3, 4, 11, 0)
    assert rows[("a.csv", 4)].departure_datetime is None
    assert rows[("a.csv", 2)].ticket_price_usd_est == 100.5


def test_monthly_kpis_resume_without_double_counting(spark, scratch):
    landing = os.path.join(scratch, "landing")
    run = S.StreamRun(landing, os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt"), max_files=1)
    _land(spark, landing, "f1", [_line("a.csv", 2, "2024-03-01 10:00:00"), _line("a.csv", 2, "2024-03-01 10:00:00")], 1_000)
    S.stream_monthly_kpis(spark, run)
    later = RECEIVED + dt.timedelta(hours=1)
    _land(
        spark,
        landing,
        "f2",
        [_line("b.csv", 2, "2024-03-05 10:00:00", status="CANCELLED", price="0.10", received=later)],
        2_000,
    )
    out = {(r.year, r.month): r for r in S.stream_monthly_kpis(spark, run).collect()}
    march = out[(2024, 3)]
    assert (march.flights, march.cancelled, march.total_delay) == (2, 1, 10.0)
    assert march.revenue == 100.6


def test_late_lines_keep_one_copy_and_measure_hours(spark, scratch):
    landing = os.path.join(scratch, "landing")
    run = S.StreamRun(landing, os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt"), max_files=1)
    rows = [
        _line("a.csv", 2, "2024-03-01 10:00:00", booked="2024-03-01 08:00:00"),
        _line("a.csv", 2, "2024-03-01 10:00:00", booked="2024-03-01 08:00:00"),
        _line("a.csv", 3, "2024-03-01 10:00:00", booked="2024-03-09 08:00:00"),
    ]
    _land(spark, landing, "f1", rows, 1_000)
    out = S.stream_late_lines(spark, run).collect()
    assert [(r.line_no, r.lateness_hours) for r in out] == [(2, 216.0)]


def test_files_days_out_of_order_are_counted_in_full_and_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    monthly = S.StreamRun(landing, os.path.join(scratch, "kpis"), os.path.join(scratch, "kpis-ckpt"))
    late = S.StreamRun(landing, os.path.join(scratch, "late"), os.path.join(scratch, "late-ckpt"))
    old = [_line("old.csv", 2, "2024-03-01 10:00:00", received=RECEIVED - dt.timedelta(days=3))]
    _land(spark, landing, "f1", [_line("a.csv", 2, "2024-03-01 10:00:00")], 1_000)
    _land(spark, landing, "f2", [_line("b.csv", 2, "2024-03-01 10:00:00")], 2_000)
    _land(spark, landing, "f3", old, 3_000)
    assert [r.flights for r in S.stream_monthly_kpis(spark, monthly).collect()] == [3]
    assert S.stream_late_lines(spark, late).count() == 3
    # Both jobs restart and find the old file delivered once more.
    _land(spark, landing, "f4", old, 4_000)
    assert [r.flights for r in S.stream_monthly_kpis(spark, monthly).collect()] == [3]
    assert S.stream_late_lines(spark, late).count() == 3
    # A snapshot that a crash left unfinished is not read.
    spark.range(0).selectExpr("1 AS year").write.parquet(f"{monthly.sink}/epoch=99/attempt=half")
    assert [r.flights for r in S.latest_snapshot(spark, monthly.sink).collect()] == [3]


def test_hourly_counts_close_hours_and_drop_lines_beyond_the_allowance(spark, scratch):
    landing = os.path.join(scratch, "landing")
    run = S.StreamRun(landing, os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt"), max_files=1)
    first = [_line("a.csv", i, "2024-03-01 10:00:00", booked=f"2024-01-01 10:{i:02d}:00") for i in range(2, 5)]
    _land(spark, landing, "f1", first, 1_000)
    ahead = [_line("b.csv", 2, "2024-03-01 10:00:00", booked="2024-02-01 10:00:00")]
    _land(spark, landing, "f2", ahead, 2_000)
    # Late rows are judged against the previous micro-batch's watermark, so one
    # more file has to pass before the January hour is closed.
    tail = [_line("d.csv", 2, "2024-03-01 10:00:00", booked="2024-03-01 10:00:00")]
    _land(spark, landing, "f3", tail, 3_000)
    # Booked long before the watermark, so it arrives after its hour closed and is dropped.
    stale = [_line("c.csv", 2, "2024-03-01 10:00:00", booked="2024-01-01 10:30:00")]
    _land(spark, landing, "f4", stale, 4_000)
    out = S.stream_bookings_by_hour_watermarked(spark, run, allowance="1 day")
    hours = {r.hour_start: r.bookings for r in out.collect()}
    assert hours[dt.datetime(2024, 1, 1, 10, 0)] == 3


def test_state_is_spread_over_no_more_partitions_than_tasks_run_at_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, "f1", [_line("a.csv", 2, "2024-03-01 10:00:00")], 1_000)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        for job in (S.stream_bookings_by_hour_watermarked, S.stream_late_lines):
            run = S.StreamRun(landing, os.path.join(scratch, job.__name__), os.path.join(scratch, job.__name__ + "-ckpt"))
            job(spark, run)
            stores = [name for name in os.listdir(f"{run.checkpoint}/state/0") if name.isdigit()]
            assert len(stores) == spark.sparkContext.defaultParallelism
            assert spark.conf.get("spark.sql.shuffle.partitions") == "23"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_monthly_kpis_count_lines_once_without_state_for_each(spark, scratch):
    landing = os.path.join(scratch, "landing")
    run = S.StreamRun(landing, os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt"))
    lines = [_line("a.csv", i, "2024-03-01 10:00:00", price="0.10") for i in range(2, 8)]
    # An export file arrives in two overlapping parts, with another file between them.
    _land(spark, landing, "f1", lines[:4], 1_000)
    _land(spark, landing, "f2", [_line("b.csv", 2, "2024-04-01 10:00:00"), _line("b.csv", 3, "junk")], 2_000)
    _land(spark, landing, "f3", lines[2:], 3_000)
    totals = lambda df: sorted((r.month, r.flights, r.total_delay, r.revenue) for r in df.collect())
    want = [(3, 6, 30.0, 0.6), (4, 1, 5.0, 100.5)]
    assert totals(S.stream_monthly_kpis(spark, run)) == want
    assert not os.path.exists(f"{run.checkpoint}/state")
    # The job stopped before it noted that the last micro-batch was done, and runs that one again.
    for name in ("2", ".2.crc"):
        os.remove(f"{run.checkpoint}/commits/{name}")
    assert totals(S.stream_monthly_kpis(spark, run)) == want
