"""Time keys looked up by the hour equal those of a join on the instants."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans.flight_warehouse import attach_instants, hour_keys


def test_time_keys_by_hour_equal_a_join_on_the_instants(spark):
    # Made-up instants: before 1970, on both edges of minutes and hours, and some that the dimension lacks.
    texts = ["1969-12-31 23:59:59", "1969-12-31 23:59:00", "1970-01-01 00:00:00", "2024-03-10 02:30:00", "2024-03-10 02:30:59", "2024-03-10 03:00:00"]
    times = spark.createDataFrame([(k, t) for k, t in enumerate(sorted(texts), 1)], "time_key bigint, t string")
    times = times.select("time_key", F.col("t").cast("timestamp_ntz").alias("instant"))
    asked = spark.createDataFrame([(t,) for t in [*texts, "2024-03-10 02:30:30", "2025-01-01 00:00:00", None]], "t string")
    instant = F.col("t").cast("timestamp_ntz")
    names = ("departure_datetime", "arrival_datetime", "booking_datetime")
    lines = asked.select(*[instant.alias(name) for name in names])
    expected = {r.instant: r.time_key for r in times.collect()}
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows = attach_instants(lines, hour_keys(times), 4).collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert len(rows) == len(texts) + 3
        for r in rows:
            assert {r.departure_key, r.arrival_key, r.booking_key} == {expected.get(r.departure_datetime)}
