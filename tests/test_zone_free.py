"""Dates, durations and payments do not depend on the session's time zone or on missing ids."""

import pytest
from pyspark.sql import functions as F

from padrino.functions.time import format_local, micros_between


@pytest.mark.parametrize("zone", ["UTC", "Europe/Madrid"])
def test_times_inside_a_clock_change(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        a, b = (F.lit(x).cast("timestamp_ntz") for x in ("2025-03-30 01:30:00", "2025-03-30 03:30:00.25"))
        gap = F.lit("2025-03-30 02:30:00").cast("timestamp_ntz")
        noon = F.lit("2025-03-30 12:05:00").cast("timestamp_ntz")
        row = spark.range(1).select(
            micros_between(a, b), format_local(gap, "dd/MM/yyyy hh:mm"), format_local(noon, "dd/MM/yyyy hh:mm"), format_local(gap, "yyyy-MM-dd HH:mm:ss")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == (7_200_250_000, "30/03/2025 02:30", "30/03/2025 12:05", "2025-03-30 02:30:00")
