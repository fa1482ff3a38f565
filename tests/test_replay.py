"""Daily replay computed from version intervals equals actually running the pipeline once per delivery day."""

import datetime as dt

from strata.plans import pipeline, replay
from strata.plans.layers import GOLD_FLAT, Warehouse
from strata.session import new_run_folder
from strata.sources.deliveries import read_all_raw
from strata.testing import diff


def test_replay_equals_one_run_per_delivery_day(spark, small):
    raw = read_all_raw(spark, small)
    days = replay.run_days(raw)
    assert len(days) > 1
    wh = Warehouse(spark, new_run_folder(spark, "replay-brute"))
    for day in days:
        todays = {name: df.filter(replay.delivery_day() == day) for name, df in raw.items()}
        run_time = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        pipeline.run(spark, todays, wh, as_of=run_time)
    expected = [tuple(r) for r in wh.read(GOLD_FLAT).collect()]
    got = replay.replay_daily_runs(spark, small)
    assert diff(got, expected) == ([], [])


def test_first_run_day_respects_the_next_midnight_run_time(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 0, 0),), (dt.datetime(2024, 3, 10, 8, 30),)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(replay.first_run_day_on_or_after(F.col("ts"))).collect()]
    assert got == [dt.date(2024, 3, 9), dt.date(2024, 3, 10)]
