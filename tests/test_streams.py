"""Streaming jobs over a folder of event files that keeps growing between runs.

Vehicle ids and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from test_migration_rules import event, frame

from tally.operators.partitioning import backfill, read_target
from tally.streaming.copies import distinct_events, distinct_events_stream


def _arrive(spark, source, rows):
    frame(spark, rows).coalesce(1).write.mode("append").parquet(source)


def test_copies_are_dropped_across_files_and_restarts(spark, scratch):
    source, out, ckpt = f"{scratch}/eventos", f"{scratch}/out", f"{scratch}/ckpt"
    day = dt.datetime(2025, 9, 3, 8)
    once = [event(idevento=1, fecha_insercion=day), event(idevento=2, fecha_insercion=None), event(idevento=2, fecha_insercion=day)]
    _arrive(spark, source, once[:2] * 2)
    distinct_events_stream(spark, source, ckpt, out).awaitTermination()
    _arrive(spark, source, once)
    _arrive(spark, source, [event(idevento=1, fecha_insercion=day, municipio="bogotá"), *once])
    for _ in range(2):
        distinct_events_stream(spark, source, ckpt, out, max_files_per_trigger=1).awaitTermination()
        got = distinct_events(spark, out)
        want = frame(spark, [*once, event(idevento=1, fecha_insercion=day, municipio="bogotá")])
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
