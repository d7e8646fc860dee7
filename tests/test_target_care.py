"""Archiving months that still receive rows, and finishing a live migration after a refusal.

Vehicle ids and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from test_migration_rules import event, frame

from tally.operators import catalog as cat
from tally.operators.partitioning import backfill_rows, read_target
from tally.plans.live_migration import finish, take_arrived
from tally.sources.tables import RAW_EVENTS, SCHEDULES

DECEMBER, LIMIT = dt.datetime(2024, 12, 15, 8), dt.date(2025, 1, 1)


def _ids(spark, path):
    return sorted(r["idevento"] for r in read_target(spark, path).collect())


@pytest.fixture()
def moving(spark, scratch):
    """A source folder with one event, its copy under way, and the names of both tables."""
    db = f"t{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db}")
    source, out = f"{scratch}/source", f"{scratch}/out"
    none = spark.createDataFrame([], SCHEDULES)

    def arrive(i):
        rows = [event(idevento=i, idprogramacion=None), event(idevento=i, idvehiculo=None, idprogramacion=None)]
        frame(spark, rows).coalesce(1).write.mode("append").parquet(source)

    def take():
        take_arrived(spark, source, none, out).awaitTermination()

    arrive(1)
    take()
    return source, out, cat.CutOverNames(f"{db}.eventos", f"{db}.nuevo", f"{db}.eventos_old"), arrive, take


@pytest.mark.parametrize("registered", [False, True])
def test_migration_finishes_after_a_refusal(spark, moving, registered):
    source, out, names, arrive, take = moving
    if registered:
        cat.register_external(spark, names.live, source, RAW_EVENTS)
    arrive(2)
    refused = finish(spark, source, out, names).first()
    assert (refused.origen, refused.carga_inicial, refused.puesta_al_dia, refused.apartadas, refused.en_vivo) == (4, 1, 0, 1, 4)
    assert not spark.catalog.tableExists(names.backup)
    take()
    for _ in range(2):  # a second call only counts
        done = finish(spark, source, out, names).first()
        assert (done.origen, done.carga_inicial, done.puesta_al_dia, done.apartadas, done.en_vivo) == (4, 1, 1, 2, 2)
        assert spark.table(names.backup).count() == 4


@pytest.mark.parametrize("missing", [False, True])
def test_a_swap_that_stopped_half_way_is_finished_or_undone(spark, moving, monkeypatch, missing):
    source, out, names, arrive, _ = moving

    def stop(spark, names):
        spark.sql(f"ALTER TABLE {names.live} RENAME TO {names.backup}")
        raise KeyboardInterrupt

    monkeypatch.setattr(cat, "swap_names", stop)
    with pytest.raises(KeyboardInterrupt):
        finish(spark, source, out, names)
    monkeypatch.undo()
    if missing:
        arrive(2)
    assert finish(spark, source, out, names).first().en_vivo == (4 if missing else 1)
    assert spark.catalog.tableExists(names.backup) == (not missing)
