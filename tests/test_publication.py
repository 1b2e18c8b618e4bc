"""Published models: replaced as a whole, kept when a build fails, histories continued."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylake.operators import history
from staylake.plans import build, marts
from staylake.plans import history as history_jobs
from staylake.plans.model import RentalModel
from staylake.sources.tables import read_table
from tests.compare import rows_of


@pytest.mark.parametrize("name", history_jobs.HISTORIES)
def test_histories_continue_from_any_load(spark, sf_small, name):
    """Three runs over consecutive loads give the history of one run over all."""
    source, rows_of_source, key, replay = history_jobs.HISTORIES[name]
    rows = rows_of_source(read_table(spark, sf_small, source))
    loads = sorted(r[0] for r in rows.select("_load_id").distinct().collect())
    cuts = ["", loads[len(loads) // 3], loads[len(loads) // 2], "9"]
    kept = None
    for after, until in zip(cuts, cuts[1:]):
        kept = history.continue_history(kept, rows.filter((F.col("_load_id") > after) & (F.col("_load_id") <= until)), key, replay)
        kept = spark.createDataFrame(kept.collect(), kept.schema)
    want = getattr(history_jobs, name)(spark, sf_small)
    assert rows_of(kept.select(want.columns).collect()) == rows_of(want.collect())


def test_model_refresh(spark, sf_small, tmp_path):
    folder = str(tmp_path)
    report = {r.model: r for r in build.model_refresh(spark, sf_small, folder).collect()}
    assert report.keys() == build.PUBLISHED.keys()
    assert all(r.rows_after == r.rows_before + r.added - r.removed for r in report.values())
    early = RentalModel(spark, sf_small, loads_before="1782000000")
    for name in ("fct_bookings", "dim_threads", "snapshot_bookings", "snapshot_pricing"):
        want = getattr(marts if hasattr(marts, name) else history_jobs, name)(spark, sf_small)
        assert rows_of(build.published(spark, folder, name).select(want.columns).collect()) == rows_of(want.collect())
    before = {(r.lead_id, r.order_id): r for r in early.fct_bookings.collect()}
    after = {(r.lead_id, r.order_id): r for r in build.published(spark, folder, "fct_bookings").collect()}
    assert report["fct_bookings"].rows_before == len(before)
    assert report["fct_bookings"].added == len(after.keys() - before.keys())
    assert report["fct_bookings"].changed == sum(before[k].asDict() != after[k].asDict() for k in before.keys() & after.keys())


def test_publishing_again_and_failing(spark, sf_tiny, tmp_path, monkeypatch):
    folder = str(tmp_path)
    build.publish_models(spark, sf_tiny, folder, "1782000000")
    first = rows_of(build.published(spark, folder, "dim_guests").collect())

    def fail(*_, **__):
        raise OSError("planted for the test")

    with monkeypatch.context() as broken:
        broken.setattr(build, "snapshot_promo_codes", fail)
        with pytest.raises(OSError):
            build.publish_models(spark, sf_tiny, folder)
    assert rows_of(build.published(spark, folder, "dim_guests").collect()) == first
    build.publish_models(spark, sf_tiny, folder)
    again = build.publish_models(spark, sf_tiny, folder).collect()
    assert all(r.added == r.removed == r.changed == 0 and r.rows_before == r.rows_after for r in again)
