"""Tests that superseded tables and expired findings are deleted after the grace period, preserving visible rows."""

from recallkit.plans.load import Zones
from recallkit.plans.queries import report_retention, storage_reclaim
from recallkit.plans.reclaim import reclaim_storage
from recallkit.sources.tables import read_table
from recallkit.storage.zone import Zone


def test_replaced_table_is_reclaimed_once_and_only_after_grace_period(spark, tmp_path):
    now_seconds = 0
    zones = Zones(
        *(
            Zone(spark, str(tmp_path / role), timer=lambda: now_seconds)
            for role in Zones._fields
        )
    )
    zones.raw.replace("numbers", spark.range(5))
    now_seconds = 100
    zones.raw.replace("numbers", spark.range(3))

    results = []
    for now_seconds in (159, 160, 161):
        stats = reclaim_storage(zones, grace_seconds=60).first()
        results.append((stats.visible_rows, stats.held_rows, stats.freed_bytes > 0))
    assert results == [(3, 8, False), (3, 3, True), (3, 3, False)]
