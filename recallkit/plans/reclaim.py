"""Reclaim storage from replaced tables and expired findings, and report what remains."""

from pyspark.sql import DataFrame

from recallkit.plans.load import Zones
from recallkit.session import map_concurrently, create_local_dataframe
from recallkit.storage.files import Folder
from recallkit.storage.zone import GRACE_SECONDS, Zone

_RECLAIM_REPORT_SCHEMA = "zone string, table_name string, visible_rows bigint, held_rows bigint, freed_bytes bigint"


def reclaim_storage(zones: Zones, grace_seconds: float = GRACE_SECONDS) -> DataFrame:
    """Run `Zone.reclaim` on both zones and return (zone, table_name, visible_rows, held_rows, freed_bytes).

    `held_rows` counts the rows in all files in the table's folder, committed or not. Any excess over `visible_rows`
    is still in its grace period or was left by earlier runs. Adopted files are stored externally and are not counted.
    """
    spark = zones.raw.spark
    freed_bytes = zones.raw.reclaim(grace_seconds) + zones.analysis.reclaim(
        grace_seconds
    )

    def build_report_row(table_ref: tuple[str, Zone, str]) -> tuple:
        zone_name, zone, table = table_ref
        return (
            zone_name,
            table,
            zone.read(table).count(),
            _count_physical_rows(zone, table),
            freed_bytes[zone.folder_of(table)],
        )

    table_refs = [
        (zone_name, zone, table)
        for zone_name, zone in zones._asdict().items()
        for table in zone.table_names()
    ]
    return create_local_dataframe(
        spark,
        list(map_concurrently(spark, build_report_row, table_refs)),
        _RECLAIM_REPORT_SCHEMA,
    )


def _count_physical_rows(zone: Zone, table: str) -> int:
    folder = Folder(zone.spark, zone.folder_of(table))
    if not folder.names():
        return 0
    return (
        zone.spark.read.schema(zone.read(table).schema)
        .parquet(folder.uri, recursiveFileLookup=True)
        .count()
    )
