"""Command-line interface to refresh, query or export the raw and analysis zones, or run a job on a data directory."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from recallkit.jobs import jobs, get_job_description
from recallkit.plans.analysis import export_analysis
from recallkit.plans.databases import Databases, refresh_databases
from recallkit.plans.load import DatasetMode, Zones
from recallkit.plans.mirror import import_table, mirror_table, mirror_zones
from recallkit.plans.refresh import refresh
from recallkit.plans.validation import run_validation
from recallkit.schemas import ANALYSIS, MANIFEST_SCHEMA
from recallkit.session import build_session, create_local_dataframe
from recallkit.sources.jdbc import get_configured_database
from recallkit.storage.views import register_views
from recallkit.storage.zone import Zone
from recallkit.streaming.deliveries import (
    REFRESH_INTERVAL,
    ingest_on_arrival,
    refresh_on_arrival,
)
from recallkit.streaming.inputs import read_parquet_stream, read_workbook_stream
from recallkit.streaming.runs import DASHBOARD_INTERVAL, maintain_zone_dashboard

_LOCATIONS = {
    "inbox": "folder that receives one Parquet manifest per snapshot",
    "workbooks": "folder that receives xlsx files",
    "raw": "folder of the raw zone",
    "analysis": "folder of the analysis zone",
    "zone": "folder of a zone",
    "data": "folder of input tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("recallkit").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _refresh(options: argparse.Namespace) -> None:
    """Load the given workbooks or a manifest's latest snapshot, validate them, and prune old findings."""
    spark = build_session()
    _show_findings_summary(
        refresh(
            _build_manifest(spark, options),
            _get_zones(spark, options),
            dataset=options.dataset,
        )
    )


def _refresh_databases(options: argparse.Namespace) -> None:
    """Load and validate the workbooks directly in the configured raw and analysis databases, bypassing zones."""
    spark = build_session()
    refresh_databases(_build_manifest(spark, options), _get_databases(spark))


def _validate(options: argparse.Namespace) -> None:
    """Validate the stored tables and save the findings."""
    _show_findings_summary(run_validation(_get_zones(build_session(), options)))


def _watch(options: argparse.Namespace) -> None:
    """Watch a directory and run a refresh for each new manifest file."""
    spark = build_session()
    manifest_stream = read_parquet_stream(spark, options.inbox, MANIFEST_SCHEMA)
    zones = _get_zones(spark, options)
    refresh_on_arrival(
        manifest_stream, zones, every=options.every, dataset=options.dataset
    ).awaitTermination()


def _ingest(options: argparse.Namespace) -> None:
    """Ingest the cells of each new workbook in a directory, and quarantine unreadable workbooks."""
    spark = build_session()
    workbook_stream = read_workbook_stream(spark, options.workbooks)
    ingest_on_arrival(
        workbook_stream, Zone(spark, options.zone), options.every
    ).awaitTermination()


def _dashboard(options: argparse.Namespace) -> None:
    """Update the dashboard panels as runs are recorded."""
    spark = build_session()
    panels_zone = Zone(spark, options.panels) if options.panels else None
    maintain_zone_dashboard(
        Zone(spark, options.analysis), options.every, panels_zone
    ).awaitTermination()


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL query over a zone's tables, using their names or Korean aliases."""
    spark = build_session()
    register_views(Zone(spark, options.zone))
    _write_or_show(spark.sql(options.query), options)


def _export(options: argparse.Namespace) -> None:
    """Export the analysis table as JSON Lines and print the output directory."""
    zone = Zone(build_session(), options.analysis)
    print(export_analysis(zone, zone.read(ANALYSIS), options.compression))


def _mirror(options: argparse.Namespace) -> None:
    """Sync the given zone tables to the configured database."""
    spark = build_session()
    zone = Zone(spark, options.zone)
    database = get_configured_database(spark)
    for table in options.tables:
        mirror_table(zone, database, table, options.korean)


def _publish(options: argparse.Namespace) -> None:
    """Mirror both zones to the configured raw and analysis databases, and record the run in the history."""
    spark = build_session()
    mirror_zones(_get_zones(spark, options), *_get_databases(spark), options.korean)


def _import(options: argparse.Namespace) -> None:
    """Atomically overwrite the given zone tables with those from the configured database."""
    spark = build_session()
    database = get_configured_database(spark)
    with Zone(spark, options.zone).change() as transaction:
        for table in options.tables:
            import_table(database, transaction, table, options.korean)


def _unused(options: argparse.Namespace) -> None:
    """List the directories in a zone that its current tables no longer reference."""
    for directory in Zone(build_session(), options.zone).unused_folders():
        print(directory)


def _compact(options: argparse.Namespace) -> None:
    """Compact zone tables that small appends have fragmented across many directories."""
    with Zone(build_session(), options.zone).change() as transaction:
        for table in options.tables:
            transaction.compact(table)


def _run(options: argparse.Namespace) -> None:
    """Run a job on a data directory."""
    _write_or_show(jobs()[options.job](build_session(), options.data), options)


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in jobs().items():
        print(f"{name:27}{get_job_description(job)}")


def _build_manifest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.manifest:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(options.manifest)
    return create_local_dataframe(
        spark, [(uri, 1, table) for table, uri in options.workbook], MANIFEST_SCHEMA
    )


def _get_databases(spark: SparkSession) -> Databases:
    return Databases(
        *(get_configured_database(spark, role) for role in Databases._fields)
    )


def _get_zones(spark: SparkSession, options: argparse.Namespace) -> Zones:
    return Zones(Zone(spark, options.raw), Zone(spark, options.analysis))


def _show_findings_summary(findings_df: DataFrame) -> None:
    findings_df.groupBy("check_name", "severity").count().orderBy("check_name").show(
        truncate=False
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="recallkit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATIONS[location]
            )
        return subparser

    refresh_parser = add_command("refresh", _refresh, "raw", "analysis")
    watch_parser = add_command("watch", _watch, "inbox", "raw", "analysis")
    _add_input_args(refresh_parser)
    _add_trigger_args(watch_parser, REFRESH_INTERVAL)
    for command_parser in (refresh_parser, watch_parser):
        _add_dataset_mode_arg(command_parser)
    _add_input_args(add_command("refresh-databases", _refresh_databases))
    add_command("validate", _validate, "raw", "analysis")
    _add_trigger_args(
        add_command("ingest", _ingest, "workbooks", "zone"), REFRESH_INTERVAL
    )
    dashboard_parser = add_command("dashboard", _dashboard, "analysis")
    dashboard_parser.add_argument(
        "--panels", help="folder of a separate zone for the panels"
    )
    _add_trigger_args(dashboard_parser, DASHBOARD_INTERVAL)
    add_command("export", _export, "analysis").add_argument(
        "--compression", default="none", help="a codec such as gzip"
    )
    _add_table_args(add_command("mirror", _mirror, "zone"))
    _add_korean_arg(add_command("publish", _publish, "raw", "analysis"))
    _add_table_args(add_command("import", _import, "zone"))
    add_command("compact", _compact, "zone").add_argument(
        "tables", nargs="+", help="the tables to rewrite"
    )
    add_command("unused", _unused, "zone")
    add_command("jobs", _jobs)
    sql_parser = add_command("sql", _sql, "zone")
    run_parser = add_command("run", _run, "data")
    sql_parser.add_argument("query", help="the query, with Korean names in backticks")
    run_parser.add_argument(
        "job", choices=jobs(), metavar="job", help="a name that the jobs command lists"
    )
    for command_parser in (sql_parser, run_parser):
        command_parser.add_argument(
            "--output",
            help="new folder for the whole result as Parquet (default: show its start)",
        )
    return parser


def _add_input_args(parser: argparse.ArgumentParser) -> None:
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--manifest", help="Parquet manifest with uri, snapshot_id and table_name"
    )
    input_group.add_argument(
        "--workbook",
        nargs=2,
        action="append",
        metavar=("TABLE", "URI"),
        help="may be repeated",
    )


def _add_dataset_mode_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--dataset",
        type=DatasetMode,
        choices=list(DatasetMode),
        default=DatasetMode.APPEND,
        help="how each load's examples join the stored ones (default: %(default)s)",
    )


def _add_trigger_args(parser: argparse.ArgumentParser, interval: str) -> None:
    parser.add_argument(
        "--every", default=interval, help="trigger interval (default: %(default)s)"
    )
    parser.add_argument(
        "--once",
        dest="every",
        action="store_const",
        help="stop when the backlog is done",
    )


def _add_table_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "tables", nargs="+", help="the tables, by their names in the zone"
    )
    _add_korean_arg(parser)


def _add_korean_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--korean",
        action="store_true",
        help="the database uses the Korean table and column names",
    )
