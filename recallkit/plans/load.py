"""Load job: populate the raw zone, copy it to the analysis zone, rebuild the analysis and write the examples."""

import logging
from collections.abc import Callable, Iterable
from enum import StrEnum, auto
from typing import NamedTuple

from recallkit.functions.times import Clock, system_clock
from recallkit.operators.notices import RecallTables
from recallkit.plans.analysis import analysis_rows
from recallkit.plans.audit import audited
from recallkit.plans.dataset import append_examples, distinct_cases, replace_examples
from recallkit.plans.merges import merge_examples
from recallkit.schemas import ANALYSIS, LOAD_PROCESS, RAW_SCHEMAS
from recallkit.storage.zone import Change, Zone

log = logging.getLogger(__name__)


class Zones(NamedTuple):
    """The raw zone holds the tables as delivered. The analysis zone holds their copies and all derived tables."""

    raw: Zone
    analysis: Zone


class DatasetMode(StrEnum):
    """Dataset write mode: keep all existing examples, overwrite them, or keep only those that still apply."""

    APPEND = auto()
    REPLACE = auto()
    MERGE = auto()


def read_recall_tables(zone: Zone | Change) -> RecallTables:
    """Read the three recall tables from a zone."""
    return RecallTables(**{name: zone.read(name) for name in RAW_SCHEMAS})


def clone_schemas(
    source: Zone, change: Change, table_names: Iterable[str] = tuple(RAW_SCHEMAS)
) -> None:
    """Replace tables in the target zone with empty tables that have the same schemas as in `source`."""
    for name in table_names:
        change.create(name, source.read(name).schema)


def copy_tables(
    source: Zone, change: Change, table_names: Iterable[str] = tuple(RAW_SCHEMAS)
) -> None:
    """Replace tables in the target zone with deep copies (schema and data) that share no files with `source`."""
    change.replace_all({name: source.read(name) for name in table_names})


def run_load(
    zones: Zones,
    populate_raw_zone: Callable[[Zone], None],
    clock: Clock = system_clock,
    ticket: str | None = None,
    dataset: DatasetMode = DatasetMode.APPEND,
) -> int:
    """Run one audited load and return the number of examples added.

    Every step but the last overwrites tables, and the examples are committed together with the success audit row.
    A load that fails at any step is therefore safe to retry.
    """
    write_examples = {
        DatasetMode.APPEND: append_examples,
        DatasetMode.REPLACE: replace_examples,
        DatasetMode.MERGE: merge_examples,
    }[dataset]
    with audited(zones.analysis, LOAD_PROCESS, clock, ticket) as run:
        populate_raw_zone(zones.raw)
        raw_tables = read_recall_tables(zones.raw)
        with zones.analysis.change() as change:
            change.replace_all(
                {ANALYSIS: analysis_rows(raw_tables), **raw_tables.by_name()}
            )
        added_count = write_examples(
            run.change, distinct_cases(change.read(ANALYSIS)), clock()
        )
    log.info("the load added %d examples", added_count)
    return added_count
