"""Incrementally update the analysis table and the training dataset from streams of recall rows."""

from collections.abc import Collection, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from recallkit.functions.encoding import fingerprint
from recallkit.functions.times import Clock, system_clock
from recallkit.operators.buckets import assign_bucket, find_skewed_buckets
from recallkit.operators.notices import (
    NOTICE_KEY,
    RAW_NOTICE_KEY,
    RecallTables,
    filter_by_notices,
    filter_valid_notice_keys,
    with_document_key,
)
from recallkit.operators.rows import (
    all_not_null,
    first_per_key,
    union_by_name,
    union_with_source,
)
from recallkit.operators.sieves import build_notice_bitmap, filter_by_bitmap
from recallkit.plans.analysis import analysis_rows
from recallkit.plans.dataset import (
    CASE_COLUMNS,
    append_numbered_examples,
    build_exact_cases,
)
from recallkit.schemas import (
    ANALYSIS,
    ANALYSIS_COLUMNS,
    ANALYSIS_NAMES,
    COMPANY,
    DATASET,
    INSPECTION,
    PRODUCT,
    RAW_SCHEMAS,
)
from recallkit.session import shuffle_partitions
from recallkit.storage.files import FAST_PARQUET_OPTIONS
from recallkit.storage.identity import with_new_ids
from recallkit.storage.layout import document_part, hash_part, touched_parts
from recallkit.storage.scratch import new_scratch_location, staged
from recallkit.storage.zone import Change, Zone
from recallkit.streaming.runner import start_exactly_once_stream

SEEN_CASES = "seen_cases"

# Name suffixes of the partitions that hold unmatched rows.
_UNMATCHED_SUFFIXES = (
    f"-no-{INSPECTION}",
    f"-no-{COMPANY}",
    f"-no-{INSPECTION}-no-{COMPANY}",
)
# Partition for fully matched rows, and staging prefix for unmatched rows not yet partitioned by document.
_MATCHED, _UNPLACED = "matched", "unplaced"


def maintain_analysis(
    streams: RecallTables, zone: Zone, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain the analysis table over all rows received from the three input streams.

    A stream-stream outer join would need a watermark, drop late rows, and be unable to retract an unmatched row.
    Instead, incoming rows are stored in the zone's recall tables, partitioned by document so that a batch reads only
    affected partitions. Analysis rows missing an inspection or company are partitioned the same way, since they may be
    superseded. Fully matched rows are never reread by a batch, so they are written from the join without a shuffle.
    """
    if zone.has(ANALYSIS) and None in zone.table(ANALYSIS).parts():
        raise ValueError(
            "the zone's analysis table was not written by this stream; start it in a zone of its own"
        )
    return start_exactly_once_stream(
        union_with_source(streams.by_name(), "table_name"),
        zone,
        ANALYSIS,
        _merge_batch,
        every,
    )


def _merge_batch(change: Change, batch: DataFrame) -> None:
    change.write_options = FAST_PARQUET_OPTIONS
    partition_expr = document_part(change)
    previous_state = Change(change.zone)
    for name, schema in RAW_SCHEMAS.items():
        change.ensure(name, schema)
        previous_state.ensure(name, schema)
    tables = {
        name: batch.filter(col("table_name") == name).select(*RAW_SCHEMAS[name].names)
        for name in RAW_SCHEMAS
    }
    incoming = RecallTables(**change.append_all(tables, partition_expr))
    partitions = set().union(*map(change.written_parts, RAW_SCHEMAS))
    existing = RecallTables(
        **{name: previous_state.read(name, partitions) for name in RAW_SCHEMAS}
    )
    with staged(
        build_notice_bitmap(
            union_by_name(df.select(*RAW_NOTICE_KEY) for df in incoming)
        )
    ) as bitmap_df:
        recomputed_df = _recompute_affected_rows(
            RecallTables(*(filter_by_bitmap(df, bitmap_df) for df in existing)),
            incoming,
        )
        change.ensure(ANALYSIS, recomputed_df.drop("lacks").schema)
        initial_partition_expr = when(col("lacks") == "", _MATCHED).otherwise(
            concat(lit(_UNPLACED), "lacks")
        )
        change.replace_parts(
            ANALYSIS, [], recomputed_df, initial_partition_expr, rebalance=False
        )
        # The same bitmap selects which unmatched rows to recompute and to drop, so none are lost or duplicated.
        unaffected_df = filter_by_bitmap(
            _read_unmatched_rows(change, partitions), bitmap_df, "left_anti"
        )
        unmatched_df = union_by_name(
            [unaffected_df, _read_unmatched_rows(change, [_UNPLACED])]
        )
        replaced_partitions = [
            name + suffix
            for name in (*partitions, _UNPLACED)
            for suffix in _UNMATCHED_SUFFIXES
        ]
        change.replace_parts(
            ANALYSIS, replaced_partitions, unmatched_df, concat(partition_expr, "lacks")
        )


def _read_unmatched_rows(change: Change, partitions: Collection[str]) -> DataFrame:
    """Read the unmatched analysis rows of the given partitions, with the missing matches listed in `lacks`."""
    return union_with_source(
        {
            suffix: change.read(ANALYSIS, [name + suffix for name in partitions])
            for suffix in _UNMATCHED_SUFFIXES
        },
        "lacks",
    )


def _recompute_affected_rows(
    existing: RecallTables, incoming: RecallTables
) -> DataFrame:
    """Return the analysis rows that involve an incoming row or are unmatched, with missing matches listed in `lacks`.

    Together, the inputs must contain all rows of each notice they cover.
    """
    flags = {name: f"{name}_arrived" for name in RAW_SCHEMAS}
    tables = (
        union_by_name(
            [
                existing_df.withColumn(flag, lit(False)),
                incoming_df.withColumn(flag, lit(True)),
            ]
        )
        for existing_df, incoming_df, flag in zip(existing, incoming, flags.values())
    )
    joined_df = analysis_rows(
        RecallTables(*tables), [*ANALYSIS_COLUMNS, *flags.values()], packed=False
    )
    missing = {name: isnull(flags[name]) for name in (INSPECTION, COMPANY)}
    unmatched_suffix = concat_ws(
        "", *(when(is_missing, f"-no-{name}") for name, is_missing in missing.items())
    )
    affected_df = joined_df.filter(
        reduce(or_, missing.values(), _any_true(flags.values()))
    )
    return affected_df.select(*ANALYSIS_COLUMNS, unmatched_suffix.alias("lacks"))


def _any_true(flags: Iterable[str]) -> Column:
    return reduce(or_, map(col, flags))


def maintain_dataset(
    tables: RecallTables,
    zone: Zone,
    clock: Clock = system_clock,
    every: str | None = None,
) -> StreamingQuery:
    """Append a training example for each new case in the `tables.inspection` stream. The other tables are static.

    Cases are compared exactly, so a stored example is never updated. Their fingerprints are tracked in a table
    to avoid unbounded streaming state. The static tables are partitioned by document when the stream starts,
    and the fingerprints by product, so each batch reads only the partitions it needs.
    """
    with Zone(zone.spark, new_scratch_location(zone.spark)).change() as static_change:
        partition_expr = document_part(static_change)
        static_change.replace_all(
            {
                name: _select_case_inputs(name, tables.by_name()[name])
                for name in (PRODUCT, COMPANY)
            },
            partition_expr,
        )

    def process_batch(change: Change, inspection_df: DataFrame) -> None:
        with staged(
            filter_valid_notice_keys(inspection_df)
            .select(*NOTICE_KEY, partition_expr.alias("part"))
            .distinct()
        ) as notices_df:
            partitions = touched_parts(notices_df, col("part"))
            product_df, company_df = (
                filter_by_notices(static_change.read(name, partitions), notices_df)
                for name in (PRODUCT, COMPANY)
            )
            _append_new_cases(
                change,
                build_exact_cases(
                    RecallTables(product_df, inspection_df, company_df), distinct=False
                ),
                clock,
            )

    return start_exactly_once_stream(
        tables.inspection, zone, DATASET, process_batch, every
    )


def _select_case_inputs(table: str, df: DataFrame) -> DataFrame:
    """Select the columns needed to build cases: the notice key, the recall code (for the grade) and the case fields."""
    input_columns = [
        raw
        for raw, name in ANALYSIS_NAMES[table].items()
        if name in ("recall_code", *CASE_COLUMNS)
    ]
    return df.select(*RAW_NOTICE_KEY, *input_columns)


def _append_new_cases(change: Change, cases_df: DataFrame, clock: Clock) -> None:
    dedup_columns = {
        "case": fingerprint(CASE_COLUMNS),
        "part": hash_part(change, "product_name"),
    }
    with staged(cases_df.withColumn("part", dedup_columns["part"])) as incoming_df:
        change.ensure(
            SEEN_CASES,
            incoming_df.withColumns(dedup_columns).select(*dedup_columns).schema,
        )
        seen_df = change.read(SEEN_CASES, touched_parts(incoming_df, col("part")))
        with with_new_ids(
            change, DATASET, _deduplicate_new_cases(incoming_df, seen_df)
        ) as new_cases:
            append_numbered_examples(change, new_cases, clock())
            change.append(
                SEEN_CASES,
                new_cases.rows.withColumns(dedup_columns).select(*dedup_columns),
                part=col("part"),
            )


def _deduplicate_new_cases(incoming_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Deduplicate the incoming cases and drop those whose fingerprint is already in `seen_df`.

    Both inputs share one shuffle on `part`, which co-locates a product's cases; only skewed partitions are split.
    Fingerprints do not compress, so those of the incoming cases are computed after the shuffle.
    """
    combined_df = union_by_name([incoming_df, seen_df])
    case_fingerprint = coalesce("case", fingerprint(CASE_COLUMNS))
    is_skewed = col("part").isin(find_skewed_buckets(combined_df, col("part")))
    bucketed_df = combined_df.withColumn(
        "place",
        when(
            is_skewed, -assign_bucket(combined_df.sparkSession, case_fingerprint)
        ).otherwise(col("part")),
    )
    shuffled_df = bucketed_df.repartitionByRange(
        shuffle_partitions(combined_df.sparkSession), "place"
    )
    fingerprinted_df = shuffled_df.withColumns(
        {"is_new": isnull("case"), "case": case_fingerprint}
    )
    deduplicated_df = first_per_key(
        fingerprinted_df, ["case", "place"], [col("is_new")]
    )
    return (
        deduplicated_df.filter("is_new")
        .sortWithinPartitions("part", *CASE_COLUMNS)
        .select(*CASE_COLUMNS)
    )
