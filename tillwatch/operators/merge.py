"""Atomic inserts and upserts by key on stored tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillwatch.operators.dedup import resolve_duplicates
from tillwatch.operators.joins import lookup
from tillwatch.operators.sieve import prefilter_by_keys
from tillwatch.sources.scratch import working_copies
from tillwatch.sources.table import Table


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing_df``."""
    return lookup(incoming_df, existing_df.select(*key_cols), key_cols, "left_anti")


def upsert(
    table: Table,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame] | None = None,
    few_repeats: bool = False,
) -> int:
    """Upsert rows into a table, rewriting only the partitions that contain an incoming key.

    ``resolve`` reduces the union of existing and incoming rows to one row per key. Without it,
    incoming rows replace existing rows with the same key. A row may move to another partition,
    and the operation is idempotent. Returns the number of rows written.

    Matching keys are identified first, without shuffling the other existing keys. As long as
    there are few matches, the rest of each affected partition is copied without sorting by key.

    Set ``few_repeats`` for large batches of mostly new keys when ``resolve`` only selects among
    rows. Rows with a unique key then bypass both ``resolve`` and the shuffle by key.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return resolve_duplicates(df, df.select(*key_cols), resolve, table.partition_by)

    if not table.is_written():
        if few_repeats:
            return table.append(deduplicate(incoming_df), distribute=table.gather)
        return table.append(resolve(incoming_df) if resolve else incoming_df)

    with working_copies(table.spark) as materialize_temp:
        incoming_df = materialize_temp(incoming_df)
        matched_keys_df = materialize_temp(
            _find_existing_keys(table, incoming_df, key_cols)
        )

        def merge_incoming(existing_df: DataFrame) -> DataFrame:
            if few_repeats:
                return deduplicate(existing_df.unionByName(incoming_df))
            matched_df = lookup(
                existing_df, matched_keys_df.select(*key_cols), key_cols, "left_semi"
            )
            resolved_df = (
                resolve(matched_df.unionByName(incoming_df)) if resolve else incoming_df
            )
            return filter_new_rows(existing_df, matched_keys_df, key_cols).unionByName(
                resolved_df
            )

        return table.rewrite(table.partitions_of(matched_keys_df), merge_incoming)


def _find_existing_keys(
    table: Table, incoming_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the key and partition columns of each existing row that matches an incoming key."""
    non_key_partition_cols = [
        name for name in table.partition_by if name not in key_cols
    ]
    if non_key_partition_cols:
        existing_df = prefilter_by_keys(table.read(), incoming_df.select(*key_cols))
    else:
        existing_df = table.read(table.partitions_of(incoming_df))
    incoming_keys_df = incoming_df.select(*key_cols).distinct()
    return lookup(
        existing_df.select(*key_cols, *non_key_partition_cols),
        incoming_keys_df,
        key_cols,
        "left_semi",
    )
