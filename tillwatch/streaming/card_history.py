"""Score live payments using card history from the lake and from earlier stream records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.risk import decision
from tillwatch.functions.times import HOUR, micros_between, utc_date
from tillwatch.operators.running import ROWS_PER_TASK
from tillwatch.operators.sieve import prefilter_by_keys
from tillwatch.operators.velocity import with_point_in_time_counts, with_trailing_counts
from tillwatch.policy import VELOCITY_HOURS
from tillwatch.scoring.features import with_lookups
from tillwatch.scoring.models import ModelStore
from tillwatch.sources.files import Folder
from tillwatch.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    schema_of,
)
from tillwatch.sources.scratch import Materializer, working_copies
from tillwatch.sources.table import MicroBatchId, Table
from tillwatch.streaming import dead_letters
from tillwatch.streaming.batches import start_foreach_batch
from tillwatch.streaming.dedup import deduplicate_events
from tillwatch.streaming.records import EVENT_SCHEMA, decode, is_identified
from tillwatch.streaming.scorer import load_pinned_model
from tillwatch.streaming.velocity import read_card_history

CARD_HISTORY_SCHEMA = schema_of(
    transaction_id=STRING,
    card_token=STRING,
    transaction_ts=TIMESTAMP,
    transaction_date=DATE,
)

# ``in_lake`` flags payments already in the lake history, so they are not counted twice.
SCORED_SCHEMA = schema_of(
    CARD_HISTORY_SCHEMA,
    sequence_number=BIGINT,
    in_lake=BOOLEAN,
    **dict.fromkeys(VELOCITY_HOURS, BIGINT),
    fraud_probability=DOUBLE,
    decision=STRING,
)

_SEED_MARKER_FILE = "card-history.json"
_CARD_TIME_COLUMNS = ("card_token", "transaction_ts")


def start_history_scoring(
    records: DataFrame,
    silver: DataFrame,
    profiles: DataFrame,
    card_bins: DataFrame,
    models: ModelStore,
    dead_letter_path: str,
    output_path: str,
    checkpoint: str,
    every: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> StreamingQuery:
    """Append one decision per payment with card velocity counts, and dead-letter invalid records.

    Card history consists of ``silver`` plus any scored payments missing from it. Each count covers
    the payment itself and the card's other payments in the window, and is null if the card or
    timestamp is missing. The checkpoint pins both the model and a snapshot of silver's card
    history, so later model promotions or silver updates do not change scores after a restart.
    """
    spark = records.sparkSession
    checkpoint_dir = Folder(records.sparkSession, checkpoint)
    model = load_pinned_model(models, checkpoint_dir)
    lake_history = _get_pinned_history(silver, checkpoint_dir)
    output = Table(spark, output_path, SCORED_SCHEMA, ["transaction_date"]).create()
    queue_table = dead_letters.get_queue_table(spark, dead_letter_path).create()

    def write_batch(batch: DataFrame, batch_id: MicroBatchId) -> None:
        with working_copies(spark) as materialize:
            # AQE is disabled in a stateful stream's session, so process the batch outside it.
            materialized = materialize(batch)
            rejected = materialized.filter(isnotnull("letter")).select("letter.*")
            if not rejected.isEmpty():
                queue_table.append(rejected.hint("rebalance"), batch_id)
            batch_payments = materialized.filter(isnull("letter")).drop("letter")
            with_counts = _with_velocity_counts(
                batch_payments, lake_history, output, rows_per_task, materialize
            )
            scored = model.predict(with_lookups(with_counts, profiles, card_bins))
            decisions = scored.withColumn(
                "decision", decision(col("fraud_probability"))
            )
            output.append(decisions.select(SCORED_SCHEMA.names), batch_id)

    decoded = decode(records, "country_code")
    valid = decoded.filter(is_identified()).select(
        "sequence_number", "country_code", *EVENT_SCHEMA.names
    )
    payments = deduplicate_events(valid).withColumn(
        "transaction_date", utc_date("transaction_ts")
    )
    invalid = dead_letters.get_rejected_records(decoded).select(
        struct("*").alias("letter")
    )
    combined = payments.unionByName(invalid, allowMissingColumns=True)
    return start_foreach_batch(combined, write_batch, checkpoint, every)


def _get_pinned_history(silver: DataFrame, checkpoint_dir: Folder) -> Table:
    table = Table(
        silver.sparkSession,
        f"{checkpoint_dir.path}/card-history",
        CARD_HISTORY_SCHEMA,
        ["transaction_date"],
    )
    if not checkpoint_dir.has(_SEED_MARKER_FILE):
        checkpoint_dir.create_json(
            _SEED_MARKER_FILE, table.overwrite(silver.select(CARD_HISTORY_SCHEMA.names))
        )
    return table


def _with_velocity_counts(
    payments: DataFrame,
    lake_history: Table,
    output: Table,
    rows_per_task: int,
    materialize: Materializer,
) -> DataFrame:
    """Add ``in_lake`` and velocity counts, summed over the batch and the stored history.

    Stream order only matters within the batch, so the history uses plain trailing windows.
    """
    lake_copies = prefilter_by_keys(
        lake_history.read(), payments.select("transaction_id")
    ).select("transaction_id", struct(*_CARD_TIME_COLUMNS).alias("lake_copy"))
    joined = payments.join(lake_copies, "transaction_id", "left")
    joined = materialize(joined.withColumn("in_lake", isnotnull("lake_copy")))
    is_countable = isnotnull("card_token") & isnotnull("transaction_ts")
    countable = joined.filter(is_countable)
    is_new = ~col("in_lake")

    batch_counts = with_point_in_time_counts(
        countable,
        *_CARD_TIME_COLUMNS,
        "sequence_number",
        VELOCITY_HOURS,
        rows_per_task,
        is_new,
    )
    batch_rows = batch_counts.withColumn("in_batch", struct(*VELOCITY_HOURS)).drop(
        *VELOCITY_HOURS
    )
    history = read_card_history(lake_history, countable).select(*_CARD_TIME_COLUMNS)
    if output.is_written():
        stream_history = read_card_history(output, countable).filter(is_new)
        history = history.union(stream_history.select(*_CARD_TIME_COLUMNS))
    combined = materialize(batch_rows.unionByName(history, True))
    is_history = isnull("in_batch")
    history_counts = with_trailing_counts(
        combined, *_CARD_TIME_COLUMNS, VELOCITY_HOURS, rows_per_task, is_history
    )

    # Batch counts exclude payments already in the lake, so add 1 unless the lake copy was counted.
    copy_age = micros_between("lake_copy.transaction_ts", "transaction_ts")
    same_card = col("lake_copy.card_token") == col("card_token")
    total_counts = {
        name: col(name)
        + col("in_batch")[name]
        + when(is_new | (same_card & copy_age.between(0, hours * HOUR)), 0).otherwise(1)
        for name, hours in VELOCITY_HOURS.items()
    }
    with_counts = history_counts.filter(~is_history).withColumns(total_counts)
    return with_counts.unionByName(
        joined.filter(~is_countable), allowMissingColumns=True
    )
