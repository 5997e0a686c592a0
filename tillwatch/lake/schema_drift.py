"""Detect schema drift in producer payloads and keep the stored bronze schema up to date."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from tillwatch.functions import payloads
from tillwatch.functions.times import utc_date
from tillwatch.lake.bronze import report_fields
from tillwatch.operators.dedup import first_per_key
from tillwatch.operators.merge import filter_new_rows
from tillwatch.operators.projection import with_columns_no_pushdown
from tillwatch.sources import schemas
from tillwatch.sources.readers import create_literal_df
from tillwatch.sources.scratch import materialize
from tillwatch.sources.table import Table
from tillwatch.streaming.records import with_payload

log = logging.getLogger(__name__)

FIELD_SCHEMA = schemas.schema_of(field_name=schemas.STRING, json_type=schemas.STRING)

_JSON_TYPES = {
    schemas.STRING: "string",
    schemas.DOUBLE: "number",
    schemas.INT: "number",
    schemas.BOOLEAN: "boolean",
}
REGISTERED_TYPES = {
    field.name: _JSON_TYPES[field.dataType] for field in schemas.PAYMENT
}


def profile_fields(records: DataFrame) -> DataFrame:
    """Return the record count and first and last seen dates per top-level key and JSON type.

    Empty objects are reported with a null ``field_name``.
    """
    parsed = with_columns_no_pushdown(
        with_payload(records), sent=payloads.json_to_map()
    )
    return (
        parsed.filter(isnotnull("sent"))
        .withColumn("day", utc_date("arrival_ts"))
        .select("day", explode_outer("sent").alias("field_name", "value"))
        .groupBy("field_name", payloads.json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("records"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )


def build_drift_report(observed: DataFrame) -> DataFrame:
    """Classify each observed field and type as added, retyped, removed or unchanged.

    A registered field counts as removed if no payload from the latest day contains it.
    """
    latest_day = observed.agg(F.max("last_seen")).scalar()
    registered = create_literal_df(
        observed.sparkSession, REGISTERED_TYPES.items(), FIELD_SCHEMA
    )
    fields = observed.filter(col("field_name").isNotNull()).join(
        registered.withColumnRenamed("json_type", "registered_type"),
        "field_name",
        "full",
    )
    drift = (
        when(col("registered_type").isNull(), "added")
        .when(~col("json_type").isin(lit("null"), col("registered_type")), "retyped")
        .when(col("last_sent") == latest_day, "unchanged")
        .otherwise("removed")
    )
    last_sent = F.max("last_seen").over(Window.partitionBy("field_name"))
    return fields.withColumn("last_sent", last_sent).select(
        "field_name",
        coalesce("json_type", lit("absent")).alias("json_type"),
        zeroifnull("records").alias("records"),
        "first_seen",
        "last_seen",
        drift.alias("drift"),
    )


def discover_schema(records: DataFrame, schema_path: str) -> DataFrame:
    """Report drift and add new fields, with their most frequent type, to the stored schema.

    Fields that are no longer sent are retained because older files still contain them. They are
    logged and written to a table at the schema path suffixed with ``_removed_fields``.
    """
    spark = records.sparkSession
    report = build_drift_report(materialize(profile_fields(records)))

    type_order = [col("json_type") == "null", desc("records"), "json_type"]
    added_fields = first_per_key(
        report.filter(col("drift") == "added"), ["field_name"], type_order
    )
    known_fields = create_literal_df(
        spark, REGISTERED_TYPES.items(), FIELD_SCHEMA
    ).union(added_fields.select(FIELD_SCHEMA.names))
    schema_table = Table(spark, schema_path, FIELD_SCHEMA)
    new_count = schema_table.append(
        filter_new_rows(known_fields, schema_table.read(), ["field_name"])
    )
    log.info("Added %d fields to the stored bronze schema", new_count)

    active_fields = report.filter(
        col("last_seen") == report.agg(F.max("last_seen")).scalar()
    )
    removed_fields = filter_new_rows(schema_table.read(), active_fields, ["field_name"])
    report_fields(
        removed_fields, f"{schema_table.path}_removed_fields", "no longer sent"
    )
    return report
