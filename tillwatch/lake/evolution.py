"""Version the payment schema and backfill newly added fields into stored payments.

Conforming drops unregistered fields, but bronze retains every raw payload. A field can therefore
be added at any time and backfilled for the payments that originally included it.
"""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, lit, struct, when
from pyspark.sql.types import DataType, StructType, VariantType

from tillwatch.functions import payloads
from tillwatch.functions.times import utc_date
from tillwatch.lake.bronze import JSON_READERS
from tillwatch.operators.joins import lookup
from tillwatch.operators.merge import filter_new_rows
from tillwatch.operators.projection import with_columns_no_pushdown
from tillwatch.sources.files import Journal
from tillwatch.sources.schemas import BIGINT, DATE, PAYMENT, schema_of
from tillwatch.sources.scratch import working_copies
from tillwatch.sources.table import Table

log = logging.getLogger(__name__)

_RECORD_SCHEMA = schema_of(sequence_number=BIGINT, arrival_date=DATE)


class IncompatibleSchemaError(ValueError):
    """Raised when a proposed schema cannot be used to read the stored payments."""


class SchemaRegistry:
    """Stores every numbered version of the payment schema, starting with ``PAYMENT``."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path)
        if not self._journal.last_number():
            self._journal.write(1, PAYMENT.jsonValue())

    def schema(self, version: int | None = None) -> StructType:
        """Return the schema for ``version``, defaulting to the latest."""
        return StructType.fromJson(
            self._journal.read(version or self._journal.last_number())
        )

    def admitted(self) -> StructType:
        """Return the fields added since the first version."""
        return StructType(
            [field for field in self.schema() if field.name not in PAYMENT.names]
        )

    def register(self, schema: StructType) -> int:
        """Register a schema, unless it matches the latest version, and return its version number.

        A new version may only add nullable fields, at any nesting level.
        """
        version = self._journal.last_number()
        if schema == self.schema(version):
            return version
        _validate_backward_compatible(
            self.schema(version), schema, taken=_RECORD_SCHEMA.names
        )
        self._journal.write(version + 1, schema.jsonValue())
        return version + 1


class VersionedPayments:
    """Typed payments in the latest schema, one per landed JSON object, partitioned by ``arrival_date``.

    ``landed`` arguments are rows from ``streaming.landing.read_landed_records``, for any date range.
    """

    def __init__(self, spark: SparkSession, path: str, registry: SchemaRegistry):
        self.versions = registry
        self.table = Table(spark, path, self._stored_schema(), ["arrival_date"])

    def read(self) -> DataFrame:
        """Read all payments. A field is null in partitions written before it was added."""
        return self.table.read().to(self._stored_schema())

    def add(self, landed: DataFrame) -> int:
        """Conform and append records that are not yet stored, and return the number appended."""
        records = _select_transaction_payloads(landed)
        if self.table.is_written():
            stored = self.table.read(self.table.partitions_of(records))
            records = filter_new_rows(records, stored, ["sequence_number"])
        return self.table.append(_conform(records, self.versions.schema()))

    def backfill(self, landed: DataFrame) -> set[str]:
        """Atomically backfill the added fields and return the names of the rewritten partitions.

        Only partitions with new values are rewritten, so a rerun writes nothing. Payments whose
        payloads are no longer in bronze are left unchanged.
        """
        self.table.finish_pending()
        added_fields = self.versions.admitted()
        schema = self._stored_schema()
        if not added_fields.names:
            return set()
        values = struct(*added_fields.names)

        with working_copies(self.table.spark) as materialize:
            updates = _conform(
                _select_transaction_payloads(landed), added_fields
            ).filter(_any_not_null(added_fields.names))
            updates = materialize(
                updates.select(*_RECORD_SCHEMA.names, values.alias("_sent"))
            )

            def apply_updates(stored: DataFrame) -> DataFrame:
                updated_columns = {
                    name: coalesce("_sent", values)[name] for name in added_fields.names
                }
                joined = stored.to(schema).join(updates, _RECORD_SCHEMA.names, "left")
                return joined.withColumns(updated_columns).to(schema)

            candidates = self.table.read(self.table.partitions_of(updates)).to(schema)
            changed = candidates.join(updates, _RECORD_SCHEMA.names).filter(
                values != col("_sent")
            )
            if partitions := self.table.partitions_of(changed):
                self.table.rewrite(partitions, apply_updates)
        log.info(
            "Backfilled %s on %d dates", ", ".join(added_fields.names), len(partitions)
        )
        return partitions

    def with_backfilled(self) -> DataFrame:
        """Return all payments, flagged ``backfilled`` if their partition has any non-null added field."""
        payments = self.read()
        has_value = _any_not_null(self.versions.admitted().names)
        partition_flags = payments.groupBy("arrival_date").agg(
            bool_or(has_value).alias("backfilled")
        )
        return lookup(payments, partition_flags, ["arrival_date"])

    def _stored_schema(self) -> StructType:
        return schema_of(_RECORD_SCHEMA, self.versions.schema())


def _validate_backward_compatible(
    old: StructType, new: StructType, taken: list[str]
) -> None:
    # Spark's readers treat column names as case-insensitive.
    lowercase_names = [name.lower() for name in [*taken, *new.names]]
    if not new.names or len(set(lowercase_names)) < len(lowercase_names):
        raise IncompatibleSchemaError(
            f"names must be given, distinct and free: {new.names}"
        )
    if missing := sorted(set(old.names) - set(new.names)):
        raise IncompatibleSchemaError(
            f"stored fields are missing: {', '.join(missing)}"
        )
    old_types = {field.name: field.dataType for field in old}
    for field in new:
        if not (field.nullable and field.name.isidentifier()):
            raise IncompatibleSchemaError(
                f"{field.name} must be optional and plainly named"
            )
        new_type = field.dataType
        old_type = old_types.get(field.name, field.dataType)
        if isinstance(new_type, StructType) and isinstance(old_type, StructType):
            _validate_backward_compatible(old_type, new_type, taken=[])
        elif new_type != old_type or new_type not in JSON_READERS:
            raise IncompatibleSchemaError(
                f"{field.name} cannot be read as {new_type.simpleString()}"
            )


def _select_transaction_payloads(landed: DataFrame) -> DataFrame:
    arrival_date = utc_date("arrival_ts").alias("arrival_date")
    return landed.filter(col("lane") == "transactions").select(
        "sequence_number", arrival_date, "payload"
    )


def _conform(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse record payloads into ``schema``. Missing fields and type mismatches become null."""
    parsed = payloads.with_parsed_json(records, "payload")
    parsed = with_columns_no_pushdown(
        parsed, _sent=payloads.extract_json_fields(schema.names)
    )
    values = {
        f.name: _cast_json_value(col("_sent")[f.name], f.dataType) for f in schema
    }
    typed = with_columns_no_pushdown(
        parsed.select(*_RECORD_SCHEMA.names, "_sent"), **values
    )
    return typed.select(*_RECORD_SCHEMA.names, *schema.names)


def _cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to ``data_type``. A struct whose fields are all null becomes null."""
    if not isinstance(data_type, StructType):
        return JSON_READERS[data_type](value)
    variants = value.try_cast(
        schema_of(**dict.fromkeys(data_type.names, VariantType()))
    )
    columns = [
        _cast_json_value(variants[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return when(_any_not_null(columns), struct(*columns))


def _any_not_null(columns: list[Column] | list[str]) -> Column:
    return reduce(or_, map(isnotnull, columns), lit(False))
