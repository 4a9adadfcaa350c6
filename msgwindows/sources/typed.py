"""Typed JSON source: envelope rows beside the fields parsed from each payload.

The Avro schema text is converted once, on the driver, before any row is read; a
schema that cannot be converted stops the source with ``UnsupportedSchema``. Payloads
are checked strictly (see :mod:`msgwindows.functions.jsoncheck`); invalid ones are
split off to a quarantine with their message id and a reason code.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import jsoncheck
from ..functions.avro import avro_to_struct


def as_struct(schema: str | StructType) -> StructType:
    """Accept Avro schema text or an already converted row type."""
    return schema if isinstance(schema, StructType) else avro_to_struct(schema)


def checked(df: DataFrame, schema: str | StructType, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Add ``_valid``, ``_reason`` and the typed fields to every row of ``df``.

    ``keep`` lists the columns to carry (default: all input columns but the payload's
    parse). Field columns are null on invalid rows.
    """
    struct = as_struct(schema)
    cols = list(keep) if keep is not None else df.columns
    parsed = jsoncheck.parse_payloads(df)
    doc = F.col("_doc")
    valid, reason = jsoncheck.record_check(doc, F.col("payload"), struct)
    values = [F.when(valid, v).alias(f.name) for v, f in zip(jsoncheck.record_values(doc, struct), struct.fields)]
    return parsed.select(*cols, valid.alias("_valid"), reason.alias("_reason"), *values)


@dataclass
class TypedSource:
    """Valid typed rows and the quarantine of invalid payloads of one input.

    A stream that writes both would read and check its input once for each. ``judged`` gives both in one
    frame: every message with ``_valid`` and its fields, which count for valid ones only, and ``_payload`` and
    ``_reason`` of the others.
    """

    rows: DataFrame
    quarantine: DataFrame
    schema: StructType
    judged: Callable[[], DataFrame]


def typed_source(df: DataFrame, schema: str | StructType, keep: tuple[str, ...] = ("message_id", "publish_time"),
                 quarantine_keep: tuple[str, ...] = ("message_id",)) -> TypedSource:
    """Split an envelope frame into typed rows (``keep`` columns + fields) and a quarantine."""
    struct = as_struct(schema)
    parsed = jsoncheck.parse_payloads(df)
    valid, reason = jsoncheck.record_check(F.col("_doc"), F.col("payload"), struct)
    values = jsoncheck.record_values(F.col("_doc"), struct)
    rows = parsed.filter(valid).select(*keep, *values)
    quarantine = parsed.filter(~valid).select(*quarantine_keep, "payload", reason.alias("reason"))

    def judged() -> DataFrame:
        return parsed.select(*dict.fromkeys((*keep, *quarantine_keep)), valid.alias("_valid"), F.when(~valid, F.col("payload")).alias("_payload"),
                             reason.alias("_reason"), *values)

    return TypedSource(rows, quarantine, struct, judged)


def failfast_rows(df: DataFrame, schema: str | StructType, keep: tuple[str, ...] = ("message_id", "publish_time"),
                  ) -> DataFrame:
    """Typed rows that stop the job at the first payload not matching the schema.

    The check sits in a filter (not a projection) so column pruning cannot drop it; a
    failing row raises an error naming its message id and the failed check.
    """
    struct = as_struct(schema)
    both = checked(df, struct, keep=tuple(dict.fromkeys(keep + ("message_id",))))
    stop = F.raise_error(F.concat(F.lit("payload does not match the schema: message "),
                                  F.coalesce(F.col("message_id"), F.lit("?")), F.lit(" ("),
                                  F.coalesce(F.col("_reason"), F.lit("?")), F.lit(")")))
    return both.filter(F.when(F.col("_valid"), F.lit(True)).otherwise(stop.cast("boolean"))) \
               .select(*keep, *struct.fieldNames())


FAILFAST_MARKER = "payload does not match the schema"


def failfast_outcome(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Run :func:`failfast_rows` to the end and report ``stopped, rows, error`` as one row.

    Errors that have nothing to do with payloads are raised.
    """
    import re

    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    rows = failfast_rows(df, schema)
    try:
        outcome = (False, rows.count(), None)
    except (PySparkException, Py4JJavaError) as err:
        found = re.search(FAILFAST_MARKER + r"[^\n]*?\)", str(err))
        if not found:
            raise
        outcome = (True, None, found.group(0))
    return df.sparkSession.createDataFrame([outcome], "stopped boolean, rows bigint, error string")
