"""Job A's tap: log about nine in ten parsed rows while every row passes on.

The tap never removes or changes a row; it yields a side frame of log lines that a log
sink writes as its own output. The default decision is the repeatable hash draw of
the message id; ``fresh=True`` draws from a new random salt per run instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.avro import payload_name, with_payload_names
from ..functions.keys import fresh_salt, is_sampled
from ..functions.text import utc_date

# Prefix of every tapped row's log line.
TAP_PREFIX = "randomly sampled message: "


def render_rows(struct: StructType, prefix: str = TAP_PREFIX) -> F.Column:
    """A log line holding one JSON object of the typed row's fields under their names in payloads, null ones included."""
    fields = [F.col(f.name).cast(with_payload_names(f.dataType)).alias(payload_name(f)) for f in struct.fields]
    return F.concat(F.lit(prefix), F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))


@dataclass
class Tapped:
    """The unchanged rows and the side frame of tapped rows."""

    rows: DataFrame
    tapped: DataFrame


def sample_tap(df: DataFrame, threshold: float = 0.1, fresh: bool = False) -> Tapped:
    """Split off the rows to log (draw >= ``threshold``); ``rows`` is ``df`` itself."""
    salt = fresh_salt() if fresh else "sample"
    return Tapped(df, df.filter(is_sampled(F.col("message_id"), threshold, salt)))


def tap_rates(rows: DataFrame, threshold: float = 0.1, by: tuple[str, ...] = ("subscription",)) -> DataFrame:
    """Messages, tapped messages and the tapped share per ``by`` and UTC publish day.

    ``rows`` holds one row per message; the draw is the tap's own, so the share shows
    how close the logged fraction comes to ``1 - threshold`` on real traffic.
    """
    tapped = F.count_if(is_sampled(F.col("message_id"), threshold)).cast("long")
    return (rows.groupBy(*by, utc_date(F.col("publish_time")).alias("day"))
                .agg(F.count(F.lit(1)).alias("messages"), tapped.alias("tapped"))
                .withColumn("tapped_share", F.col("tapped") / F.col("messages")))
