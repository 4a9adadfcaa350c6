"""Live feeds of JSON requests, mapped to the columns that the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Where a broker's push requests hold the columns of a capture, as paths into the JSON object.
PUSH_REQUEST = {
    "subscription": "$.subscription",
    "message_id": "$.message.messageId",
    "publish_time": "$.message.publishTime",
    "payload": "$.message.data",
}


def feed_capture(requests: DataFrame, fields: dict[str, str] = PUSH_REQUEST) -> DataFrame:
    """Requests (``value``: one JSON object as text, batch or stream) with the columns that the jobs read.

    ``fields`` gives the path of each column. The payload is base64 and empty where it is
    missing; the publish time is text with its time zone. ``request`` keeps the text of requests that cannot be mapped: they are no JSON, lack
    a subscription or message id, or hold a payload or time that cannot be read. It is null for all others.
    """
    parsed = requests.select("value", F.explode(F.array(F.try_parse_json("value"))).alias("request"))  # parsed once, whatever reads it
    text = {name: F.try_variant_get("request", path, "string") for name, path in fields.items()}
    texts = parsed.select("value", *(c.alias(name) for name, c in text.items()))
    payload, time = F.try_to_binary(F.coalesce("payload", F.lit("")), F.lit("base64")), F.col("publish_time").try_cast("timestamp")
    unread = F.col("subscription").isNull() | F.col("message_id").isNull() | payload.isNull() | (F.col("publish_time").isNotNull() & time.isNull())
    return texts.select("subscription", "message_id", time.alias("publish_time"), payload.alias("payload"), F.when(unread, F.col("value")).alias("request"))
