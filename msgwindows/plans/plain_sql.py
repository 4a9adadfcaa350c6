"""The results of some named queries stated as plain SQL (DuckDB dialect).

Each constant runs over the captures registered as views under their table names
(``event_messages``, ``text_messages``) and returns the same columns as the query it
checks. Window starts are epoch-aligned integer arithmetic on microseconds, shards and
draws the MD5 prefix of ``salt:message_id``, and UTF-8 validity a guarded decode.
Timestamps come out as UTC wall-clock values without a zone, as Spark returns them.
"""

_WINDOW_60_S = "(epoch_us(publish_time) - ((epoch_us(publish_time) % 60000000) + 60000000) % 60000000) // 1000000"
_UTC_TEXT = "strftime(publish_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
_SHARD = "CAST(('0x' || substr(md5('shard:' || message_id), 1, 8))::BIGINT % 5 AS INTEGER)"

ENVELOPE_SQL = """
SELECT message_id, payload, publish_time AT TIME ZONE 'UTC' AS publish_time
FROM event_messages WHERE publish_time IS NOT NULL
"""

# Accepted text messages: decodable, with a publish time, one row per subscription and message.
_ACCEPTED_TEXTS = f"""
SELECT DISTINCT subscription, message_id, publish_time, payload, decode(payload) AS body
FROM text_messages
WHERE publish_time IS NOT NULL AND try(decode(payload)) IS NOT NULL
"""

PUBLISH_TIME_TEXT_SQL = f"""
SELECT subscription, message_id, body, {_UTC_TEXT} AS publish_time_text FROM ({_ACCEPTED_TEXTS})
"""

SHARD_PER_MESSAGE_SQL = f"""
SELECT DISTINCT subscription, message_id, {_SHARD} AS shard FROM text_messages
"""

SEVEN_SECOND_WINDOWS_SQL = """
SELECT subscription, message_id,
       to_timestamp(s - ((s % 7) + 7) % 7) AT TIME ZONE 'UTC' AS window_start,
       to_timestamp(s - ((s % 7) + 7) % 7 + 7) AT TIME ZONE 'UTC' AS window_end
FROM (SELECT DISTINCT subscription, message_id, epoch_us(publish_time) // 1000000 AS s
      FROM text_messages WHERE publish_time IS NOT NULL)
"""

MESSAGE_LOG_LINES_SQL = f"""
SELECT subscription, message_id, to_timestamp({_WINDOW_60_S}) AT TIME ZONE 'UTC' AS window_start, {_SHARD} AS shard,
       'got ' || {_SHARD} || ' with message received at : ' || {_UTC_TEXT} || ', payload: ' || body AS line
FROM ({_ACCEPTED_TEXTS})
"""

LOG_LINES_SQL = f"SELECT line FROM ({MESSAGE_LOG_LINES_SQL})"

LARGEST_BATCHES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY messages DESC, batch_bytes DESC, subscription, window_start, shard)
            AS INTEGER) AS rank,
       subscription, window_start, shard, messages, batch_bytes
FROM (SELECT subscription, to_timestamp({_WINDOW_60_S}) AT TIME ZONE 'UTC' AS window_start, {_SHARD} AS shard,
             count(*) AS messages, sum(octet_length(payload)) AS batch_bytes
      FROM ({_ACCEPTED_TEXTS}) GROUP BY ALL)
ORDER BY rank LIMIT 20
"""

DELIVERY_SUMMARY_SQL = """
SELECT subscription, message_id, any_value(publish_time) AT TIME ZONE 'UTC' AS publish_time,
       any_value(payload) AS payload, min(received_at) AT TIME ZONE 'UTC' AS first_received_at,
       count(DISTINCT delivery_attempt) AS deliveries, count(*) AS copies
FROM event_messages GROUP BY subscription, message_id
"""

_BOTH_CAPTURES = """
SELECT 'event_messages' AS source, subscription, message_id, publish_time, received_at, delivery_attempt, payload
FROM event_messages
UNION ALL
SELECT 'text_messages' AS source, subscription, message_id, publish_time, received_at, delivery_attempt, payload
FROM text_messages
"""

REDELIVERY_STATS_SQL = f"""
SELECT source, subscription, day,
       count(DISTINCT message_id) AS messages,
       count(DISTINCT (message_id, delivery_attempt)) AS deliveries,
       count(DISTINCT message_id) FILTER (WHERE attempts > 1) AS redelivered,
       count(*) AS row_count
FROM (SELECT *, count(DISTINCT delivery_attempt) OVER (PARTITION BY source, subscription, day, message_id) AS attempts
      FROM (SELECT *, CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS day FROM ({_BOTH_CAPTURES})))
GROUP BY ALL
"""

VOLUME_PER_MINUTE_SQL = f"""
SELECT source, subscription, to_timestamp({_WINDOW_60_S}) AT TIME ZONE 'UTC' AS window_start, sum(rows) AS row_count,
       count(*) AS messages, sum(bytes) AS payload_bytes
FROM (SELECT source, subscription, publish_time, message_id, count(*) AS rows, max(octet_length(payload)) AS bytes
      FROM ({_BOTH_CAPTURES}) WHERE publish_time IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

LATE_ARRIVALS_SQL = f"""
SELECT subscription, message_id, delivery_attempt, publish_time AT TIME ZONE 'UTC' AS publish_time,
       received_at AT TIME ZONE 'UTC' AS received_at, watermark AT TIME ZONE 'UTC' AS watermark,
       coalesce(to_timestamp({_WINDOW_60_S} + 60) <= watermark, false) AS late
FROM (SELECT DISTINCT subscription, message_id, delivery_attempt, publish_time, received_at,
             max(publish_time) OVER (PARTITION BY subscription ORDER BY received_at
                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS watermark
      FROM event_messages WHERE publish_time IS NOT NULL)
"""

DAILY_BATCH_SIZES_SQL = f"""
SELECT subscription, CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS day, {_SHARD} AS shard,
       count(*) AS messages, sum(octet_length(payload)) AS batch_bytes
FROM ({_ACCEPTED_TEXTS}) GROUP BY ALL
"""
