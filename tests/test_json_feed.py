import base64
import json

from msgwindows.plans import jobs
from msgwindows.sources.json_feed import feed_capture
from msgwindows.streaming.replay import HEARTBEAT_ID


def request(message_id, time="2025-06-02T00:00:01.5Z", data=b"text", **changes):
    """A made-up push request."""
    message = {"messageId": message_id, "publishTime": time, "data": data and base64.b64encode(data).decode(), **changes}
    return json.dumps({"subscription": "s", "message": {k: v for k, v in message.items() if v is not None}})


REQUESTS = [request("a", data=" ü\n\t😀".encode()), request("b", time="2025-06-02T00:00:01.000007Z", data=None), request("c", time=None), request("d", data=b"\xff"),
            request(None), request("e", time="soon"), "{", "", request("f").replace(base64.b64encode(b"text").decode(), "?")]


def test_requests_become_messages(spark):
    rows = feed_capture(spark.createDataFrame([(r,) for r in REQUESTS], "value string")).selectExpr("*", "unix_micros(publish_time) AS micros").collect()
    start = 1_748_822_400_000_000
    assert [(r.message_id, r.micros, bytes(r.payload)) for r in rows if r.request is None] == [
        ("a", start + 1_500_000, " ü\n\t😀".encode()), ("b", start + 1_000_007, b""), ("c", None, b"text"), ("d", start + 1_500_000, b"\xff")]
    assert [r.request for r in rows if r.request is not None] == REQUESTS[4:]


def test_feed_is_logged_and_the_rest_quarantined_by_another_mapping(spark, scratch):
    end = request(HEARTBEAT_ID, time="9000-01-01T00:00:00Z")
    lines = [r.replace("messageId", "key") for r in [*REQUESTS, end]]
    for line in lines:  # one file after another, so that the last one closes all windows
        spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(f"{scratch}/feed")
    outputs = jobs.Outputs(f"{scratch}/log", f"{scratch}/checkpoint", f"{scratch}/quarantine")
    requests = spark.readStream.option("maxFilesPerTrigger", 5).text(f"{scratch}/feed")
    fields = {"subscription": "$.subscription", "message_id": "$.message.key", "publish_time": "$.message.publishTime", "payload": "$.message.data"}
    jobs.await_all(jobs.run_feed_log(spark, requests, outputs, fields=fields))
    logged = {r.message_id: r.line.split("payload: ", 1)[1] for r in jobs.read_message_log(spark, outputs.result).collect()}
    assert logged == {"a": " ü\n\t😀", "b": ""}
    kept = spark.read.option("recursiveFileLookup", "true").parquet(outputs.quarantine).groupBy("reason").count().collect()
    assert dict(map(tuple, kept)) == {"null_publish_time": 1, "not_utf8": 1, "unmapped": 5}
