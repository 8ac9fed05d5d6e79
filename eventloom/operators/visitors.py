"""Visitors of the site: their visits, the audience of items and the searches that lead to them.

A visitor is one client address, compared exactly.  One client may send a large
share of all requests, so nothing here gathers a client's requests in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.operators.common import in_chunks
from eventloom.streaming.storage import checkpointed

#: Idle time after which the next request starts a new visit.
IDLE_SECONDS = 30 * 60


def visits(requests: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Runs of one client's requests with at most ``idle_seconds`` between them.

    Input: one row per request with ``ip``, ``ts`` and, if it viewed an item,
    ``item_id``.  Output: ``ip, session_start, session_end, requests, item_views, items``.

    Requests in the same interval of ``idle_seconds`` always belong together, so they are
    first added up per client and interval.  Only these sums are put in order:
    at most 48 rows a day for each client, however many requests it sends.
    """
    slot = F.floor(F.unix_micros("ts") / (idle_seconds * 1_000_000))
    sums = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")]
    per_item = (
        requests.select("ip", slot.alias("slot"), "item_id", F.col("ts").alias("first"), F.col("ts").alias("last"), F.lit(1).alias("n"))
        .groupBy("ip", "slot", "item_id").agg(*sums)
    )
    per_item = checkpointed(per_item)  # read twice below, while the requests are read once
    slots = per_item.groupBy("ip", "slot").agg(*sums[:2])
    by_time = Window.partitionBy("ip").orderBy("slot")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    opens = F.coalesce(idle > idle_seconds * 1_000_000, F.lit(True)).cast("int")
    numbered = slots.select("ip", "slot", opens.alias("opens")).select("ip", "slot", F.sum("opens").over(by_time).alias("visit"))
    views = F.when(F.col("item_id").isNotNull(), F.col("n"))
    return (
        per_item.join(numbered, ["ip", "slot"])
        .groupBy("ip", "visit", "item_id").agg(*sums)
        .groupBy("ip", "visit")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("n").alias("requests"),
            F.coalesce(F.sum(views), F.lit(0)).alias("item_views"),
            F.count("item_id").alias("items"),
        )
        .drop("visit")
    )


def item_audience(clicks: DataFrame) -> DataFrame:
    """Distinct visitors of each item per event day, and how many never viewed the item on an earlier day.

    Input: valid clicks with ``day, item_id, ip``; repeated clicks change nothing,
    so copies of a message need not be removed first.  Each (item, visitor) keeps its set
    of days, so both counts are exact and each click is sent at most once.
    """
    seen = clicks.groupBy("item_id", "ip").agg(F.collect_set("day").alias("days"))
    per_day = seen.select("item_id", F.array_min("days").alias("first"), F.explode("days").alias("day"))
    return per_day.groupBy("day", "item_id").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("day") == F.col("first")).alias("new_visitors")
    )


def search_phrase(referrer: Column) -> Column:
    """The phrase searched for on the page that ``referrer`` names: its ``q`` parameter; empty or NULL if there is none.

    '+' reads as a space and percent escapes as UTF-8, with U+FFFD for invalid bytes.  A
    phrase with a malformed escape stays as it was written.
    """
    query = F.regexp_extract(referrer, r"(?s)^[^?]*\?([^#]*)", 1)
    written = F.regexp_extract(query, r"(?s)(?:^|&)q=([^&]*)", 1)
    malformed = written.rlike("%(?![0-9A-Fa-f]{2})")
    return F.when(malformed, written).otherwise(F.try_url_decode(written))


def search_terms(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct items per event day and search phrase, for clicks that came from a search."""
    searched = clicks.select("day", "item_id", search_phrase(F.col("referrer")).alias("phrase")).where(F.col("phrase") != "")
    per_item = searched.groupBy("day", "phrase", "item_id").agg(F.count(F.lit(1)).alias("n"))
    return per_item.groupBy("day", "phrase").agg(F.sum("n").alias("click_count"), F.count(F.lit(1)).alias("items"))


def visitor_retention(requests: DataFrame) -> DataFrame:
    """How many visitors of each first day came back, and how many days later.

    Input: requests with ``ip`` and ``day``; repeated ones change nothing.  Output:
    ``first_day, days_later, visitors, share``, where ``share`` is of those at ``days_later`` 0.
    """
    days = requests.groupBy("ip").agg(F.collect_set("day").alias("days"))
    came = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = came.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
    # A first day has one row for each day after it.
    everyone = F.max("visitors").over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("visitors") / everyone)


#: Requests are searched for bursts in chunks of this length.
BURST_CHUNK = 60 * 60


def request_bursts(requests: DataFrame, span_seconds: int = 60) -> DataFrame:
    """Each client's requests, the most within ``span_seconds``, and where the first such span starts.

    Input: one row per request with ``ip`` and ``ts``.  A span may start at any request.  Requests are first counted
    per client and time, and then searched in chunks of an hour, so a crawler's requests don't meet in one task.
    """
    times = requests.groupBy("ip", "ts").agg(F.count(F.lit(1)).alias("n"))
    micros = F.unix_micros("ts")
    span = Window.partitionBy("ip", "chunk").orderBy(micros).rangeBetween(0, span_seconds * 1_000_000 - 1)
    peaks = in_chunks(times, "ts", BURST_CHUNK, after=span_seconds).withColumn("peak", F.sum("n").over(span)).where("own")
    return (
        peaks.groupBy("ip")
        .agg(F.sum("n").alias("requests"), F.max(F.struct("peak", (-micros).alias("start"))).alias("most"))
        .select("ip", "requests", F.col("most.peak").alias("peak_requests"), F.timestamp_micros(-F.col("most.start")).alias("peak_start"))
    )


def failing_pages(requests: DataFrame) -> DataFrame:
    """Pages that answered with status 400 or above, per page and status.

    Input: requests with ``url, status, ip, ts`` and the referring ``host``.  ``page`` is the URL without query and
    fragment.  Output also has ``requests``, distinct ``clients``, ``last_seen`` and ``top_host``, the host that most
    of them came from (ties: the first by code points; NULL if none names one).
    """
    failed = requests.where(F.col("status") >= 400).select(
        F.regexp_extract("url", r"^[^?#]*", 0).alias("page"), "status", "ip", "host", "ts"
    )
    # Clients and hosts are counted in one pass: each request counts once for its client and once for its host.
    sides = F.inline(F.array(
        F.struct(F.lit(True).alias("of_client"), F.col("ip").alias("who")),
        F.struct(F.lit(False).alias("of_client"), F.col("host").alias("who")),
    ))
    counts = (
        failed.select("page", "status", "ts", sides)
        .groupBy("page", "status", "of_client", "who").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last"))
    )
    client, host = F.col("of_client"), ~F.col("of_client") & F.col("who").isNotNull()
    return (
        counts.groupBy("page", "status")
        .agg(
            F.sum(F.when(client, F.col("n"))).alias("requests"),
            F.count_if(client).alias("clients"),
            F.max("last").alias("last_seen"),
            F.min(F.when(host, F.struct((-F.col("n")).alias("n"), "who"))).alias("top"),
        )
        .select("page", "status", "requests", "clients", "last_seen", F.col("top.who").alias("top_host"))
    )
