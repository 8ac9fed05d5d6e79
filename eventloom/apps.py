"""Command-line launcher for the streaming applications.

Examples::

    python -m eventloom.apps clickstream --brokers b1:9092 --topics web_access,web_access_mirror \\
        --group clicks --threads 2 --store s3://bucket/clicks --checkpoint s3://bucket/clicks/_cp
    python -m eventloom.apps songs --action play --brokers b1:9092 --topics song_play \\
        --group plays --threads 1 --store ... --checkpoint ...
    python -m eventloom.apps word-count --socket localhost:9999 --checkpoint ...
    python -m eventloom.apps word-count --folder /landing/text --checkpoint ...
    python -m eventloom.apps running-word-count --socket localhost:9999 --checkpoint ... --out ...
    python -m eventloom.apps sql-word-count --socket localhost:9999 --checkpoint ... \\
        --query "SELECT word, count(*) AS total FROM words GROUP BY word"
    python -m eventloom.apps relational-word-count --socket localhost:9999 --checkpoint ... \\
        --url jdbc:postgresql://db/words --table word_counts --options-file /etc/words.json
    python -m eventloom.apps message-count --brokers b1:9092 --topics chatter --store ... --checkpoint ...
    python -m eventloom.apps publish --folder /landing/text --checkpoint ... --to-brokers b1:9092 --to-topic lines
    python -m eventloom.apps blocklist --brokers b1:9092 --topics lines --checkpoint ... --store ... \\
        --blocked /tables/blocked_keys.parquet
    python -m eventloom.apps fold --job clickstream --store s3://bucket/clicks
    python -m eventloom.apps batch --job clickstream.daily_clicks --tables /data/logs --out /warehouse/daily_clicks

Streaming commands run until stopped; ``--once`` processes what is available
and exits.  A first run reads topics from their latest offsets, with ``--once`` from the
earliest ones; ``--start`` says otherwise.  ``fold`` folds the old batches of a job's store and
can run on a schedule next to the job.  ``batch`` runs one ready-made job from ``eventloom.plans`` over a
folder of tables and writes its result as Parquet, partitioned by ``day`` when
the result has that column.
"""

from __future__ import annotations

import argparse
import importlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions import decode_utf8
from eventloom.operators import text as tx
from eventloom.plans import streams
from eventloom.sources import file_lines, kafka_messages, socket_lines
from eventloom.streaming import jobs
from eventloom.streaming.sinks import jdbc_batches, stream_to_kafka


# Streaming state (de-duplication keys, windows, running totals) is kept in
# RocksDB unless the cluster configures another store.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _messages(spark: SparkSession, args) -> DataFrame:
    start = args.start or ("earliest" if args.once else "latest")
    return kafka_messages(
        spark, args.brokers, args.topics, group=args.group, threads_per_topic=args.threads, starting_offsets=start
    )


def _lines(spark: SparkSession, args) -> DataFrame:
    """Text lines with an arrival time, from a socket, a folder or a topic."""
    if args.socket:
        host, port = args.socket.rsplit(":", 1)
        return socket_lines(spark, host, int(port))
    if args.folder:
        return file_lines(spark, args.folder).withColumn("arrived_ts", F.current_timestamp())
    messages = _messages(spark, args)
    return messages.select(F.col("kafka_ts").alias("arrived_ts"), decode_utf8(F.col("msg_value")).alias("value")).where(
        F.col("value").isNotNull()
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventloom.apps", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def add(name: str, kafka: bool = False, lines: bool = False):
        p = sub.add_parser(name)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--once", action="store_true", help="process what is available, then stop")
        if kafka or lines:
            p.add_argument("--brokers", required=kafka)
            p.add_argument("--topics", required=kafka, help="comma-separated topic list")
            p.add_argument("--group", help="consumer group name")
            p.add_argument("--threads", type=int, help="reader partitions per topic")
            p.add_argument("--start", choices=["earliest", "latest"], help="offsets at which a first run starts")
        if lines:
            p.add_argument("--socket", help="host:port of a line server")
            p.add_argument("--folder", help="folder that text files are dropped into")
        return p

    add("clickstream", kafka=True).add_argument("--store", required=True)
    songs = add("songs", kafka=True)
    songs.add_argument("--action", choices=["play", "like", "comment"], required=True)
    songs.add_argument("--store", required=True)
    add("word-count", lines=True)
    add("running-word-count", lines=True).add_argument("--out", required=True)
    add("sql-word-count", lines=True).add_argument("--query", required=True)
    relational = add("relational-word-count", lines=True)
    relational.add_argument("--url", required=True, help="JDBC address of the database")
    relational.add_argument("--table", required=True, help="table with the columns batch_id, word and word_count")
    relational.add_argument("--options-file", help="JSON file with connection options such as user and password")
    add("message-count", kafka=True).add_argument("--store", required=True)
    publish = add("publish", lines=True)
    publish.add_argument("--to-brokers", required=True)
    publish.add_argument("--to-topic", required=True)
    blocklist = add("blocklist", lines=True)
    blocklist.add_argument("--blocked", required=True, help="Parquet table of blocked keys, read again for every batch")
    blocklist.add_argument("--store", required=True)
    fold = sub.add_parser("fold")
    fold.add_argument("--job", choices=["clickstream", "play", "like", "comment"], required=True)
    fold.add_argument("--store", required=True)
    batch = sub.add_parser("batch")
    batch.add_argument("--job", required=True, help="module.function in eventloom.plans, e.g. songs.daily_plays")
    batch.add_argument("--tables", required=True, help="folder holding the input tables")
    batch.add_argument("--out", required=True, help="folder the result is written to (replaced)")
    return parser


def run_batch(spark: SparkSession, job: str, tables: str, out: str) -> None:
    """Run ``eventloom.plans.<job>`` over ``tables`` and write the result to ``out``."""
    module, _, name = job.rpartition(".")
    fn = getattr(importlib.import_module(f"eventloom.plans.{module}"), name)
    result = fn(spark, tables)
    writer = result.write.mode("overwrite")
    if "day" in result.columns:
        writer = writer.partitionBy("day")
    writer.parquet(out)


def relational_sink(url: str, table: str, options_file: str | None = None):
    """Sink that stores word counts in a relational table, replacing a replayed batch."""
    options = {}
    if options_file:
        with open(options_file, encoding="utf-8") as file:
            options = json.load(file)
    store = jdbc_batches(url, table, options)

    def run(counts: DataFrame, batch_id: int) -> None:
        store(counts.groupBy("word").agg(F.sum("total").alias("word_count")), batch_id)

    return run


def start(spark: SparkSession, args) -> list:
    """Start the streaming queries of a command."""
    once = args.once
    if args.command == "clickstream":
        return [jobs.clickstream_job(_messages(spark, args), args.store, args.checkpoint, available_now=once)]
    if args.command == "songs":
        messages = _messages(spark, args)
        queries = [jobs.song_job(messages, args.action, args.store, f"{args.checkpoint}/daily", available_now=once)]
        if args.action == "play":
            queries.append(jobs.recent_plays_job(messages, args.store, f"{args.checkpoint}/recent", available_now=once))
        return queries
    if args.command == "message-count":
        work = jobs.once_per_message(args.store, jobs.message_count_batches(args.store))
        return [jobs.start(_messages(spark, args), work, args.checkpoint, jobs.TEXT_TRIGGER, once)]
    lines = _lines(spark, args)
    if args.command == "word-count":
        return [jobs.word_count_job(lines, args.checkpoint, available_now=once)]
    if args.command == "relational-word-count":
        sink = relational_sink(args.url, args.table, args.options_file)
        return [jobs.word_count_job(lines, args.checkpoint, sink=sink, available_now=once)]
    if args.command == "running-word-count":
        keep = jobs.kept_and_shown(args.out)
        return [jobs.running_word_count_job(lines, args.checkpoint, keep, changed_only=True, available_now=once)]
    if args.command == "sql-word-count":
        return [jobs.start(lines, jobs.sql_batches(args.query), args.checkpoint, jobs.TEXT_TRIGGER, once)]
    if args.command == "publish":
        return [stream_to_kafka(tx.topic_records(lines, args.to_topic), args.to_brokers, args.to_topic, args.checkpoint, once)]
    return [jobs.blocklist_job(lines, lambda session: session.read.parquet(args.blocked), args.store, args.checkpoint, available_now=once)]


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"eventloom-{args.command}").getOrCreate()
    if args.command == "batch":
        run_batch(spark, args.job, args.tables, args.out)
    elif args.command == "fold":
        if args.job == "clickstream":
            streams.fold_click_counters(spark, args.store)
        else:
            streams.fold_song_counters(spark, args.store, args.job)
    else:
        if not spark.conf.get(STATE_STORE_CONF, None):
            spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
        for query in start(spark, args):
            query.awaitTermination()


if __name__ == "__main__":
    main()
