"""Command line: run a job over landed tables, or a live stream job.

    python -m streamtally.cli list
    python -m streamtally.cli run daily_course_clicks /data/landed --out /data/out/daily
    python -m streamtally.cli click-stats --job-dir s3a://bucket/jobs/clicks \\
        --kafka-option kafka.bootstrap.servers=broker:9092 --group click-stats
    python -m streamtally.cli socket-word-count --host feed-host --port 9999 --job-dir /jobs/words
    python -m streamtally.cli file-word-count --dir /incoming --job-dir /jobs/files

``run`` writes the result as Parquet to ``--out`` (or prints it); the live
commands run until stopped.  Connection settings are only ever taken from
the arguments.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamtally.plans import (
    cells,
    click_stream,
    clicks,
    counters,
    messages,
    sessions,
    text,
    visit_stream,
    visits,
    word_streams,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    f.__name__: f
    for f in (
        clicks.split_fields,
        clicks.request_path_of_lines,
        clicks.course_id_of_lines,
        clicks.status_code_of_lines,
        clicks.epoch_millis_of_lines,
        clicks.compact_time_of_lines,
        clicks.day_of_lines,
        clicks.referer_host_of_lines,
        clicks.clean_click_log,
        clicks.malformed_log_quarantine,
        clicks.filter_course_clicks,
        clicks.filter_search_referrals,
        clicks.daily_course_clicks,
        clicks.daily_search_clicks,
        clicks.search_host_daily_clicks,
        clicks.counter_row_keys,
        clicks.click_outcome_counts,
        clicks.late_click_counts,
        clicks.course_clicks_per_minute,
        clicks.approx_daily_course_visitors,
        clicks.quarantine_reason_daily,
        clicks.top_courses_per_day,
        clicks.referral_share_by_host,
        clicks.course_status_daily,
        clicks.search_phrase_clicks,
        sessions.click_sessions,
        sessions.related_courses,
        counters.lookup_course_clicks,
        counters.lookup_search_clicks,
        counters.course_counter_merge,
        counters.search_counter_merge,
        counters.rebuild_click_counters,
        messages.message_values,
        messages.message_keys,
        messages.message_count_per_minute,
        text.explode_words,
        text.tumbling_word_count,
        text.decode_event_body,
        text.approx_top_words,
        visits.blocklist_keys,
        visits.key_visits_by_name,
        visits.blocklist_flag,
        visits.blocked_visit_counts,
        cells.cell_upsert_current,
        cells.counter_cell_import,
        click_stream.click_stats_stream,
        click_stream.click_batch_deltas,
        click_stream.running_course_clicks,
        click_stream.sliding_course_clicks,
        click_stream.dedup_message_records,
        visit_stream.blocklist_filter_stream,
        visit_stream.batch_transform,
        word_streams.socket_word_count,
        word_streams.file_word_count,
        word_streams.sql_word_count,
        word_streams.jdbc_word_count,
        word_streams.batch_preview,
        word_streams.batch_table_preview,
        word_streams.top_words_per_batch,
        word_streams.stateful_word_count,
        word_streams.window_word_count,
        word_streams.top_window_words,
        word_streams.custom_state_update,
        word_streams.batch_partition_writer,
        word_streams.agent_push_word_count,
        word_streams.topic_value_word_count,
        word_streams.topic_key_word_count,
        word_streams.topic_message_count,
    )
}


def _options(pairs: Sequence[str]) -> dict[str, str]:
    out = {}
    for p in pairs:
        if "=" not in p:
            raise ValueError(f"expected key=value, got {p!r}")
        k, v = p.split("=", 1)
        out[k] = v
    return out


def parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="streamtally", description=__doc__.split("\n")[0])
    sub = ap.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs 'run' knows")

    run = sub.add_parser("run", help="run a job over a folder of landed tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder")
    run.add_argument("--out", help="write the result here as Parquet (default: print it)")
    run.add_argument("--rows", type=int, default=20, help="rows to print without --out")

    cs = sub.add_parser("click-stats", help="live click job reading the broker")
    cs.add_argument("--job-dir", required=True)
    cs.add_argument("--topics", default="weblog,weblog_backfill")
    cs.add_argument("--group", help="consumer group id")
    cs.add_argument("--kafka-option", action="append", default=[], metavar="KEY=VALUE")
    cs.add_argument("--seed-course", help="Parquet table of stored course totals (first start only)")
    cs.add_argument("--seed-search", help="Parquet table of stored referral totals (first start only)")

    sw = sub.add_parser("socket-word-count", help="live word counts of a socket feed, every 5 s")
    sw.add_argument("--host", required=True)
    sw.add_argument("--port", type=int, required=True)
    sw.add_argument("--job-dir", required=True)

    fw = sub.add_parser("file-word-count", help="live word counts of files landing in a folder")
    fw.add_argument("--dir", required=True)
    fw.add_argument("--job-dir", required=True)
    return ap


def start(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Start the live job named by ``args.command`` and return its query."""
    from streamtally.sources.streams import kafka_message_stream, socket_line_stream, text_dir_stream
    from streamtally.streaming.jobs import EVERY_5_SECONDS, EVERY_MINUTE, interval_word_count_job

    if args.command == "click-stats":
        records = kafka_message_stream(
            spark, [args.topics], _options(args.kafka_option), group=args.group
        )
        return click_stream.click_stats_job(
            spark,
            records,
            click_stream.ClickJobTables(args.job_dir),
            stored_course=spark.read.parquet(args.seed_course) if args.seed_course else None,
            stored_search=spark.read.parquet(args.seed_search) if args.seed_search else None,
            trigger=EVERY_MINUTE,
            preview_rows=10,
        )
    if args.command == "socket-word-count":
        lines = socket_line_stream(spark, args.host, args.port)
    elif args.command == "file-word-count":
        lines = text_dir_stream(spark, args.dir, job=args.job_dir)
    else:
        raise ValueError(f"not a live job: {args.command}")
    return interval_word_count_job(
        lines,
        ts_col="arrived_at", text_col="value", seconds=5,
        out=f"{args.job_dir}/counts", checkpoint=f"{args.job_dir}/checkpoint",
        trigger=EVERY_5_SECONDS,
    )


def main(argv: Sequence[str] | None = None) -> int:
    args = parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = SparkSession.builder.appName(f"streamtally-{args.command}").getOrCreate()
    if args.command == "run":
        df = JOBS[args.job](spark, args.folder)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
        return 0
    start(spark, args).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
