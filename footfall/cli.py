"""The command line: one command per job, for a scheduler or a person to call."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from footfall import queries, schemas
from footfall.jobs import (
    compaction,
    dashboards,
    erasure,
    exports,
    full_run,
    intake,
    landing,
    marts,
    monitoring,
    objects,
    prepare,
    reports,
    retention,
)
from footfall.models import propensity, robots
from footfall.periods import utc_now
from footfall.plans import experiments
from footfall.plans.board import Feeds
from footfall.plans.marts import BACKFILL_DAYS, backfill_range
from footfall.session import build_session, snapshot
from footfall.sources import bucket, topic
from footfall.sources.intake import read_requests
from footfall.storage.bookkeeping import IMPORT_LOAD
from footfall.storage.compaction import TARGET_FILE_BYTES
from footfall.storage.files import escape_glob, read_parquet
from footfall.storage.warehouse import TABLE_NAMES, Warehouse
from footfall.streaming import counters, groups, visits
from footfall.streaming.landing import (
    land_arriving_objects,
    land_messages,
    store_first_copies,
)

STREAMS = {
    "land-messages": land_messages,
    "unique-messages": store_first_copies,
    "session-metrics": counters.keep_session_metrics,
    "daily-kpis": counters.keep_daily_kpis,
    "active-users": counters.keep_active_users,
    "invalid-alerts": counters.keep_invalid_alerts,
    "visits": visits.keep_visits,
    "purchase-clicks": visits.keep_purchase_clicks,
}

MAX_DISPLAY_ROWS = 50


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(
        spark, options.warehouse, (lambda: options.now) if options.now else utc_now
    )


def _messages(
    spark: SparkSession, options: Namespace, start_offsets: dict[int, int] | None = None
) -> DataFrame | None:
    if options.kafka:
        settings = topic.kafka_options(
            options.kafka,
            options.topic,
            options.group,
            start_offsets,
            options.partitions,
            options.batch_size,
            dict(options.client_option),
        )
        return topic.read_topic(spark, settings)
    if options.messages:
        return topic.read_message_files(spark, options.messages, options.batch_size)
    return None


def _bucket(spark: SparkSession, options: Namespace) -> bucket.Bucket:
    path = getattr(options, "inventory", None)
    inventory = read_parquet(spark, schemas.CSV_OBJECTS, path) if path else None
    named = options.objects, options.bucket, options.prefix
    return bucket.Bucket(*named, inventory, options.encoded)


def _resolve_run_id(warehouse: Warehouse, options: Namespace) -> str:
    return options.run_id or f"run-{warehouse.clock():%Y%m%dT%H%M%S}"


def _events(warehouse: Warehouse) -> DataFrame:
    return warehouse["prepared_events"].read()


def import_raw(warehouse: Warehouse, options: Namespace) -> landing.RouteCounts:
    """Start a warehouse from an existing raw table, and route its rows."""
    raw = read_parquet(warehouse.spark, schemas.RAW_EVENTS, options.input)
    return landing.import_raw(warehouse, raw)


def load_requests(warehouse: Warehouse, options: Namespace) -> intake.IntakeReport:
    """Check posted JSON batches and land the accepted ones."""
    return intake.load_requests(
        warehouse, read_requests(warehouse.spark, options.input)
    )


def load_objects(warehouse: Warehouse, options: Namespace) -> objects.ObjectReport:
    """Load a bucket's new CSV objects and record them in the manifest."""
    run_id = _resolve_run_id(warehouse, options)
    return objects.load_new_objects(
        warehouse, _bucket(warehouse.spark, options), run_id
    )


def account_objects(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Load a bucket's new CSV objects, and list what became of every object under the prefix."""
    run_id = _resolve_run_id(warehouse, options)
    return objects.load_and_reconcile(
        warehouse, _bucket(warehouse.spark, options), run_id
    )


def watch_objects(warehouse: Warehouse, options: Namespace) -> None:
    """Load CSV objects as they arrive in a folder, without a manifest."""
    spark = warehouse.spark
    arriving = bucket.read_object_stream(
        spark, _bucket(spark, options), options.batch_size
    )
    checkpoint = options.checkpoint or warehouse.checkpoint(f"watch-{options.bucket}")
    land_arriving_objects(
        warehouse, arriving, checkpoint, options.every
    ).awaitTermination()


def stream(warehouse: Warehouse, options: Namespace) -> None:
    """Keep a table current from the event topic."""
    messages = _messages(warehouse.spark, options)
    checkpoint = options.checkpoint or warehouse.checkpoint(options.name)
    STREAMS[options.name](
        warehouse, messages, checkpoint, options.every
    ).awaitTermination()


def resume_group(warehouse: Warehouse, options: Namespace) -> None:
    """Land the topic as a consumer group, from its committed offsets, and record the next ones."""
    spark = warehouse.spark
    if options.commits:
        commits = read_parquet(spark, schemas.OFFSET_COMMITS, options.commits)
        warehouse["offset_commits"].write_load(commits, IMPORT_LOAD)
    starts = {int(partition): int(offset) for partition, offset in options.start_offset}
    group = groups.ConsumerGroup(options.group, options.topic, starts)
    checkpoint = options.checkpoint or warehouse.checkpoint(
        f"group-{group.name}-{group.topic}"
    )
    messages = _messages(
        spark, options, groups.resolve_start_offsets(warehouse, group, checkpoint)
    )
    groups.land_backlog(
        warehouse, group, messages, checkpoint, options.every
    ).awaitTermination()


def prepare_events(warehouse: Warehouse, options: Namespace) -> str:
    """Merge new valid rows into the prepared table and refresh their five-minute metrics."""
    merged = prepare.prepare_increment(warehouse, warehouse.clock(), options.safety_lag)
    return f"{merged.count()} events in the slice"


def rebuild(warehouse: Warehouse, _: Namespace) -> None:
    """Build the prepared table and its metrics anew from all valid rows, as after a rule change."""
    prepare.rebuild_prepared(warehouse, warehouse["valid_events"].read())
    prepare.rebuild_session_metrics(warehouse, _events(warehouse))


def fill_marts(warehouse: Warehouse, options: Namespace) -> str:
    """Recompute the daily marts and user sketches over the backfill range."""
    events = _events(warehouse)
    invalid = warehouse["invalid_events"].read()
    if options.without_robots:
        events = snapshot(robots.without_robots(events, robots.detect_robots(events)))
    days = marts.fill_marts(
        warehouse,
        events,
        invalid,
        warehouse.clock(),
        options.backfill_days,
        options.full_days_only,
    )
    if days is None:
        return "nothing to recompute"
    marts.refresh_user_sketches(warehouse, events, days)
    return f"recomputed {days.first} to {days.last}"


def recompute_late(warehouse: Warehouse, options: Namespace) -> str:
    """Recompute the KPIs of just those closed days that later arrivals have changed."""
    closed = backfill_range(
        options.since.date(), options.backfill_days, full_days_only=True
    )
    days = marts.find_changed_days(
        warehouse["valid_events"].read(), options.since, closed
    )
    invalid = warehouse["invalid_events"].read()
    marts.recompute_kpi_days(
        warehouse, _events(warehouse), invalid, days, warehouse.clock()
    )
    return f"recomputed {len(days)} days"


def run_all(warehouse: Warehouse, options: Namespace) -> None:
    """Take whatever is new in the given inlets through to the marts."""
    spark = warehouse.spark
    inlets = full_run.Inlets(
        requests=read_requests(spark, options.requests) if options.requests else None,
        messages=_messages(spark, options),
        buckets=[_bucket(spark, options)] if options.objects else [],
    )
    full_run.run_all(warehouse, inlets, _resolve_run_id(warehouse, options))
    days = backfill_range(warehouse.clock().date())
    marts.refresh_user_sketches(warehouse, _events(warehouse), days)


def refresh_dashboards(warehouse: Warehouse, _: Namespace) -> str:
    """Compute and publish all dashboard panels and charts."""
    events = _events(warehouse)
    invalid = warehouse["invalid_events"].read()
    panels = dashboards.refresh_dashboards(
        warehouse, events, invalid, warehouse.clock()
    )
    return f"published {len(panels)} panels"


def refresh_monitoring(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Store the points of the monitoring board for a range of time, by default the last hour."""
    read = partial(read_parquet, warehouse.spark)
    feeds = Feeds(
        read(schemas.REQUEST_LOG, options.request_log),
        read(schemas.COUNTER_SCRAPES, options.scrapes),
        read(schemas.KAFKA_MESSAGES, options.messages),
        read(schemas.OFFSET_COMMITS, options.commits),
        options.group,
        options.topic,
    )
    return monitoring.refresh_monitoring_dashboard(
        warehouse, feeds, options.start, options.end, options.window
    )


def read_out_test(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Compare the two arms of an A/B test that splits users."""
    return experiments.compute_ab_test_results(_events(warehouse), options.salt)


def replay_invalid(warehouse: Warehouse, _: Namespace) -> str:
    """Recover quarantined events whose type is only spelled differently."""
    return f"recovered {landing.replay_invalid(warehouse).count()} events"


def sweep(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Remove expired rows from the raw table and the quarantine."""
    return retention.purge_expired_rows(
        warehouse, warehouse.clock(), timedelta(options.days)
    )


def compact(warehouse: Warehouse, options: Namespace) -> None:
    """Turn a table's small files into few sorted ones, without changing a row."""
    compaction.compact_table(warehouse, options.table, options.target_mib * 1024**2)


def erase_users(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Erase the events of some users, and bring the metrics and marts into line."""
    users = warehouse.spark.read.text(escape_glob(options.users)).toDF("user_id")
    return erasure.erase_users(warehouse, users)


def export_csv(warehouse: Warehouse, options: Namespace) -> None:
    """Write the prepared events as CSV objects in the exchange format."""
    exports.export_csv(_events(warehouse), options.location)


def export_masked(warehouse: Warehouse, options: Namespace) -> None:
    """Write the prepared events with masked identifiers, for analysts."""
    salt = options.salt_file.read_text().rstrip("\n")
    exports.export_masked(_events(warehouse), options.location, salt)


def score_purchases(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Train and save the purchase model, and score the sessions that it has not seen."""
    return propensity.train_and_score(
        _events(warehouse), options.train_before, options.model
    )


def report(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Answer a report from the stored tables."""
    subject = reports.Subject(warehouse, warehouse.clock(), options.bucket)
    return reports.REPORTS[options.name](subject)


def panel(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Read a panel of the latest dashboard refresh."""
    return dashboards.read_panel(warehouse, options.name)


def table(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Read the current rows of a table."""
    return warehouse[options.name].contents()


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write all rows to this new folder, as Parquet"
    )


def _add_bucket(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--bucket", default=bucket.EVENT_BUCKET, help="its name in the manifest"
    )


def _add_object_names(parser: ArgumentParser) -> None:
    _add_bucket(parser)
    parser.add_argument(
        "--prefix", default=bucket.KEY_PREFIX, help="of the keys; may be empty"
    )
    parser.add_argument(
        "--encoded", action="store_true", help="files are named by the key's hex"
    )


def _add_listing(parser: ArgumentParser) -> None:
    _add_object_names(parser)
    parser.add_argument(
        "--inventory", help="Parquet with object_key, bucket_name and etag"
    )


def _add_run_id(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-id", help="stored with each CSV row; by default made from the time"
    )


def _add_backfill(parser: ArgumentParser) -> None:
    parser.add_argument("--backfill-days", type=int, default=BACKFILL_DAYS)


def _add_batch_size(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--batch-size", type=int, help="most files or offsets per micro-batch"
    )


def _add_trigger(parser: ArgumentParser) -> None:
    parser.add_argument("--checkpoint", help="by default a folder in the warehouse")
    parser.add_argument(
        "--every", help="such as '30 seconds'; without it, catch up and stop"
    )


def _add_topic_args(
    parser: ArgumentParser, required: bool, needs_group: bool = False
) -> None:
    source = parser.add_mutually_exclusive_group(required=required)
    source.add_argument(
        "--kafka", metavar="SERVERS", help="the brokers to read the topic from"
    )
    source.add_argument("--messages", help="a Parquet archive of the topic")
    parser.add_argument("--topic", default="events")
    parser.add_argument(
        "--group", required=needs_group, help="the name of the consumer group"
    )
    parser.add_argument(
        "--partitions", type=int, default=0, help="how many the topic has"
    )
    parser.add_argument(
        "--client-option",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="footfall", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable, *shared: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.set_defaults(job=job)
        sub.add_argument(
            "--warehouse", required=True, help="the folder that holds the tables"
        )
        sub.add_argument(
            "--now", type=_moment, help="run as of this ISO time, by default in UTC"
        )
        for add_options in shared:
            add_options(sub)
        return sub

    command(import_raw).add_argument(
        "input", help="Parquet with the raw table's columns"
    )
    command(load_requests).add_argument("input", help="Parquet with the posted bodies")
    command(load_objects, _add_listing, _add_run_id).add_argument("objects")
    command(account_objects, _add_listing, _add_run_id, _add_output).add_argument(
        "objects"
    )
    command(
        watch_objects, _add_object_names, _add_trigger, _add_batch_size
    ).add_argument("objects")

    sub = command(stream, _add_trigger, _add_batch_size)
    sub.add_argument("name", choices=STREAMS)
    _add_topic_args(sub, required=True)

    sub = command(resume_group, _add_trigger, _add_batch_size)
    sub.add_argument(
        "--commits", help="Parquet with the offsets that were committed elsewhere"
    )
    sub.add_argument(
        "--start-offset",
        type=_setting,
        action="append",
        default=[],
        metavar="PARTITION=OFFSET",
    )
    _add_topic_args(sub, required=True, needs_group=True)

    sub = command(refresh_monitoring, _add_output)
    for name in ("request-log", "scrapes", "messages", "commits"):
        sub.add_argument(f"--{name}", required=True, metavar="PARQUET")
    sub.add_argument(
        "--group", required=True, help="the consumer group whose lag is shown"
    )
    sub.add_argument("--topic", default="events")
    sub.add_argument("--start", type=_moment, help="by default an hour before the end")
    sub.add_argument("--end", type=_moment, help="by default now")
    sub.add_argument(
        "--window", type=_seconds, default=monitoring.WINDOW_LENGTH, metavar="SECONDS"
    )

    sub = command(prepare_events)
    sub.add_argument(
        "--safety-lag", type=_seconds, default=prepare.SAFETY_LAG, metavar="SECONDS"
    )

    sub = command(fill_marts, _add_backfill)
    sub.add_argument(
        "--full-days-only", action="store_true", help="end the range yesterday"
    )
    sub.add_argument(
        "--without-robots", action="store_true", help="leave automated traffic out"
    )

    sub = command(recompute_late, _add_backfill)
    sub.add_argument(
        "--since", type=_moment, required=True, help="when the mart was last filled"
    )

    sub = command(run_all, _add_listing, _add_run_id, _add_batch_size)
    sub.add_argument("--requests", help="Parquet with the posted bodies")
    sub.add_argument("--objects", help="the folder of the bucket")
    _add_topic_args(sub, required=False)

    command(rebuild)
    command(refresh_dashboards)
    command(replay_invalid)
    command(sweep, _add_output).add_argument(
        "--days", type=int, default=retention.RETENTION.days
    )
    command(erase_users, _add_output).add_argument(
        "users", help="text with one user id per line"
    )
    command(read_out_test, _add_output).add_argument("--salt", required=True)
    command(export_csv).add_argument(
        "location", help="a folder that does not exist yet"
    )

    sub = command(compact)
    sub.add_argument("table", choices=compaction.COMPACTABLE_TABLES)
    sub.add_argument("--target-mib", type=int, default=TARGET_FILE_BYTES // 1024**2)

    sub = command(export_masked)
    sub.add_argument("location", help="a folder that does not exist yet")
    sub.add_argument(
        "--salt-file", type=Path, required=True, help="holds the secret salt"
    )

    sub = command(score_purchases, _add_output)
    sub.add_argument("--train-before", type=_moment, required=True)
    sub.add_argument("--model", required=True, help="a new folder to save the model in")

    command(report, _add_output, _add_bucket).add_argument(
        "name", choices=reports.REPORTS
    )
    command(panel, _add_output).add_argument("name", choices=dashboards.PANELS)
    command(table, _add_output).add_argument("name", choices=TABLE_NAMES)

    catalogue = queries.catalogue()
    sub = commands.add_parser(
        "query",
        help="Run a job or report on a dump, in scratch space.",
        epilog="\n".join(
            f"{name:32}{query.__doc__}" for name, query in catalogue.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    sub.set_defaults(job=None)
    sub.add_argument(
        "name", choices=catalogue, metavar="name", help="one of those listed below"
    )
    sub.add_argument("data_dir", help="a folder with one Parquet table per input")
    _add_output(sub)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = build_session()
    if options.job:
        result = options.job(_create_warehouse(spark, options), options)
    else:
        result = queries.find(options.name)(spark, options.data_dir)

    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    elif result is not None:
        print(result)
