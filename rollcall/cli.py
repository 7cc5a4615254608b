"""Run the jobs from the command line."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollcall.functions.payloads import Payload
from rollcall.functions.times import SECOND
from rollcall.plans import archive, bulk_load, user_groups
from rollcall.plans.index import discover_jobs
from rollcall.session import build_session
from rollcall.sinks.batches import SnapshotFolder
from rollcall.sinks.kafka import send
from rollcall.sources import broker, kafka
from rollcall.sources.files import read_parquet
from rollcall.sources.topics import Topic
from rollcall.streaming import user_groups as continuous
from rollcall.streaming.application import Application
from rollcall.streaming.backlog import start_replay
from rollcall.streaming.catch_up import GroupStore
from rollcall.streaming.operators import start_materialize
from rollcall.users import GROUPS_TOPIC, ID_LIST_FORMAT, ROSTER_FORMAT, USER_FORMAT

_TABLE_RULES = {
    "exclusive": user_groups.exclusive_groups,
    "composite": user_groups.composite_groups,
}
_STEPS = {
    "exclusive": continuous.exclusive_step,
    "unordered": continuous.unordered_step,
    "composite": continuous.composite_step,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.run(options)


def _run_groups(options: Namespace) -> None:
    """Replay both input topics into the table of groups."""
    paths = (options.lists, options.users, options.output)
    rule = _TABLE_RULES[options.rule]
    user_groups.run_table(build_session(), *paths, rule, strict=options.strict)


def _run_group_changes(options: Namespace) -> None:
    """Replay both input topics into the topic of group changes."""
    rules = {
        "exclusive": user_groups.exclusive_changes,
        "conflated": partial(
            user_groups.exclusive_changes, interval=options.commit_interval
        ),
        "composite": user_groups.composite_changes,
    }
    paths = (options.lists, options.users, options.output)
    user_groups.run_changes(
        build_session(), *paths, rules[options.rule], strict=options.strict
    )


def _run_stream(options: Namespace) -> None:
    """Follow both input topics and publish the groups as they change."""
    spark = build_session()
    app = _build_application(options)
    step = _STEPS[options.rule or ("unordered" if options.kafka else "exclusive")]
    lists = _read_topic_stream(spark, options, options.lists, ID_LIST_FORMAT)
    users = _read_topic_stream(spark, options, options.users, USER_FORMAT)
    send_to_kafka = partial(
        send,
        servers=options.kafka,
        topic=GROUPS_TOPIC,
        client=_parse_kafka_options(options),
    )
    forward = send_to_kafka if options.kafka else None
    continuous.start_user_groups(
        lists, users, options.output, app, step, forward
    ).awaitTermination()


def _run_catch_up(options: Namespace) -> None:
    """Apply the input that is new since the last run to a stored table of groups."""
    spark = build_session()
    lists = Topic.read(spark, options.lists, ID_LIST_FORMAT)
    users = Topic.read(spark, options.users, USER_FORMAT)
    GroupStore(spark, options.output, _STEPS[options.rule]).catch_up(
        lists, users, options.up_to
    )


def _run_materialize(options: Namespace) -> None:
    """Follow a topic of groups and keep a table of their current state."""
    rosters = _read_topic_stream(build_session(), options, options.topic, ROSTER_FORMAT)
    start_materialize(
        _build_application(options), rosters, options.output
    ).awaitTermination()


def _run_import(options: Namespace) -> None:
    """Load text files of key|value lines into a topic."""
    bulk_load.load_files(build_session(), options.files, options.topic, options.output)


def _run_export(options: Namespace) -> None:
    """Dump the history of some or all topics as text."""
    archive.export(_read_broker_log(build_session(), options), options.output)


def _run_compact(options: Namespace) -> None:
    """Shrink an archive of topics by their cleanup policies."""
    spark = build_session()
    configs = read_parquet(spark, options.configs, broker.CONFIG_SCHEMA)
    archive.compact(_read_broker_log(spark, options), configs, options.output)


def _run_repartition(options: Namespace) -> None:
    """Rewrite topics with plain keys and one partition count."""
    archive.repartition(
        _read_broker_log(build_session(), options), options.output, options.partitions
    )


def _run_replay(options: Namespace) -> None:
    """Deliver to every consumer the records that it has not read."""
    spark = build_session()
    commits = read_parquet(spark, options.commits, broker.COMMIT_SCHEMA)
    log = _read_broker_log(spark, options, streaming=True)
    start_replay(
        _build_application(options), log, commits, options.output
    ).awaitTermination()


def _run_report(options: Namespace) -> None:
    """Run a ready-made job on a data folder, and write or show its result."""
    job = discover_jobs()[options.name]
    spark = build_session()
    if not options.output:
        job(spark, options.data).show(truncate=60)
    elif "output_dir" in inspect.signature(job).parameters:
        job(spark, options.data, output_dir=options.output)
    else:
        SnapshotFolder(spark, options.output).replace(job(spark, options.data))


def _run_list(options: Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _build_application(options: Namespace) -> Application:
    return Application(
        options.state,
        options.application_id,
        options.commit_interval,
        options.until_caught_up,
        options.strict,
        options.max_batch_records,
    )


def _read_topic_stream(
    spark: SparkSession, options: Namespace, topic: str, payload_format: Payload
) -> Topic:
    if options.kafka:
        return kafka.as_topic(
            _read_kafka_rows(spark, options, [topic], streaming=True), payload_format
        )
    return Topic.read(spark, topic, payload_format, streaming=True)


def _read_broker_log(
    spark: SparkSession, options: Namespace, streaming: bool = False
) -> DataFrame:
    if options.kafka:
        return kafka.as_broker_log(
            _read_kafka_rows(spark, options, options.topic, streaming)
        )
    return broker.read_log(spark, options.log, options.topic, streaming=streaming)


def _read_kafka_rows(
    spark: SparkSession,
    options: Namespace,
    topics: Sequence[str] | None,
    streaming: bool,
) -> DataFrame:
    max_batch_records = options.max_batch_records if streaming else None
    reader_options = kafka.reader_options(
        options.kafka, topics, _parse_kafka_options(options), max_batch_records
    )
    return kafka.read_kafka(spark, reader_options, streaming)


def _parse_kafka_options(options: Namespace) -> dict[str, str]:
    return dict(setting.split("=", 1) for setting in options.kafka_option)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rollcall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_sets: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    groups_parser = add_command(
        "groups", _run_groups, _add_input_args, _add_output_arg, _add_strict_arg
    )
    groups_parser.add_argument("--rule", choices=_TABLE_RULES, default="exclusive")

    changes_parser = add_command(
        "group-changes",
        _run_group_changes,
        _add_input_args,
        _add_output_arg,
        _add_strict_arg,
        _add_commit_interval_arg,
    )
    changes_parser.add_argument(
        "--rule", choices=[*_TABLE_RULES, "conflated"], default="exclusive"
    )

    stream_parser = add_command(
        "stream",
        _run_stream,
        _add_input_args,
        _add_output_arg,
        _add_streaming_args,
        _add_kafka_args,
    )
    stream_parser.add_argument(
        "--rule", choices=_STEPS, help="default: exclusive; on Kafka, unordered"
    )

    catch_up_parser = add_command(
        "catch-up", _run_catch_up, _add_input_args, _add_output_arg
    )
    catch_up_parser.add_argument("--rule", choices=_TABLE_RULES, default="exclusive")
    catch_up_parser.add_argument(
        "--up-to", type=int, metavar="SEQ", help="leave later records for later"
    )

    materialize_parser = add_command(
        "materialize",
        _run_materialize,
        _add_output_arg,
        _add_streaming_args,
        _add_kafka_args,
    )
    materialize_parser.add_argument("--topic", required=True, help="topic of groups")

    import_parser = add_command("import", _run_import, _add_output_arg)
    import_parser.add_argument("--files", required=True, help="folder of text files")
    import_parser.add_argument(
        "--topic", required=True, help="name of the target topic"
    )

    add_command("export", _run_export, _add_broker_args, _add_output_arg)

    compact_parser = add_command(
        "compact", _run_compact, _add_broker_args, _add_output_arg
    )
    compact_parser.add_argument(
        "--configs", required=True, help="table of topic settings"
    )

    repartition_parser = add_command(
        "repartition", _run_repartition, _add_broker_args, _add_output_arg
    )
    repartition_parser.add_argument(
        "--partitions", type=int, default=archive.DEFAULT_PARTITION_COUNT
    )

    replay_parser = add_command(
        "replay", _run_replay, _add_broker_args, _add_output_arg, _add_streaming_args
    )
    replay_parser.add_argument(
        "--commits", required=True, help="table of the consumers' saved positions"
    )

    report_parser = add_command("report", _run_report)
    report_parser.add_argument(
        "name", choices=discover_jobs(), metavar="NAME", help="see the list command"
    )
    report_parser.add_argument("--data", required=True, help="data folder")
    report_parser.add_argument(
        "--output", help="folder to write to, instead of showing the first rows"
    )

    add_command("list", _run_list)
    return parser


def _add_input_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lists", required=True, help="topic of id lists, keyed by group"
    )
    parser.add_argument(
        "--users", required=True, help="topic of users, keyed by user id"
    )


def _add_output_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder to write to")


def _add_strict_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed payload"
    )


def _add_commit_interval_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--commit-interval", type=_parse_seconds, default=SECOND, metavar="SECONDS"
    )


def _add_streaming_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--state", required=True, help="folder for checkpoints and state"
    )
    parser.add_argument(
        "--application-id", default="default", help="a new id replays all input"
    )
    parser.add_argument(
        "--until-caught-up", action="store_true", help="stop at the input's end"
    )
    parser.add_argument(
        "--max-batch-records", type=int, help="work off a backlog in such batches"
    )
    _add_commit_interval_arg(parser)
    _add_strict_arg(parser)


def _add_kafka_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="topics are on Kafka, not in folders"
    )
    _add_kafka_client_args(parser)


def _add_kafka_client_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--kafka-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a client setting",
    )


def _add_broker_args(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--log", help="archive of broker records")
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="read from Kafka instead"
    )
    parser.add_argument(
        "--topic", action="append", help="a topic to include; all by default"
    )
    _add_kafka_client_args(parser)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
