"""CLI commands that start, stop and inspect streaming jobs."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from vaultpulse import schema
from vaultpulse.cli.commands import Commands, option
from vaultpulse.cli.output import OUTPUT_OPTIONS, deliver
from vaultpulse.functions.utc import MINUTE, time_bucket
from vaultpulse.operators.windows import window_length
from vaultpulse.plans.vaults.questions import (
    FailureRankingQuery,
    HoursQuartilesQuery,
    PooledHoursQuartilesQuery,
    TemperatureQuery,
)
from vaultpulse.sources.batch_table import open_table
from vaultpulse.sources.replay import Replay
from vaultpulse.sources.tables import stream_folder
from vaultpulse.sources.topics import EARLIEST, LATEST, Topic, group_key
from vaultpulse.streaming.ingestion.consumers import (
    DecodeJob,
    OffsetTrackingJob,
    compute_consumer_lag,
    topic_readings,
)
from vaultpulse.streaming.ingestion.exchange import RecordPublishJob, RecordDecodeJob
from vaultpulse.streaming.ingestion.late import LateReadingsJob
from vaultpulse.streaming.ingestion.posts import PostIngestJob
from vaultpulse.streaming.ingestion.publishing import (
    DedupJob,
    JsonJob,
    KafkaSinkJob,
    PrintJob,
)
from vaultpulse.streaming.job import (
    InOrderJob,
    StreamJob,
    request_stop,
    run_until_stopped,
)
from vaultpulse.streaming.progress import throughput
from vaultpulse.streaming.system import StreamingPipeline
from vaultpulse.streaming.tracking.failure_context import FailureContextJob
from vaultpulse.streaming.tracking.silence import InactivityJob
from vaultpulse.streaming.tracking.states import DiskStateJob, TemperatureStateJob
from vaultpulse.streaming.tracking.stretches import FailureBurstJob, OverheatJob
from vaultpulse.streaming.windows.active_disks import ActiveDisksJob
from vaultpulse.streaming.windows.delivery import export_results
from vaultpulse.streaming.windows.expiry import RankingExpiryJob, TemperatureExpiryJob
from vaultpulse.streaming.windows.jobs import WindowJob, window_job
from vaultpulse.streaming.windows.lateness import DivertJob, LatenessPolicy
from vaultpulse.streaming.windows.p_square import PSquareJob

log = logging.getLogger(__name__)
commands = Commands()

_QUERY_TYPES = {
    query_cls.name: query_cls
    for query_cls in (
        TemperatureQuery,
        FailureRankingQuery,
        HoursQuartilesQuery,
        PooledHoursQuartilesQuery,
    )
}
# Jobs that require only a readings stream and an output directory.
_STANDALONE_JOBS = {
    "temperature_at_expiry": TemperatureExpiryJob,
    "failure_ranking_at_expiry": RankingExpiryJob,
    "hours_p_square": PSquareJob,
    "active_disks": ActiveDisksJob,
    "late_readings": LateReadingsJob,
    "dedup": DedupJob,
    "json": JsonJob,
    "disk_state": DiskStateJob,
    "disk_silence": InactivityJob,
    "overheat_episodes": OverheatJob,
    "failure_bursts": FailureBurstJob,
    "failure_context": FailureContextJob,
}
JOB_NAMES = (
    "system",
    "ingest",
    "decode",
    "positions",
    "exchange",
    *_QUERY_TYPES,
    "temperature_state",
    *_STANDALONE_JOBS,
)


def _parse_start_position(text: str) -> str | datetime:
    return text if text in (EARLIEST, LATEST) else datetime.fromisoformat(text)


FOLDER = option(
    "folder", "where jobs keep their results and checkpoints; a job resumes from it"
)
BROKERS = (
    option("--brokers", "Kafka servers; the source is then the name of a topic"),
    option(
        "--kafka",
        "an option of the Kafka connector",
        nargs=2,
        action="append",
        metavar=("KEY", "VALUE"),
    ),
)
GROUP_OPTION = option(
    "--group",
    "a consumer group, with a subfolder of its own; by default each job is its own group",
)
JOB_OPTIONS = (
    option("job", ", ".join(JOB_NAMES), choices=JOB_NAMES, metavar="job"),
    option(
        "source",
        "a folder of Parquet files: of posts for 'system' and 'ingest', else of readings or messages",
    ),
    FOLDER,
    option(
        "--topic", "the source holds the CSV messages of a topic", action="store_true"
    ),
    *BROKERS,
    GROUP_OPTION,
    option(
        "--start",
        "where a new group begins: earliest, latest or a time",
        type=_parse_start_position,
        default=EARLIEST,
    ),
    option(
        "--sizes", "the window sizes of a question, such as 30m 1d global", nargs="+"
    ),
    option(
        "--lateness",
        "divert readings that come this long after their window, such as 2d",
        type=window_length,
    ),
    option(
        "--disorder",
        "how far a batch may go back in arrival time, such as 1m",
        type=window_length,
    ),
    option("--archive", "the stored history from which temperature_state begins"),
)


def _group_folder(folder: str, group: str | None) -> str:
    return (
        folder if group is None else f"{folder.rstrip('/')}/groups/{group_key(group)}"
    )


@dataclass(frozen=True)
class JobRequest:
    """Job and source configuration parsed from the command line."""

    spark: SparkSession
    job: str
    source: str
    folder: str
    topic: bool
    brokers: str | None
    kafka: list[list[str]] | None
    group: str | None
    start: str | datetime
    sizes: list[str] | None
    lateness: int | None
    disorder: int | None
    archive: str | None

    @property
    def home(self) -> str:
        """Directory that isolates this consumer group's offsets, checkpoints and results from other groups."""
        return _group_folder(self.folder, self.group)

    def make_jobs(self) -> list[StreamJob]:
        """Build the jobs to run in dependency order, upstream first."""
        if self.job in _QUERY_TYPES:
            vault_query = (
                _QUERY_TYPES[self.job](self.sizes)
                if self.sizes
                else _QUERY_TYPES[self.job]()
            )
            if self.lateness is None:
                return [window_job(vault_query, self.readings(), self.home)]
            lateness_policy = LatenessPolicy(
                self.lateness, disorder=self.disorder or LatenessPolicy.disorder
            )
            divert_job = DivertJob(
                vault_query, self.readings("-divert"), self.home, lateness_policy
            )
            return [
                divert_job,
                window_job(vault_query, self.readings(), self.home, lateness_policy),
            ]
        if self.sizes or self.lateness:
            raise ValueError(
                f"--sizes and --lateness apply only to {', '.join(_QUERY_TYPES)}"
            )
        match self.job:
            case "system":
                return StreamingPipeline(
                    self._files(schema.POST_SCHEMA), self.home
                ).jobs
            case "ingest":
                return [PostIngestJob(self._files(schema.POST_SCHEMA), self.home)]
            case "decode":
                return [DecodeJob(self.spark, self._topic(), self.home)]
            case "positions":
                return [OffsetTrackingJob(self.spark, self._topic(), self.folder)]
            case "exchange":
                publish_job = RecordPublishJob(self.readings(), self.home)
                return [publish_job, RecordDecodeJob(publish_job.payloads(), self.home)]
            case "temperature_state":
                job = TemperatureStateJob(self.readings(), self.home)
                return [
                    (
                        job.seed(open_table(self.spark, self.archive))
                        if self.archive
                        else job
                    )
                ]
        job = _STANDALONE_JOBS[self.job](self.readings(), self.home)
        if self.disorder and isinstance(job, InOrderJob):
            job.disorder = self.disorder
        return [job]

    def readings(self, group_suffix: str = "") -> DataFrame:
        """Return the readings stream. Helper jobs pass `group_suffix` because streams must not share a consumer group."""
        if self.job in ("system", "ingest"):
            raise ValueError(f"{self.job} reads posts, not readings")
        if self.topic or self.brokers or self.job in ("decode", "positions"):
            return topic_readings(self.spark, self._topic(group_suffix), self.home)
        return self._files(schema.DELIVERED_READING_SCHEMA)

    def _topic(self, group_suffix: str = "") -> Topic:
        group = self.group or "-".join([Topic.group, self.job, *(self.sizes or ())])
        return Topic(
            self.source,
            self.brokers,
            group + group_suffix,
            self.start,
            dict(self.kafka or ()),
        )

    def _files(self, ddl: str) -> DataFrame:
        return stream_folder(self.spark, self.source, ddl, nested=True)


def _attach_publishers(
    jobs: list[StreamJob], topic_factory: Callable[[str], Topic]
) -> list[StreamJob]:
    """Set the output topic on each window job, and return Kafka sink jobs for the ingest and JSON jobs."""
    window_jobs = [job for job in jobs if isinstance(job, WindowJob)]
    producer_jobs = [job for job in jobs if isinstance(job, PostIngestJob | JsonJob)]
    if not window_jobs and not producer_jobs:
        raise ValueError(f"{jobs[0].name} has nothing to forward")
    for job in window_jobs:
        job.topic = topic_factory(job.question.channel)
    return [
        KafkaSinkJob(job.payloads(), job.folder, topic_factory(job.channel))
        for job in producer_jobs
    ]


@commands(
    *JOB_OPTIONS,
    option("--interval", "the time from one batch to the next", default="10 seconds"),
    option("--once", "process the input at hand, and end", action="store_true"),
    option(
        "--show",
        "also print these columns or SQL expressions of the readings",
        nargs="+",
        metavar="COLUMN",
    ),
    option(
        "--forward",
        "also send messages and answers to Kafka topics named like their channels",
        metavar="BROKERS",
    ),
)
def start(
    spark: SparkSession,
    interval: str,
    once: bool,
    show: list[str] | None,
    forward: str | None,
    **named,
) -> None:
    """Run a streaming job until it is stopped."""
    request = JobRequest(spark, **named)
    jobs = request.make_jobs()
    if show:
        jobs.append(
            PrintJob(
                f"show_{jobs[0].name}",
                request.readings("-show").selectExpr(*show),
                request.home,
            )
        )
    if forward:
        jobs += _attach_publishers(
            jobs, partial(Topic, brokers=forward, options=dict(request.kafka or ()))
        )
    if once:
        for job in jobs:
            job.catch_up()
    else:
        run_until_stopped(jobs, interval, request.folder)


@commands(FOLDER)
def stop(spark: SparkSession, folder: str) -> None:
    """Stop the jobs running in a directory, regardless of which process started them."""
    request_stop(spark, folder)


@commands(*JOB_OPTIONS, *OUTPUT_OPTIONS)
def results(spark: SparkSession, save: str | None, rows: int, **named) -> None:
    """Print or save a job's current results. Takes the same job arguments as 'start'."""
    for job in JobRequest(spark, **named).make_jobs():
        log.info("results of %s", job.name)
        deliver(job.results(), save and f"{save}/{job.name}", rows)


@commands(
    FOLDER,
    option("out", "the folder that gets a subfolder for each question and window size"),
    GROUP_OPTION,
)
def deliver_csv(spark: SparkSession, folder: str, out: str, group: str | None) -> None:
    """Export the current results of the three vault queries as plain CSV, overwriting any previous export."""
    exported_df = export_results(spark, _group_folder(folder, group), out.rstrip("/"))
    exported_df.groupBy("question", "window_size").count().orderBy(
        "question", "window_size"
    ).show()


@commands(FOLDER, GROUP_OPTION, *OUTPUT_OPTIONS)
def report(
    spark: SparkSession, folder: str, group: str | None, save: str | None, rows: int
) -> None:
    """Report throughput and latency for the jobs in a directory: overall, then per batch, latest first."""
    deliver(
        throughput(spark, _group_folder(folder, group)).orderBy(
            desc_nulls_first("batch"), "job"
        ),
        save,
        rows,
    )


@commands(
    option("source", "a folder of Parquet files of messages"),
    option("folder", "where the job 'positions' has run for the groups"),
    option("groups", "the consumer groups", nargs="+"),
    *BROKERS,
    *OUTPUT_OPTIONS,
)
def lag(
    spark: SparkSession,
    source: str,
    folder: str,
    groups: list[str],
    save: str | None,
    rows: int,
    **kafka,
) -> None:
    """Report consumer lag per group and partition."""
    topic = Topic(source, kafka["brokers"], options=dict(kafka["kafka"] or ()))
    deliver(
        compute_consumer_lag(spark, topic, folder, groups).orderBy(
            "group_id", "partition_no"
        ),
        save,
        rows,
    )


@commands(
    option("readings", "Parquet with the columns of disk_readings"),
    option("out", "the readings appear in its folder inbox"),
    option(
        "--by", "the time to order by", choices=("date", "ingest_ts"), default="date"
    ),
    option("--slices", "the number of deliveries", type=int, default=24),
    option("--pause", "the seconds between deliveries", type=float, default=1.0),
)
def replay(
    spark: SparkSession, readings: str, out: str, by: str, slices: int, pause: float
) -> None:
    """Replay stored readings in time-ordered slices into a source directory for streaming jobs."""
    replayer = Replay.in_equal_slices(
        open_table(spark, readings), time_bucket(by, MINUTE), out, slices
    )
    for slice_no in replayer.deliveries():
        log.info("delivered slice %d to %s", slice_no, replayer.inbox)
        time.sleep(pause)
