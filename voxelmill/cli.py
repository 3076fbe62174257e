"""Turn 3-D scans with traced fibres into labelled training data."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from voxelmill.functions.boxes import Box
from voxelmill.functions.frames import Frame
from voxelmill.functions.values import Mode
from voxelmill.learning import queries as learning_queries
from voxelmill.operators import queries as operator_queries
from voxelmill.operators.planes import signed_planes
from voxelmill.plans import conversion, ingest, launch, repair, training_set
from voxelmill.plans import queries as job_queries
from voxelmill.plans.compaction import DailyTrainingSet
from voxelmill.plans.refresh import SampleStore
from voxelmill.plans.resume import (
    ResumableConversion,
    ResumableFolders,
    ResumableJob,
    ResumableTrainingSet,
)
from voxelmill.plans.verification import verify_output
from voxelmill.plans.versions import VersionedTrainingSet
from voxelmill.reports import queries as report_queries
from voxelmill.schema import DIST, IMAGE
from voxelmill.session import build_session, materialize
from voxelmill.sinks.channel_tables import join_stored_channels, write_channel
from voxelmill.sinks.plain_table import write_table
from voxelmill.sources import queries as source_queries
from voxelmill.sources import stacks, volume_text
from voxelmill.sources.files import OK, read_stack_files, read_text_files
from voxelmill.sources.inventory import STACKS, TEXTS
from voxelmill.sources.tables import SCHEMAS, DataFolder
from voxelmill.streaming.files import StackConversionStream, TrainingSetStream
from voxelmill.streaming.folders import FolderStream
from voxelmill.streaming.planes import PlaneSampleStream, VolumeProgressStream
from voxelmill.streaming.records import ChannelJoinStream, LabelCountStream

QUERIES = {
    name: query
    for module in (
        source_queries,
        operator_queries,
        report_queries,
        job_queries,
        learning_queries,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Each streaming job, the table that it follows, and what it is opened with besides its output folder.
_STREAMS = {
    "convert-stacks": (StackConversionStream, "stack_files", ["volumes"]),
    "training-set": (TrainingSetStream, "volume_texts", ["volumes", "frame"]),
    "plane-samples": (PlaneSampleStream, "scan_planes", ["volumes", "frame"]),
    "volume-progress": (VolumeProgressStream, "scan_planes", ["volumes"]),
    "join-channels": (ChannelJoinStream, "voxel_records", ["spark"]),
    "label-counts": (LabelCountStream, "voxel_records", ["spark"]),
}


def _load_catalogue(
    spark: SparkSession, args: argparse.Namespace, of_stacks: bool
) -> DataFrame:
    if args.catalogue:
        return spark.read.schema(SCHEMAS["scan_volumes"]).parquet(args.catalogue)
    if of_stacks:
        derived = stacks.infer_catalogue(
            read_stack_files(spark, args.input), *args.shape
        )
    else:
        derived = volume_text.catalogue_from_names(
            read_text_files(spark, args.input), *args.shape
        )
    return materialize(derived, "catalogue")


def _resume_stream(
    job: ResumableJob, volumes: DataFrame, args: argparse.Namespace
) -> None:
    if args.every is None:
        job.run(volumes, args.input, split=args.split, least_waves=args.waves)
        return
    stream = FolderStream(
        job,
        lambda: _load_catalogue(job.spark, args, job.form is STACKS),
        args.input,
        split=args.split,
    )
    stream.start(stream.arrivals(), args.every)
    job.spark.streams.awaitAnyTermination()


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a folder of TIFF pairs to one text file per volume."""
    volumes = _load_catalogue(spark, args, of_stacks=True)
    if args.resume:
        _resume_stream(
            ResumableConversion(spark, args.output, args.mode), volumes, args
        )
    else:
        conversion.convert_stacks(
            volumes, args.input, args.output, args.mode, split=args.split
        )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build samples in eight orientations from a folder of volume text or TIFF pairs."""
    volumes = _load_catalogue(spark, args, args.stacks)
    frame = Frame(*args.size)
    if args.resume:
        job_type = (
            ResumableFolders if args.mode == Mode.COMPAT else ResumableTrainingSet
        )
        _resume_stream(
            job_type(spark, args.output, frame, STACKS if args.stacks else TEXTS),
            volumes,
            args,
        )
    else:
        build = (
            training_set.build_from_stacks
            if args.stacks
            else training_set.build_from_text
        )
        build(volumes, args.input, frame, args.output, args.mode, split=args.split)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the nine legacy text folders of each volume text file, and a manifest of them."""
    volumes = _load_catalogue(spark, args, of_stacks=False)
    frame = Frame(*args.size)
    if args.resume:
        _resume_stream(
            ResumableFolders(spark, args.output, frame, file_edge=args.file_edge),
            volumes,
            args,
        )
    else:
        training_set.publish_legacy_folders(
            volumes, args.input, frame, args.output, split=args.split
        )


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Hold a job's text files against the lengths and checksums in its manifest, and store each file's status."""
    verified = write_table(verify_output(spark, args.input), args.output)
    if faults := verified.where(col("file_status") != OK).count():
        raise SystemExit(
            f"Missing or damaged files: {faults}. They are listed in {args.output}"
        )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the whole planes of damaged volume text files, of any size, as well-formed files."""
    repair.repair_texts(
        _load_catalogue(spark, args, of_stacks=False), args.input, args.output
    )


def _profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build samples with one long vector along each axis from a data folder's planes."""
    data = DataFolder(spark, args.input)
    training_set.build_axis_profiles(
        data.volumes(), data.table("scan_planes"), Frame(*args.size), args.output
    )


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn folders of sample lines into a typed table."""
    training_set.reload_sample_text(spark, args.input, args.output)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a data folder's stacks, texts and planes into one planes table."""
    data = DataFolder(spark, args.input)
    ingest.ingest_planes(
        data.volumes(),
        *map(data.table, ("stack_files", "volume_texts", "scan_planes")),
        args.output,
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a planes table, such as the one from ingest, as one text file per volume."""
    conversion.export_planes(signed_planes(spark.read.parquet(args.input)), args.output)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a data folder's plane deliveries into stored planes and samples."""
    data = DataFolder(spark, args.input)
    store = SampleStore(spark, args.output, Frame(*args.size))
    store.refresh(store.planes.next_load(), data.table("scan_planes"), data.volumes())
    if args.compact:
        store.compact()


def _commit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Commit a data folder's plane deliveries as a version of a training set."""
    data = DataFolder(spark, args.input)
    store = VersionedTrainingSet(spark, args.output, Frame(*args.size))
    deliveries = data.table("scan_planes")
    if args.before is not None:
        deliveries = deliveries.where(col("received_at") < args.before)
    store.commit(args.version, deliveries, data.volumes())


def _checkout(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy one committed version of a training set out as a plain Parquet table."""
    write_table(
        VersionedTrainingSet(spark, args.input, Frame(*args.size)).read(args.version),
        args.output,
    )


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the samples of a data folder's voxels to a training set, as one load for each new day."""
    data = DataFolder(spark, args.input)
    store = DailyTrainingSet(spark, args.output, Frame(*args.size))
    store.add_days(
        data.voxels(), data.volumes().where(col("registered_at") < args.before)
    )
    if args.compact is not None:
        store.compact(args.compact)


def _box(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the samples in a box of positions out of a training set that daily has stored."""
    store = DailyTrainingSet(spark, args.input, Frame(*args.size))
    write_table(store.samples(Box(args.x, args.y, args.z)), args.output)


def _bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store one channel of a data folder's voxels in buckets, for join."""
    data = DataFolder(spark, args.input)
    write_channel(
        data.image() if args.channel == IMAGE else data.distances(),
        args.output,
        args.buckets,
    )


def _join(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label a bucketed image with a bucketed tracing, without a shuffle."""
    write_table(join_stored_channels(spark, args.input, args.tracing), args.output)


def _launch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run every sound request in a data folder and print what each wrote."""
    data = DataFolder(spark, args.input)
    report = launch.launch_runs(
        data.table("run_requests"), data.voxels(), data.volumes(), args.output
    )
    for run in report.orderBy("run_id").toLocalIterator():
        print(*(value for value in run if value is not None), sep="\t")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job on one of a data folder's tables, taking up the files added to it."""
    data, (job_type, table, needs) = DataFolder(spark, args.input), _STREAMS[args.name]
    available = {"spark": spark, "volumes": data.volumes(), "frame": Frame(*args.size)}
    job = job_type(folder=args.output, **{name: available[name] for name in needs})
    if args.every is None:
        job.catch_up(data.stream(table))
    else:
        job.start(data.stream(table), args.every)
        spark.streams.awaitAnyTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder and store its result as Parquet."""
    write_table(QUERIES[args.name](spark, args.input), args.output)


def _make_int_parser(least: int, most: int = 2**31 - 1) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if not least <= int(text) <= most:
            raise argparse.ArgumentTypeError(
                f"{text} is not between {least} and {most}"
            )
        return int(text)

    return integer


def _megabytes(text: str) -> int:
    return _make_int_parser(1, 1024)(text) << 20


def _start_of_day(text: str) -> datetime:
    return datetime.combine(date.fromisoformat(text), time(), UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voxelmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    size = {
        "nargs": 3,
        "type": _make_int_parser(0),
        "help": "neighbourhood size along x, y and z",
    }

    def add(
        handler: Callable, *, with_size: bool = False, names: dict | None = None
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(handler=handler)
        if names:
            command.add_argument(
                "name",
                choices=list(names),
                metavar="name",
                help="one of those listed below",
            )
            command.formatter_class = argparse.RawDescriptionHelpFormatter
            command.epilog = "\n".join(
                f"{name}\n    {item.__doc__.splitlines()[0]}"
                for name, item in names.items()
            )
        command.add_argument("input", help="folder to read")
        if with_size:
            command.add_argument("size", **size)
        command.add_argument("output", help="folder to write")
        return command

    convert = add(_convert)
    build = add(_build, with_size=True)
    publish = add(_publish, with_size=True)
    for command in (convert, build, publish):
        command.add_argument(
            "--split",
            action="store_true",
            help="share each input file among many tasks",
        )
        command.add_argument(
            "--resume",
            action="store_true",
            help="keep a record of finished volumes and skip them",
        )
        command.add_argument(
            "--waves",
            type=_make_int_parser(1),
            default=1,
            help="with --resume, the fewest parts to commit",
        )
        command.add_argument(
            "--every",
            help="with --resume, keep running and take up new files this often",
        )
    for command in (convert, build, publish, add(_repair)):
        volumes = command.add_mutually_exclusive_group()
        volumes.add_argument(
            "--catalogue",
            help="Parquet table of the expected volumes, with their shapes and paths",
        )
        volumes.add_argument(
            "--shape",
            nargs=2,
            type=_make_int_parser(1),
            default=(100, 100),
            help="width and height of all volumes (100 100)",
        )
    for command in (convert, build):
        command.add_argument(
            "--mode", type=Mode, choices=list(Mode), default=Mode.GEOMETRIC
        )
    publish.add_argument(
        "--file-edge",
        nargs=3,
        type=_make_int_parser(1),
        help="with --resume, one file per box of this size along x, y and z",
    )
    build.add_argument(
        "--stacks",
        action="store_true",
        help="the input holds TIFF pairs instead of volume text",
    )

    add(_verify)
    add(_profiles, with_size=True)
    add(_reload)
    add(_ingest)
    add(_export)
    add(_refresh, with_size=True).add_argument(
        "--compact", action="store_true", help="then merge all stored loads"
    )
    commit, checkout, daily, box = (
        add(handler, with_size=True) for handler in (_commit, _checkout, _daily, _box)
    )
    day = {"type": _start_of_day, "metavar": "YYYY-MM-DD"}
    today = str(datetime.now(UTC).date())
    commit.add_argument(
        "--version",
        type=_make_int_parser(1),
        required=True,
        help="its number; repeating one changes nothing",
    )
    commit.add_argument(
        "--before", **day, help="leave out what was received from this UTC day on"
    )
    checkout.add_argument("--version", type=_make_int_parser(1), required=True)
    daily.add_argument(
        "--before",
        **day,
        default=today,
        help="the first UTC day that is not complete (today)",
    )
    daily.add_argument(
        "--compact",
        type=_megabytes,
        metavar="MB",
        help="then rewrite all loads as files of this size",
    )
    for axis in Box._fields:
        box.add_argument(
            f"--{axis}", nargs=2, type=int, required=True, metavar=("LEAST", "GREATEST")
        )
    bucket = add(_bucket)
    bucket.add_argument("--channel", choices=(IMAGE, DIST), required=True)
    bucket.add_argument(
        "--buckets",
        type=_make_int_parser(1),
        required=True,
        help="the same for all channels to be joined",
    )
    add(_join).add_argument(
        "--tracing", required=True, help="folder of the bucketed distance channel"
    )
    add(_launch)
    stream = add(
        _stream, names={name: job_type for name, (job_type, _, _) in _STREAMS.items()}
    )
    stream.add_argument("--size", default=(3, 3, 3), **size)
    stream.add_argument(
        "--every",
        help="keep running and look for arrivals this often, for example '5 minutes'",
    )
    add(_query, names=QUERIES)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Check the command line, and only then start Spark and run the command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.handler is _publish and args.file_edge and not args.resume:
        parser.error("--file-edge needs --resume")
    if args.handler in (_convert, _build, _publish) and args.every and not args.resume:
        parser.error("--every needs --resume")
    try:
        args.handler(SparkSession.getActiveSession() or build_session(), args)
    except FileExistsError as error:
        parser.exit(1, f"{error}\n")
