"""Ingest volumes delivered as stacks, text or planes into one planes table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from voxelmill.operators.planes import unsigned_planes
from voxelmill.plans.layout import Output
from voxelmill.schema import DIST, IMAGE, PLANE_KEY, SHAPE_COLUMNS
from voxelmill.session import cached
from voxelmill.sinks.plain_table import write_table
from voxelmill.sinks.quarantine import get_rejected_files, get_rejected_planes
from voxelmill.sources.inventory import STACKS, TEXTS
from voxelmill.sources.plane_feed import check_planes, current_planes
from voxelmill.sources.stacks import check_stacks, paired, stack_planes
from voxelmill.sources.volume_text import check_texts, texts_to_planes


def ingest_planes(
    volumes: DataFrame,
    stack_files: DataFrame,
    text_files: DataFrame,
    deliveries: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Read each listed volume in its `delivery` format and store its planes as unsigned values (0..255)."""
    output = Output.new(volumes.sparkSession, output_folder)

    def filter_volumes(delivery: str) -> DataFrame:
        return volumes.where(col("delivery") == delivery)

    def with_delivery(planes: DataFrame, delivery: str) -> DataFrame:
        return planes.select(
            *PLANE_KEY, lit(delivery).alias("delivery"), *SHAPE_COLUMNS, "pixels"
        )

    plane_feed = check_planes(
        deliveries.where(col("channel").isin(IMAGE, DIST)), filter_volumes("planes")
    )
    with (
        paired(check_stacks(filter_volumes("stack"), stack_files)) as stacks,
        cached(check_texts(filter_volumes("text"), text_files)) as texts,
    ):
        duplicates = STACKS.duplicates(volumes, stack_files), TEXTS.duplicates(
            volumes, text_files
        )
        write_table(
            get_rejected_files(stacks, texts, *duplicates).union(
                get_rejected_planes(plane_feed)
            ),
            output.quarantine,
        )
        planes = unsigned_planes(
            with_delivery(stack_planes(stacks), "stack")
            .union(with_delivery(texts_to_planes(texts), "text"))
            .union(with_delivery(current_planes(plane_feed), "planes"))
        )
        return write_table(planes, output.planes)
