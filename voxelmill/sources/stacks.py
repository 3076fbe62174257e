"""Read image stacks: multi-page files named `<number>_image.tiff` and `<number>_dist.tiff`, one page per plane."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    length,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    startswith,
    struct,
    when,
)

from voxelmill.functions.values import Mode
from voxelmill.operators.catalogue import broadcast_if_small
from voxelmill.operators.voxels import in_channel
from voxelmill.schema import DIST, IMAGE, PLANE_KEY, SHAPE_COLUMNS
from voxelmill.session import cached
from voxelmill.sources.files import MISSING_OR_EMPTY, OK, join_files, extract_volume_id
from voxelmill.sources.tiff import UnreadableImage, read_tiff

UNSUPPORTED_FORMAT = "unsupported_format"
SHAPE_MISMATCH = "shape_mismatch"
PARTNER_REJECTED = "partner_rejected"

FILE_SUFFIX_PATTERN = rf"({IMAGE}|{DIST})\.tiff"

# Magic bytes of common image formats.
_SIGNATURES = {
    b"II*\0": "tiff",
    b"MM\0*": "tiff",
    b"\x89PNG": "png",
    b"GIF8": "gif",
    b"\xff\xd8\xff": "jpeg",
}


def list_volumes(files: DataFrame) -> DataFrame:
    """List non-empty files that match the stack naming convention, parsing volume_id and channel from the name."""
    path = col("path")
    return files.select(
        "path",
        extract_volume_id(path, FILE_SUFFIX_PATTERN).alias("volume_id"),
        regexp_extract(path, rf"{FILE_SUFFIX_PATTERN}\z", 1).alias("channel"),
        "length",
        "modified_at",
    ).where(col("volume_id").isNotNull() & (col("length") > 0))


def pair_volumes(files: DataFrame) -> DataFrame:
    """Return one row per brightness stack that has a matching distance stack in the same folder."""
    stem = regexp_replace("path", rf"{FILE_SUFFIX_PATTERN}\z", "")
    return (
        list_volumes(files)
        .groupBy("volume_id", stem)
        .agg(
            F.max(when(in_channel(IMAGE), col("path"))).alias("image_path"),
            F.max(when(in_channel(DIST), col("path"))).alias("dist_path"),
            F.sum("length").alias("total_length"),
            F.max("modified_at").alias("ready_at"),
        )
        .dropna(subset=["image_path", "dist_path"])
        .select("image_path", "dist_path", "volume_id", "total_length", "ready_at")
    )


def infer_catalogue(files: DataFrame, x_dim: int, y_dim: int) -> DataFrame:
    """Infer a catalogue from file names for a folder that does not have one.

    If several files share a volume ID, the shortest path is used. Jobs quarantine the others as `duplicate_number`.
    """
    stem = regexp_replace("path", rf"{FILE_SUFFIX_PATTERN}\z", "")
    stems = (
        list_volumes(files)
        .groupBy("volume_id")
        .agg(min_by(stem, struct(length(stem), stem)).alias("stem"))
    )
    return stems.select(
        "volume_id",
        lit(x_dim).alias("x_dim"),
        lit(y_dim).alias("y_dim"),
        *(
            concat("stem", lit(f"{channel}.tiff")).alias(f"{channel}_path")
            for channel in (IMAGE, DIST)
        ),
    )


def list_expected_stacks(volumes: DataFrame) -> DataFrame:
    """Return one row per stack file listed in the catalogue."""
    path_map = create_map(lit(IMAGE), "image_path", lit(DIST), "dist_path")
    return volumes.select(
        "volume_id", *SHAPE_COLUMNS, explode(path_map).alias("channel", "path")
    ).dropna(subset="path")


def _decode(
    content: bytes | None, x_dim: int, y_dim: int, mode: Mode, any_encoding: bool
) -> tuple:
    """Decode one file and return (status, page_count, pages)."""
    if not content:
        return MISSING_OR_EMPTY, None, None
    try:
        pages = read_tiff(content, any_encoding)
    except UnreadableImage:
        return UNSUPPORTED_FORMAT, None, None
    planes = [page_to_plane(page, x_dim, y_dim, mode) for page in pages]
    if any(plane is None for plane in planes):
        return SHAPE_MISMATCH, len(pages), None
    return OK, len(pages), planes


def page_to_plane(
    page: np.ndarray, x_dim: int, y_dim: int, mode: Mode
) -> np.ndarray | None:
    """Flatten a decoded page into a plane of signed bytes, or return None if its shape is invalid for `mode`."""
    has_valid_shape = (
        page.size >= x_dim * y_dim
        if mode == Mode.COMPAT
        else page.shape == (y_dim, x_dim, 1)
    )
    return page.ravel()[: x_dim * y_dim].view(np.int8) if has_valid_shape else None


def decode_stacks(
    stacks: DataFrame, mode: Mode = Mode.GEOMETRIC, any_encoding: bool = False
) -> DataFrame:
    """Replace each row's `content` with its `status`, `page_count` and, if valid, its `pages` as signed bytes.

    Pages must be x_dim wide and y_dim high. Compat mode accepts any page with enough bytes and truncates
    the excess. Invalid content never fails the job.
    """
    result_type = pa.struct(
        [
            ("status", pa.string()),
            ("page_count", pa.int32()),
            ("pages", pa.list_(pa.list_(pa.int8()))),
        ]
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Files can be much larger once decompressed, so yield each one before decoding the next.
        for batch in batches:
            passthrough = batch.drop_columns("content")
            for row_index, fields in enumerate(
                zip(batch["content"], batch["x_dim"], batch["y_dim"])
            ):
                decoded = _decode(
                    *(field.as_py() for field in fields), mode, any_encoding
                )
                yield passthrough.slice(row_index, 1).append_column(
                    "decoded", pa.array([decoded], result_type)
                )

    metadata = stacks.drop("content")
    schema = f"{metadata.schema.toDDL()}, decoded struct<status: string, page_count: int, pages: array<array<tinyint>>>"
    return stacks.mapInArrow(decode_partition, schema).select(
        *metadata.columns, "decoded.*"
    )


def _join_expected_contents(volumes: DataFrame, files: DataFrame) -> DataFrame:
    return join_files(list_expected_stacks(volumes), files.select("path", "content"))


def check_stacks(
    volumes: DataFrame, files: DataFrame, mode: Mode = Mode.GEOMETRIC
) -> DataFrame:
    """Run `decode_stacks` on every file listed in the catalogue, including missing files."""
    return decode_stacks(_join_expected_contents(volumes, files), mode)


def read_any_format(volumes: DataFrame, files: DataFrame) -> DataFrame:
    """Return the detected `format` of every file in the catalogue, with its planes or a failure `status`.

    All 8-bit TIFF encodings supported by `read_tiff` are decoded in compat mode, with colour samples interleaved. A
    file without planes produces one row with a null z. Recognized non-TIFF formats get the status `no_decoder`.
    """
    format_matches = (
        when(startswith("content", lit(magic)), name)
        for magic, name in _SIGNATURES.items()
    )
    with_format = _join_expected_contents(volumes, files).withColumn(
        "format", coalesce(*format_matches)
    )
    decoded = decode_stacks(with_format, Mode.COMPAT, any_encoding=True)
    status = (
        when(col("format") != "tiff", "no_decoder")
        .otherwise(col("status"))
        .alias("status")
    )
    pages = decoded.select("*", posexplode_outer("pages").alias("z", "pixels"))
    depth = col("page_count").alias("z_dim")
    pixels = col("pixels").cast("array<int>")
    return pages.select(
        *PLANE_KEY, *SHAPE_COLUMNS, depth, pixels, "path", "format", status
    )


@contextmanager
def paired(checked: DataFrame) -> Iterator[DataFrame]:
    """Cache `checked` within the context so it is decoded once, and reject valid files without a valid counterpart.

    Pairs are validated using statuses alone to avoid shuffling the decoded pages.
    """
    is_valid = col("status") == OK
    with cached(checked) as decoded:
        pair_flags = (
            decoded.where(is_valid)
            .groupBy("volume_id")
            .agg((count("*") < 2).alias("alone"))
        )
        with cached(pair_flags.where("alone")) as unpaired:
            status = when(is_valid & col("alone"), PARTNER_REJECTED).otherwise(
                col("status")
            )
            yield decoded.join(
                broadcast_if_small(unpaired), "volume_id", "left"
            ).withColumn("status", status)


def stack_planes(checked: DataFrame) -> DataFrame:
    """Explode each valid stack into one plane of signed bytes per page."""
    pages = checked.where(col("status") == OK).select(
        "*", posexplode("pages").alias("z", "pixels")
    )
    return pages.select(
        *PLANE_KEY,
        *SHAPE_COLUMNS,
        col("page_count").alias("z_dim"),
        col("pixels").cast("array<int>"),
    )
