"""Builders for small test inputs. All volumes, files and records created by the tests are synthetic."""

import struct
import zlib
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxelmill.sources.tables import SCHEMAS

VOXEL_SCHEMA = "volume_id bigint, channel string, x int, y int, z int, value int"


def table(spark, schema, rows):
    """Create a DataFrame from tuples. `schema` is a DDL string or a table name in `SCHEMAS`."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_timestamp(day, hour=0, minute=0):
    return datetime(2025, 3, day, hour, minute, tzinfo=UTC)


def cells(array):
    """Convert an array indexed [z, y, x] to {(x, y, z): value}."""
    return {(x, y, z): int(value) for (z, y, x), value in np.ndenumerate(array)}


def make_random_cells(rng, shape, values=range(256), density=1.0):
    """Generate a volume of shape (x_dim, y_dim, z_dim) in which each cell is present with probability `density`."""
    dense_volume = cells(rng.choice(values, size=shape[::-1]))
    return {
        position: value
        for position, value in dense_volume.items()
        if rng.random() < density
    }


def make_voxel_rows(volume_id, image=(), dist=()):
    channels = {"image": dict(image), "dist": dict(dist)}
    return [
        (volume_id, name, *pos, value)
        for name, channel in channels.items()
        for pos, value in channel.items()
    ]


def voxels(spark, image=(), dist=(), volume_id=1):
    return table(spark, VOXEL_SCHEMA, make_voxel_rows(volume_id, image, dist))


def planes(spark, image, dist, volume_id=1):
    """Create a planes DataFrame from two {z: 2-D byte array} channels, storing pixels as signed values."""
    rows = [
        (
            volume_id,
            channel,
            z,
            *np.shape(pixels)[::-1],
            np.asarray(pixels).astype(np.int8).ravel().tolist(),
        )
        for channel, stack in {"image": image, "dist": dist}.items()
        for z, pixels in stack.items()
    ]
    return table(
        spark,
        "volume_id bigint, channel string, z int, x_dim int, y_dim int, pixels array<int>",
        rows,
    )


def planes_to_cells(stack):
    """Convert {z: 2-D array} to {(x, y, z): value}."""
    return {
        (x, y, z): int(value)
        for z, pixels in stack.items()
        for (y, x), value in np.ndenumerate(pixels)
    }


def make_volume_row(volume_id, x_dim, y_dim, delivery="voxels"):
    stack_paths = [
        f"{volume_id}_{channel}.tiff" if delivery == "stack" else None
        for channel in ("image", "dist")
    ]
    return (
        volume_id,
        delivery,
        x_dim,
        y_dim,
        *stack_paths,
        f"{volume_id}_image.txt" if delivery == "text" else None,
        make_timestamp(1),
    )


def catalogue(spark, shapes, delivery="voxels"):
    """Create a catalogue DataFrame from {volume_id: (x_dim, y_dim)}."""
    return table(
        spark,
        "scan_volumes",
        [
            make_volume_row(volume_id, *shape, delivery)
            for volume_id, shape in shapes.items()
        ],
    )


def make_plane_row(
    volume_id, channel, z, pixels, revision=1, received=make_timestamp(1)
):
    return volume_id, channel, z, revision, pixels, None, received


def make_record_row(
    record_id,
    channel,
    text,
    volume_id=1,
    sent=make_timestamp(1),
    received=make_timestamp(2),
):
    return record_id, volume_id, channel, text, sent, received


def make_stack_file_row(path, content, modified=make_timestamp(1)):
    return path, modified, len(content or b""), content


def make_volume_text(image, dist):
    """Serialize two byte arrays to the volume text format."""
    signed_channels = (
        np.asarray(channel).astype(np.int8).ravel() for channel in (image, dist)
    )
    return "~~".join(
        "".join(f"{value}," for value in channel) for channel in signed_channels
    )


def write_files(folder, contents):
    """Write {relative path: text or bytes} under `folder` and return the folder's path."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def tiff(pages, byte_order="<", rows_per_strip=None, deflate=False, tags=None):
    """Encode a greyscale TIFF with one page per 2-D array. `tags` overrides tag values on every page."""
    content = bytearray(
        (b"II" if byte_order == "<" else b"MM") + struct.pack(f"{byte_order}HI", 42, 0)
    )
    ifd_pointer_offset = 4
    for page in (np.asarray(page).astype(np.uint8) for page in pages):
        height, width = page.shape
        strip_height = rows_per_strip or height
        strip_offsets, strip_byte_counts = [], []
        for row in range(0, height, strip_height):
            strip = page[row : row + strip_height].tobytes()
            strip_offsets.append(len(content))
            content += zlib.compress(strip) if deflate else strip
            strip_byte_counts.append(len(content) - strip_offsets[-1])
        fields = {
            256: [width],
            257: [height],
            258: [8],
            259: [8 if deflate else 1],
            262: [1],
        }
        fields |= {
            273: strip_offsets,
            277: [1],
            278: [strip_height],
            279: strip_byte_counts,
            **(tags or {}),
        }
        entries = b""
        for tag, values in sorted(fields.items()):
            data = struct.pack(f"{byte_order}{len(values)}I", *values)
            if len(values) > 1:
                data, content = (
                    struct.pack(f"{byte_order}I", len(content)),
                    content + data,
                )
            entries += struct.pack(f"{byte_order}HHI", tag, 4, len(values)) + data
        struct.pack_into(f"{byte_order}I", content, ifd_pointer_offset, len(content))
        content += struct.pack(f"{byte_order}H", len(fields)) + entries + bytes(4)
        ifd_pointer_offset = len(content) - 4
    return bytes(content)
