"""A small edge-case dataset. All data, including the corrupted text, is synthetic."""

import numpy as np
import pyarrow.parquet as pq

from tests.builders import (
    make_timestamp,
    make_volume_row,
    make_plane_row,
    make_random_cells,
    make_record_row,
    make_stack_file_row,
    table,
    tiff,
)

EARLY = make_timestamp(14, 23, 59)
LATE = make_timestamp(15)

VOLUME_TEXTS = [
    "10,20,30,40,50,60,70,-56,~~0,1,2,3,4,127,-128,9,",
    "1\r\n0,+20,0030,2\n55,,,~\n~0,-0,4,200",
    "1,2,3,4,5,6,7,8,~~0,0,9,9,9,",
    "1,2,3,4,junk,~~0,0,9,9,~~more",
    "1,2,3,4,~~0,0,9,9,~~",
    "1,2,3,4,~~",
    "1,2,3,4,~~,",
    "~~0,0,9,9,",
    "1,2,3,4,~~~~0,0,9,9,",
    "1,2,3,4,~~~0,0,9,9,",
    "1,2,3,4,",
    "1,,3,4,~~0,0,9,9,",
    ",2,3,4,~~0,0,9,9,",
    "1,2,3, 4,~~0,0,9,9,",
    "1,2,3,4,~~0,0,9,9 ",
    "1,2,3,\N{MINUS SIGN}4,~~0,0,9,9,",
    "256,-129,300,4,~~0,0,9,999,",
    "-2147483648,2147483647,00000000000003,4,~~0,0,9,9,",
    "1,2,3,2147483648,~~0,0,9,9,",
    "\r\n",
    "",
    None,
]

RECORD_TEXTS = [
    None,
    "",
    "x;y;z;value",
    "0;0;0",
    "0;;0;1",
    "0;0;0;1\r",
    "0;0;0;1\n",
    "0;0;0; 1",
    "0;0;0;2147483648",
]

REQUESTS = [
    ["in", "3", "1", "x", "a"],
    ["in", "5", "+2", "00", "a", "extra"],
    ["in", "1", "1", "1", "a"],
    [None, "-0", "1", "3", "../_a b/*"],
    ["in", "1", "1", "1", None],
    ["in", "1", "1", "1", ""],
    ["in", "-1", "1", "1", "b"],
    ["in", "1", None, "1", "b"],
    ["in", "1", "1", "1"],
    None,
]


def _get_received_time(index):
    return LATE if index % 2 else EARLY


def _build_voxel_tables(rng):
    """Build volumes that span tiles, are one voxel wide, lack a channel or plane, are uniform, or are uncatalogued."""
    shapes = {
        1: (35, 3, 18),
        -2: (1, 1, 4),
        2**40: (1, 5, 3),
        4: (5, 1, 3),
        5: (9, 10, 3),
        6: (3, 3, 3),
        7: (3, 3, 3),
    }
    shapes |= {8: (2, 2, 2), 9: (4, 4, 3)}
    image, dist = [], []
    for volume_id, shape in shapes.items():
        density = 0.9 if volume_id == 1 else 1
        brightness = make_random_cells(
            rng, shape, [-1] if volume_id == 8 else range(-128, 128), density
        )
        distances = make_random_cells(
            rng, shape, [2] if volume_id == 8 else [-128, -1, *range(7)], density
        )
        image += [
            (volume_id, *pos, value)
            for pos, value in brightness.items()
            if volume_id != 6 and pos[2] != 9
        ]
        dist += [
            (volume_id, *pos, value)
            for pos, value in distances.items()
            if volume_id != 7 and pos[2] != 4
        ]
    null_value_rows = [(4, 0, 0, 7, None), (10, 0, 0, 0, None)]
    catalogue_rows = [
        make_volume_row(volume_id, *shape[:2])
        for volume_id, shape in shapes.items()
        if volume_id != 9
    ]
    return (
        catalogue_rows,
        image + image[::3] + null_value_rows,
        dist + dist[::5] + null_value_rows,
    )


def _planes(rng):
    def make_pixels(channel):
        return rng.integers(
            *((-128, 128) if channel == "image" else (-1, 7)), 6
        ).tolist()

    z_indices_by_volume = {20: range(40), 21: (0, 1, 3), 22: (1, 2), 24: (0,)}
    valid_rows = [
        make_plane_row(
            volume_id,
            channel,
            z,
            make_pixels(channel),
            2,
            LATE if z % 5 == 3 else EARLY,
        )
        for volume_id, z_indices in z_indices_by_volume.items()
        for channel in ("image", "dist")
        for z in z_indices
    ]
    edge_case_rows = [
        make_plane_row(23, "image", 0, [-1] * 6),
        make_plane_row(20, "image", 10, make_pixels("image"), 3, LATE),
        make_plane_row(20, "image", 20, make_pixels("image"), 1, LATE),
        make_plane_row(20, "dist", 0, [2, 3, 2, 0, -5, 9], 5, LATE),
        make_plane_row(20, "dist", 0, None, 6, LATE),
        make_plane_row(20, "dist", 1, [1, 2, 3], 6),
        make_plane_row(20, "dist", 2, [1, 2, 3, 4, 5, None], 6),
    ]
    return [
        make_volume_row(volume_id, 3, 2, "planes") for volume_id in (20, 21, 22, 23)
    ], valid_rows + valid_rows[::4] + edge_case_rows


def _build_records(rng):
    texts = [
        (channel, f"{x - 1};+{y};0{z};{value}" + ";ok" * (x == 0))
        for channel, values in [
            ("image", range(-300, 300)),
            ("dist", [-256, -1, 0, 2, 4, 257]),
        ]
        * 2
        for (x, y, z), value in make_random_cells(
            rng, (3, 3, 2), values, density=0.7
        ).items()
    ] + [("dist", text) for text in RECORD_TEXTS]
    records = [
        make_record_row(
            index,
            channel,
            text,
            sent=make_timestamp(1, index % 3, 59) if index % 7 else None,
            received=_get_received_time(index),
        )
        for index, (channel, text) in enumerate(texts)
    ]
    return records[::-1] + records[::4]


def write_edge_case_data(spark, folder):
    rng = np.random.default_rng(0)
    voxel_volumes, image, dist = _build_voxel_tables(rng)
    plane_volumes, planes = _planes(rng)
    text_volumes = [
        make_volume_row(100 + index, 2, 2, "text")
        for index in range(len(VOLUME_TEXTS) + 1)
    ]
    stack_paths = [
        "30_image.tiff",
        "30_dist.tiff",
        "ö/030_image.tiff",
        "ö/030_dist.tiff",
    ]
    stacks = [make_stack_file_row(path, tiff([[[0, 9]]])) for path in stack_paths]
    tables = {
        "scan_volumes": [
            *voxel_volumes,
            *plane_volumes,
            *text_volumes,
            make_volume_row(30, 2, 1, "stack"),
        ],
        "stack_files": [
            *stacks,
            make_stack_file_row("31_image.tiff", None),
            make_stack_file_row("31_dist.tiff", b"?"),
        ],
        "volume_texts": [
            (f"{100 + index}_image.txt", _get_received_time(index), text)
            for index, text in enumerate(VOLUME_TEXTS)
        ],
        "scan_planes": planes,
        "voxel_records": _build_records(rng),
        "image_voxels": image,
        "dist_voxels": dist,
        "run_requests": list(enumerate(REQUESTS)),
    }
    for name, rows in tables.items():
        pq.write_table(table(spark, name, rows).toArrow(), f"{folder}/{name}.parquet")
