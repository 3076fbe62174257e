"""Tests for frames, orientations, labels, integer parsing and bounds checks."""

import itertools
import re

import pytest
from pyspark.sql.functions import col, count_if, explode, from_json, lit

from tests import brute_force
from tests.builders import table
from tests.compare import rows
from voxelmill import Frame, Mode
from voxelmill.functions import grid
from voxelmill.functions.formats import format_sample_line
from voxelmill.functions.labels import is_labelled, distance_to_label
from voxelmill.functions.orientations import orientation_array
from voxelmill.functions.values import integer_pattern, parse_int, signed, unsigned


@pytest.mark.parametrize("size", [(3, 3, 3), (5, 3, 1), (1, 1, 1), (4, 0, 2)])
def test_frame_offsets_are_sorted_with_centre_last(size):
    assert Frame(*size).offsets == brute_force.get_frame_cells((0, 0, 0), size)
    assert Frame(*size).cell_count == len(Frame(*size).offsets)


def test_even_frame_size_rounds_up_to_odd():
    assert Frame(0, 2, 4).offsets == Frame(1, 3, 5).offsets


def test_rejects_negative_frame_size():
    with pytest.raises(ValueError, match="negative"):
        Frame(3, -1, 3)


def test_maps_distances_to_labels(spark):
    distances = table(
        spark, "d int", [(d,) for d in (None, -128, -1, 0, 1, 2, 3, 4, 255)]
    )
    assert rows(distances, "d", distance_to_label(col("d")), is_labelled(col("d"))) == [
        (None, None, None),
        (-128, "unknown", False),
        (-1, "unknown", False),
        (0, "foreground", True),
        (1, "foreground", True),
        (2, "unknown", False),
        (3, "unknown", False),
        (4, "background", True),
        (255, "background", True),
    ]


def test_signed_and_unsigned_byte_conversions_round_trip(spark):
    byte = col("id")
    expected = [(value, value - 256 * (value > 127), value) for value in range(256)]
    assert (
        rows(spark.range(256), byte, signed(byte), unsigned(signed(byte))) == expected
    )


def test_formats_sample_lines_with_any_vector_length(spark):
    schema = "x int, y int, z int, brightness int, label string, neighbours array<int>"
    samples = table(
        spark,
        schema,
        [(x, -2, 3, -4, "background", [-128, 0, 2**31 - 1][:x]) for x in (0, 1, 3)],
    )
    assert rows(samples.select(format_sample_line().alias("line"))) == [
        ("((0,-2,3),(-4,background,List()))",),
        ("((1,-2,3),(-4,background,List(-128)))",),
        ("((3,-2,3),(-4,background,List(-128, 0, 2147483647)))",),
    ]


def test_parse_int_accepts_only_plain_32_bit_integers(spark):
    valid_cases = {
        "7": 7,
        "+7": 7,
        "-0": 0,
        "0047": 47,
        "0" * 30 + "5": 5,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
    }
    invalid_cases = [
        None,
        "",
        "+",
        " 7",
        "7 ",
        "7\n",
        "7\r",
        "7.0",
        "1e2",
        "--7",
        "\N{MINUS SIGN}7",
        "٧",
        "2147483648",
    ]
    texts = table(
        spark, "text string", [(text,) for text in [*valid_cases, *invalid_cases]]
    )
    assert dict(
        rows(texts, "text", parse_int(col("text")))
    ) == valid_cases | dict.fromkeys(invalid_cases)


@pytest.mark.parametrize(("least", "most"), [(-128, 255), (-(2**31), 2**31 - 1)])
def test_integer_pattern_has_exact_bounds(least, most):
    pattern = re.compile(integer_pattern(least, most))
    offsets = [
        multiple * 10**power for multiple in range(-30, 31) for power in range(11)
    ]
    for number in {base + offset for base in (least, 0, most) for offset in offsets}:
        for text in (
            f"{number}",
            f"{number:+}",
            f"{number:04}",
            f"{number:+011}",
            f"{number:030}",
        ):
            assert bool(pattern.fullmatch(text)) == (least <= number <= most), text


@pytest.mark.parametrize("mode", list(Mode))
def test_oriented_positions_match_array_transforms_and_round_trip(spark, mode):
    padding = int(mode == Mode.COMPAT)
    mappings = brute_force.build_position_mappings(4 + padding, 3 + padding)
    expected = sorted(
        (variant, *source, *target, *source)
        for variant, mapping in mappings
        for source, target in mapping.items()
    )

    position_rows = [
        (x, y, 4, 3) for x in range(4 + padding) for y in range(3 + padding)
    ]
    positions = table(spark, "x int, y int, x_dim int, y_dim int", position_rows)
    oriented = positions.withColumn("o", explode(orientation_array()))
    oriented_xy = grid.oriented_position(col("o"), col("x"), col("y"), mode)
    assert (
        rows(
            oriented,
            "o.variant",
            "x",
            "y",
            *oriented_xy,
            *grid.source_position(col("o"), *oriented_xy, mode),
        )
        == expected
    )


@pytest.mark.parametrize("mode", list(Mode))
@pytest.mark.parametrize(
    "frame", [Frame(3, 3, 3), Frame(5, 7, 5), Frame(1, 1, 1)], ids=str
)
def test_count_cells_in_bounds_matches_per_cell_check(spark, mode, frame):
    cases = itertools.product(
        range(-1, 5), range(-1, 5), range(-1, 4), (1, 2, 3), (1, 3), (1, 3)
    )
    centres = table(
        spark, "x int, y int, z int, x_dim int, y_dim int, z_dim int", cases
    )
    x, y, z, z_dim, step = map(col, ("x", "y", "z", "z_dim", "step"))
    is_in_bounds = grid.in_bounds(x + step[0], y + step[1], z + step[2], z_dim, mode)
    offsets = from_json(
        lit(str([list(offset) for offset in frame.offsets])), "array<array<int>>"
    )
    expected = (
        centres.withColumn("step", explode(offsets))
        .groupBy(centres.columns)
        .agg(count_if(is_in_bounds))
    )
    assert rows(
        centres, "*", grid.count_cells_in_bounds(x, y, z, z_dim, frame, mode)
    ) == rows(expected)
