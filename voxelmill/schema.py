"""Shared names and schemas for the tables passed between pipeline steps."""

IMAGE = "image"
DIST = "dist"

VOXEL_KEY = ("volume_id", "x", "y", "z")
PLANE_KEY = ("volume_id", "channel", "z")
SHAPE_COLUMNS = ("x_dim", "y_dim")

SAMPLE_SCHEMA = "volume_id bigint, x int, y int, z int, brightness int, label string, neighbours array<int>"

ORIENTED_SAMPLE_SCHEMA = (
    "volume_id bigint, variant string, src_x int, src_y int, x int, y int, z int, "
    "brightness int, label string, neighbours array<int>"
)
