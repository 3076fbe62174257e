"""Volume text format: one `<number>_image.txt` file with both channels, encoded as `v,v,...,~~d,d,...,`.

Files are validated with regular expressions and split into planes before they are tokenized, so the
largest array that a task builds is one plane.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    forall,
    format_string,
    get,
    inline,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    when,
)

from voxelmill.functions.expressions import evaluate_once
from voxelmill.functions.formats import SECTION_SEPARATOR
from voxelmill.functions.grid import plane_size
from voxelmill.functions.values import (
    INT32_PATTERN,
    Mode,
    integer_pattern,
    integer_divide,
)
from voxelmill.schema import DIST, IMAGE, PLANE_KEY, SHAPE_COLUMNS
from voxelmill.session import task_count
from voxelmill.sources.files import MISSING_OR_EMPTY, OK, join_files, extract_volume_id

BAD_SECTIONS = "bad_sections"
INCOMPLETE_PLANE = "incomplete_plane"
BAD_TOKEN = "bad_token"

FILE_SUFFIX_PATTERN = r"image\.txt"

BYTE_PATTERN = integer_pattern(-128, 255)


def catalogue_from_names(files: DataFrame, x_dim: int, y_dim: int) -> DataFrame:
    """Infer a catalogue from file names, for a folder that has none.

    If several files share a volume ID, the shortest path is used. Jobs quarantine the others as `duplicate_number`.
    """
    return (
        files.groupBy(
            extract_volume_id(col("path"), FILE_SUFFIX_PATTERN).alias("volume_id")
        )
        .agg(min_by("path", struct(length("path"), "path")).alias("text_path"))
        .dropna(subset="volume_id")
        .withColumns({"x_dim": lit(x_dim), "y_dim": lit(y_dim)})
    )


def list_expected_texts(volumes: DataFrame) -> DataFrame:
    """Return one row per text file listed in the catalogue."""
    return volumes.select(
        "volume_id", *SHAPE_COLUMNS, col("text_path").alias("path")
    ).dropna(subset="path")


def normalize_trailing_comma(section: Column) -> Column:
    """Drop trailing empty tokens so that every token is followed by exactly one comma."""
    is_normalized = section.endswith(",") & ~section.endswith(",,")
    normalized = concat(regexp_replace(section, r"(?<!,),++\z", ""), lit(","))
    return when(
        section.rlike("[^,]"), when(is_normalized, section).otherwise(normalized)
    ).otherwise("")


def token_count(section: Column) -> Column:
    """Count the comma-terminated tokens in a section."""
    return octet_length(section) - octet_length(replace(section, lit(","), lit("")))


def _all_tokens_match(section: Column, pattern: str) -> Column:
    return section.rlike(rf"\A(?:{pattern},)*+\z")


def _split_complete_planes(section: Column) -> Column:
    """Split a section into one string per complete plane, dropping any leftover tokens."""
    return regexp_extract_all(
        section, format_string(r"\G(?:[^,]*+,){%d}+", plane_size()), 0
    )


def parse_texts(texts: DataFrame, mode: Mode = Mode.GEOMETRIC) -> DataFrame:
    """Replace each row's `content` with its `status`, both channel depths and the `image` and `dist` sections.

    Line breaks are ignored, even inside a number. A valid file has two sections of complete planes of byte values.
    Compat mode ignores extra sections and an incomplete last plane, and accepts any 32-bit integer.
    """
    other_cols = texts.drop("content").columns
    single_line = replace(replace("content", lit("\n"), lit("")), lit("\r"), lit(""))
    with_sections = texts.select(
        *other_cols, evaluate_once(sections=split(single_line, SECTION_SEPARATOR))
    )

    sections = col("sections")
    if mode == Mode.COMPAT:
        has_sections = exists(
            F.slice(sections, 2, size(sections)), lambda section: section != ""
        )
    else:
        has_sections = size(sections) == 2
    error = when(sections.isNull() | (sections == lit([""])), MISSING_OR_EMPTY).when(
        ~has_sections, BAD_SECTIONS
    )
    image, dist = (normalize_trailing_comma(get(sections, index)) for index in range(2))
    with_channels = with_sections.select(
        *other_cols, evaluate_once(fault=error, image=image, dist=dist)
    )
    with_counts = with_channels.select(
        "*",
        evaluate_once(
            image_tokens=token_count(col(IMAGE)), dist_tokens=token_count(col(DIST))
        ),
    )

    def has_complete_planes(channel: str) -> Column:
        num_tokens = col(f"{channel}_tokens")
        return lit(mode == Mode.COMPAT) | (
            (num_tokens > 0) & (num_tokens % plane_size() == 0)
        )

    def has_valid_tokens(channel: str) -> Column:
        if mode == Mode.COMPAT:
            return forall(
                _split_complete_planes(col(channel)),
                lambda plane: _all_tokens_match(plane, INT32_PATTERN),
            )
        return _all_tokens_match(col(channel), BYTE_PATTERN)

    def depth(channel: str) -> Column:
        num_planes = integer_divide(col(f"{channel}_tokens"), plane_size()).cast("int")
        return when(col("fault").isNull(), num_planes).alias(f"{channel}_depth")

    status = (
        when(col("fault").isNotNull(), col("fault"))
        .when(
            ~(has_complete_planes(IMAGE) & has_complete_planes(DIST)), INCOMPLETE_PLANE
        )
        .when(~(has_valid_tokens(IMAGE) & has_valid_tokens(DIST)), BAD_TOKEN)
        .otherwise(OK)
    )
    return with_counts.select(
        *other_cols,
        evaluate_once(status=status),
        depth(IMAGE),
        depth(DIST),
        IMAGE,
        DIST,
    )


def check_texts(
    volumes: DataFrame, files: DataFrame, mode: Mode = Mode.GEOMETRIC
) -> DataFrame:
    """Run `parse_texts` on every file listed in the catalogue, including missing files."""
    return parse_texts(
        join_files(list_expected_texts(volumes), files.select("path", "content")), mode
    )


def texts_to_planes(parsed: DataFrame) -> DataFrame:
    """Explode valid files into planes of raw values, repartitioning so that large files are parsed in parallel."""
    channels = array(
        *(
            struct(
                lit(name).alias("channel"),
                col(f"{name}_depth").alias("z_dim"),
                col(name).alias("section"),
            )
            for name in (IMAGE, DIST)
        )
    )
    tokens = F.slice(split("text", ","), 1, plane_size().cast("int"))
    return (
        parsed.where(col("status") == OK)
        .select("volume_id", *SHAPE_COLUMNS, inline(channels))
        .select(
            "*", posexplode(_split_complete_planes(col("section"))).alias("z", "text")
        )
        .repartition(task_count(parsed.sparkSession), "volume_id", "z")
        .select(
            *PLANE_KEY,
            *SHAPE_COLUMNS,
            "z_dim",
            tokens.cast("array<int>").alias("pixels"),
        )
    )
