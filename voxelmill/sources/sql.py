"""DuckDB SQL equivalents of the source queries, run on the data folder's tables as an independent cross-check.

Lower-case names are common table expressions (CTEs) reused by other statements.
"""


def as_int(expr: str) -> str:
    """Return SQL that strictly parses `expr` as a 32-bit integer, or evaluates to null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


def as_unsigned(expr: str) -> str:
    """Return SQL that converts a signed byte to an unsigned byte (0..255)."""
    return f"CASE WHEN {expr} < 0 THEN {expr} + 256 ELSE {expr} END"


named_stacks = r"""
named_stacks AS (
    SELECT path, length, modified_at,
           CAST(split_part(name, '_', 1) AS BIGINT) AS volume_id,
           split_part(split_part(name, '_', 2), '.', 1) AS channel
    FROM (SELECT *, string_split(path, '/')[-1] AS name FROM stack_files)
    WHERE length > 0 AND regexp_full_match(name, '[0-9]{1,18}_(image|dist)\.tiff')
)"""

text_tokens = f"""
texts AS (
    SELECT volume_id, x_dim, y_dim, x_dim::BIGINT * y_dim AS area, modified_at,
           string_split(replace(replace(content, chr(10), ''), chr(13), ''), '~~') AS sections
    FROM scan_volumes LEFT JOIN volume_texts ON path = text_path
    WHERE text_path IS NOT NULL
),
text_sections AS (
    SELECT volume_id, x_dim, y_dim, area, channel,
           CASE WHEN rtrim(sections[number], ',') <> '' THEN string_split(rtrim(sections[number], ','), ',')
                ELSE [] END AS tokens
    FROM texts, (VALUES (1, 'image'), (2, 'dist')) AS channels(number, channel)
),
text_tokens AS (
    SELECT * EXCLUDE (token), {as_int("token")} AS number
    FROM (SELECT volume_id, x_dim, y_dim, area, channel, len(tokens) // area AS z_dim,
                 unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS place
          FROM text_sections)
)"""

text_status = f"""{text_tokens},
text_status AS (
    SELECT volume_id, modified_at,
           CASE WHEN sections IS NULL OR sections = [''] THEN 'missing_or_empty'
                WHEN len(sections) <> 2 THEN 'bad_sections'
                WHEN volume_id IN (SELECT volume_id FROM text_sections WHERE len(tokens) = 0 OR len(tokens) % area > 0)
                    THEN 'incomplete_plane'
                WHEN volume_id IN (SELECT volume_id FROM text_tokens
                                   WHERE number IS NULL OR number NOT BETWEEN -128 AND 255)
                    THEN 'bad_token'
                ELSE 'ok' END AS status
    FROM texts
),
kept_tokens AS (
    SELECT * REPLACE ({as_unsigned("number")} AS number)
    FROM text_tokens SEMI JOIN (FROM text_status WHERE status = 'ok') USING (volume_id)
)"""

compat_tokens = f"""{text_tokens},
kept_tokens AS (
    SELECT * FROM text_tokens
    WHERE place < z_dim * area
      AND volume_id IN (SELECT volume_id FROM texts WHERE array_to_string(sections[2:], '') <> '')
      AND volume_id NOT IN (SELECT volume_id FROM text_tokens WHERE place < z_dim * area AND number IS NULL)
)"""

parsed_records = f"""
parsed_records AS (
    SELECT *, x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND value IS NOT NULL AS is_valid
    FROM (SELECT record_id, volume_id, channel, sent_at, received_at,
                 {as_int("fields[1]")} AS x, {as_int("fields[2]")} AS y,
                 {as_int("fields[3]")} AS z, {as_int("fields[4]")} AS value
          FROM (SELECT DISTINCT *, string_split(record_text, ';') AS fields FROM voxel_records))
)"""

record_voxels = f"""{parsed_records},
voxels AS (
    SELECT volume_id, channel, x, y, z, arg_max((value % 256 + 256) % 256, record_id) AS value
    FROM parsed_records WHERE is_valid GROUP BY ALL
)"""

usable_planes = """
usable_planes AS (
    SELECT DISTINCT volume_id, channel, z, revision, pixels, received_at, x_dim, y_dim
    FROM scan_planes JOIN scan_volumes USING (volume_id)
    WHERE len(pixels) = x_dim::BIGINT * y_dim AND list_count(pixels) = len(pixels)
)"""

current_planes = f"""{usable_planes},
current_planes AS (
    SELECT * FROM usable_planes QUALIFY revision = max(revision) OVER (PARTITION BY volume_id, channel, z)
)"""

_TOKENS_AS_PLANES = """
SELECT volume_id, channel, (place // area)::INT AS z, x_dim, y_dim, z_dim::INT AS z_dim,
       list(number ORDER BY place) AS pixels
FROM kept_tokens GROUP BY ALL"""

LIST_VOLUMES = (
    f"WITH {named_stacks} SELECT path, volume_id, channel, length FROM named_stacks"
)

PAIR_VOLUMES = f"""WITH {named_stacks}
SELECT i.path AS image_path, d.path AS dist_path, i.volume_id, i.length + d.length AS total_length,
       greatest(i.modified_at, d.modified_at) AS ready_at
FROM named_stacks i JOIN named_stacks d ON d.path = left(i.path, -len('image.tiff')) || 'dist.tiff'
WHERE i.channel = 'image'"""

RECONCILE_INPUT_FILES = r"""WITH
present AS (SELECT 'stack' AS source, path FROM stack_files UNION SELECT 'text', path FROM volume_texts),
expected AS (
    SELECT 'stack' AS source, unnest([image_path, dist_path]) AS path FROM scan_volumes
    UNION SELECT 'text', text_path FROM scan_volumes
),
entries AS (
    SELECT source, path, string_split(path, '/')[-1] AS name, split_part(name, '_', 2) AS ending,
           CASE WHEN regexp_full_match(name, '[0-9]{1,18}_' || if(source = 'text', 'image\.txt', '(image|dist)\.tiff'))
                THEN split_part(name, '_', 1)::BIGINT END AS volume_id,
           present.path IS NOT NULL AS is_present, expected.path IS NOT NULL AS is_expected
    FROM present FULL JOIN expected USING (source, path) WHERE path IS NOT NULL
)
SELECT source, path, volume_id,
       CASE WHEN NOT is_present THEN 'missing' WHEN is_expected THEN 'expected' WHEN volume_id IS NULL THEN 'stray'
            WHEN count(*) FILTER (is_present) OVER (PARTITION BY source, volume_id, ending) > 1 THEN 'duplicate_number'
            ELSE 'unexpected' END AS status
FROM entries"""

VALIDATE_VOLUME_TEXT = f"""WITH {text_status}
SELECT t.volume_id, status,
       (max(len(tokens) // area) FILTER (channel = 'image'))::INT AS image_depth,
       (max(len(tokens) // area) FILTER (channel = 'dist'))::INT AS dist_depth
FROM text_status t
LEFT JOIN text_sections s ON s.volume_id = t.volume_id AND status NOT IN ('missing_or_empty', 'bad_sections')
GROUP BY ALL"""

READ_VOLUME_TEXT = f"WITH {text_status} {_TOKENS_AS_PLANES}"

READ_VOLUME_TEXT_IN_RANGES = READ_VOLUME_TEXT

READ_VOLUME_TEXT_COMPAT = f"WITH {compat_tokens} {_TOKENS_AS_PLANES}"

PARSE_VOXEL_RECORDS = f"""WITH {parsed_records}
SELECT record_id, volume_id, channel, is_valid, if(is_valid, x, NULL) AS x, if(is_valid, y, NULL) AS y,
       if(is_valid, z, NULL) AS z, if(is_valid, value, NULL) AS value
FROM parsed_records"""
