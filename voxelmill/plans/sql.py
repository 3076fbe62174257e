"""DuckDB reference queries that independently verify job output. Stacks are omitted because SQL cannot decode them."""

from voxelmill.operators.sql import (
    frame_cells_sql,
    channels,
    compat_samples,
    oriented_samples,
    plane_voxels,
    samples,
    unsigned_voxels,
)
from voxelmill.sources.sql import (
    as_int,
    compat_tokens,
    current_planes,
    record_voxels,
    text_status,
    text_tokens,
    usable_planes,
)

_CUTOFF = "TIMESTAMPTZ '2025-03-15 00:00:00+00'"

_TOKEN_VOXELS = f"""
voxels AS (
    SELECT volume_id, channel, (place % x_dim)::INT AS x, (place % area // x_dim)::INT AS y, (place // area)::INT AS z,
           number AS value
    FROM kept_tokens
), {channels}"""

_LINE = """format('(({},{},{}),({},{},List({})))', x, y, z, brightness, label,
    coalesce(array_to_string(neighbours, ', '), ''))"""

_EARLY_PLANES = f"""
early_planes AS (
    FROM usable_planes WHERE received_at < {_CUTOFF}
    QUALIFY revision = max(revision) OVER (PARTITION BY volume_id, channel, z)
)"""

_REQUESTS = f"""
requests AS (
    SELECT run_id, args[5] AS folder, {as_int("args[2]")} AS sx, {as_int("args[3]")} AS sy, {as_int("args[4]")} AS sz,
           CASE WHEN args IS NULL OR len(args) < 5 THEN 'too_few_args'
                WHEN NOT coalesce(sx >= 0 AND sy >= 0 AND sz >= 0, false) THEN 'bad_size' END AS fault
    FROM run_requests
),
offsets AS (
    SELECT run_id, dx::INT AS dx, dy::INT AS dy, dz::INT AS dz
    FROM (FROM requests WHERE fault IS NULL), generate_series(-(sx // 2), sx // 2) a(dx),
         generate_series(-(sy // 2), sy // 2) b(dy), generate_series(-(sz // 2), sz // 2) c(dz)
)"""

text_sample_totals = f"""{text_status}, {_TOKEN_VOXELS},
totals AS (
    SELECT volume_id, 'rotate' || degrees || '_' || side AS variant,
           sample_count, foreground_count, cell_count, cell_sum
    FROM (SELECT volume_id, count(*) FILTER (centre) AS sample_count,
                 count(*) FILTER (centre AND label = 'foreground') AS foreground_count,
                 count(*) AS cell_count, sum(cell)::BIGINT AS cell_sum
          FROM {frame_cells_sql("labelled", (1, 1, 1))} GROUP BY volume_id),
         range(0, 360, 90) turns(degrees), (VALUES ('nomirror'), ('mirror')) sides(side)
)"""

WRITE_VOLUME_TEXT = f"""WITH {current_planes},
sections AS (
    SELECT volume_id, channel, count(*)::INT AS depth,
           string_agg(array_to_string(pixels, ',') || ',', '' ORDER BY z) AS text
    FROM current_planes GROUP BY ALL HAVING list(z ORDER BY z) = range(count(*))
)
SELECT volume_id, i.depth AS image_depth, d.depth AS dist_depth, len(i.text || '~~' || d.text) AS char_count,
       sha256(i.text || '~~' || d.text) AS content_sha256
FROM sections i JOIN sections d USING (volume_id) WHERE i.channel = 'image' AND d.channel = 'dist'"""

REPAIR_VOLUME_TEXT = f"""WITH {text_tokens},
kept AS (
    SELECT volume_id, channel, z_dim::INT AS depth,
           string_agg(if(number > 127, number - 256, number) || ',', '' ORDER BY place) AS text
    FROM text_tokens WHERE place < z_dim * area
    GROUP BY ALL HAVING bool_and(coalesce(number BETWEEN -128 AND 255, false))
),
rewritten AS (
    SELECT volume_id, i.depth AS image_depth, d.depth AS dist_depth, i.text || '~~' || d.text AS text
    FROM kept i JOIN kept d USING (volume_id) WHERE i.channel = 'image' AND d.channel = 'dist'
)
SELECT volume_id,
       CASE WHEN text IS NULL THEN 'rejected' WHEN text = array_to_string(sections, '~~') THEN 'intact'
            ELSE 'repaired' END AS status,
       image_depth, dist_depth, sha256(text) AS content_sha256
FROM texts LEFT JOIN rewritten USING (volume_id)"""

BUILD_TRAINING_SET = (
    f"WITH {text_status}, {_TOKEN_VOXELS} {oriented_samples((1, 1, 1))}"
)

BUILD_TRAINING_SET_COMPAT = f"""WITH {compat_tokens}, {_TOKEN_VOXELS}, {compat_samples}
SELECT volume_id,
       volume_id || '_' || unnest(if(variant = 'rotate0_nomirror', [variant, 'neighours'], [variant])) AS folder,
       {_LINE} AS line
FROM compat_samples"""

PUBLISH_SAMPLE_FOLDERS = f"""WITH {compat_tokens}, {_TOKEN_VOXELS},
accepted AS (
    SELECT volume_id FROM texts WHERE array_to_string(sections[2:], '') <> ''
    EXCEPT SELECT volume_id FROM text_tokens WHERE place < z_dim * area AND number IS NULL
),
names AS (
    SELECT 'neighours' AS name UNION ALL
    SELECT 'rotate' || degrees || '_' || unnest(['nomirror', 'mirror']) FROM range(0, 360, 90) turns(degrees)
)
SELECT volume_id, volume_id || '_' || name AS folder, 1 AS data_files, line_count, foreground_count, true AS complete
FROM (SELECT volume_id, count(label) AS line_count, count(*) FILTER (label = 'foreground') AS foreground_count
      FROM accepted LEFT JOIN labelled USING (volume_id) GROUP BY volume_id), names"""

AXIS_PROFILE_SAMPLES = f"""WITH {current_planes}, {plane_voxels("current_planes")}, {channels}
SELECT a.* EXCLUDE (neighbours), a.neighbours AS along_x, b.neighbours AS along_y, c.neighbours AS along_z
FROM ({samples((150, 0, 0))}) a JOIN ({samples((0, 65, 0))}) b USING (volume_id, x, y, z)
JOIN ({samples((0, 0, 150))}) c USING (volume_id, x, y, z)"""

PLANES_TO_TRAINING_SET = f"""WITH {current_planes}, {plane_voxels("current_planes")}, {channels}
{oriented_samples((1, 1, 2))}"""

RECORDS_TO_SAMPLES = f"WITH {record_voxels}, {channels} {samples((1, 1, 1))}"

WRITE_SAMPLES = f"""WITH {unsigned_voxels}
SELECT volume_id, variant, {_LINE} AS line FROM ({oriented_samples((1, 1, 0))})"""

NEIGHBOUR_OFFSETS = f"""WITH {_REQUESTS}
SELECT run_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY dx = 0 AND dy = 0 AND dz = 0, dx, dy, dz) - 1)::INT AS ordinal,
       dx, dy, dz
FROM offsets"""

LAUNCH_TRAINING_RUNS = f"""WITH {unsigned_voxels}, {_REQUESTS},
statuses AS (
    SELECT run_id, CASE WHEN fault IS NOT NULL THEN fault WHEN folder IS NULL OR folder = '' THEN 'bad_output'
                        WHEN EXISTS (FROM requests e
                                     WHERE e.fault IS NULL AND e.folder = r.folder AND e.run_id < r.run_id)
                            THEN 'output_exists'
                        ELSE 'done' END AS status
    FROM requests r
),
centres AS (FROM labelled SEMI JOIN scan_volumes USING (volume_id)),
cells AS (
    SELECT run_id, 4 * count(*) AS cells
    FROM (SELECT run_id, volume_id, x + dx AS x, y + dy AS y, z + dz AS z
          FROM centres, (FROM offsets UNION ALL SELECT run_id, dy, dx, dz FROM offsets))
    JOIN image USING (volume_id, x, y, z) GROUP BY run_id
)
SELECT run_id, status, if(status = 'done', (SELECT 8 * count(*) FROM centres), NULL) AS sample_count,
       if(status = 'done', coalesce(cells, 0), NULL) AS cell_count
FROM statuses LEFT JOIN cells USING (run_id)"""

JOIN_BUCKETED_CHANNELS = f"WITH {unsigned_voxels} FROM joined"

UPSERT_PLANES = f"""WITH {current_planes}, {_EARLY_PLANES}
SELECT volume_id, channel, z, c.revision, c.pixels,
       CASE WHEN e.revision IS NULL THEN 'inserted' WHEN c.revision > e.revision THEN 'updated'
            ELSE 'unchanged' END AS action
FROM current_planes c LEFT JOIN early_planes e USING (volume_id, channel, z)"""

REFRESH_TRAINING_SET = f"""WITH {current_planes}, {_EARLY_PLANES},
old AS (WITH {plane_voxels("early_planes")}, {channels} {samples((1, 1, 1))}),
new AS (WITH {plane_voxels("current_planes")}, {channels} {samples((1, 1, 1))})
SELECT volume_id, x, y, z,
       CASE WHEN old.label IS NULL THEN 'insert' WHEN new.label IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       new.brightness, new.label, new.neighbours
FROM old FULL JOIN new USING (volume_id, x, y, z)
WHERE old.label IS DISTINCT FROM new.label OR old.neighbours IS DISTINCT FROM new.neighbours"""

RESUME_TRAINING_SET = f"""WITH {text_sample_totals}
SELECT volume_id, variant, if(modified_at < {_CUTOFF}, 1, 2) AS written_in_run,
       sample_count, foreground_count, cell_count, cell_sum
FROM totals JOIN text_status USING (volume_id)"""

HAND_OVER_SAMPLE_FOLDERS = f"""
SELECT volume_id, folder, if(modified_at < {_CUTOFF}, 1, 2) AS written_in_run,
       coalesce(sum(strlen(line) + 1), 0)::BIGINT AS byte_count, 'ok' AS file_status
FROM ({PUBLISH_SAMPLE_FOLDERS}) LEFT JOIN ({BUILD_TRAINING_SET_COMPAT}) USING (volume_id, folder)
JOIN scan_volumes USING (volume_id) JOIN volume_texts ON path = text_path GROUP BY ALL"""


def _version_totals_sql(version: int, cutoff: str) -> str:
    return f"""(WITH seen_planes AS (
    FROM usable_planes WHERE received_at < TIMESTAMPTZ '{cutoff}'
    QUALIFY revision = max(revision) OVER (PARTITION BY volume_id, channel, z)
), {plane_voxels("seen_planes")}, {channels}
SELECT {version} AS version, volume_id, count(*) AS sample_count,
       count(*) FILTER (label = 'foreground') AS foreground_count,
       sum(len(neighbours))::BIGINT AS cell_count, sum(list_sum(neighbours))::BIGINT AS cell_sum
FROM ({oriented_samples((1, 1, 2))}) GROUP BY volume_id)"""


_VERSION_ENDS = (
    "2025-03-08 00:00:00+00",
    "2025-03-15 00:00:00+00",
    "2025-03-22 00:00:00+00",
    "infinity",
)

COMMIT_TRAINING_VERSIONS = f"""WITH {usable_planes}
{" UNION ALL ".join(_version_totals_sql(*version) for version in enumerate(_VERSION_ENDS, start=1))}"""

COMPACT_TRAINING_SET = f"""WITH {unsigned_voxels}
SELECT volume_id, variant, count(*) AS sample_count, sum(weighted)::BIGINT AS checksum,
       count(*) FILTER (in_box) AS box_count, coalesce(sum(weighted) FILTER (in_box), 0)::BIGINT AS box_checksum
FROM (SELECT volume_id, variant, list_sum(list_transform(neighbours, lambda cell, place: cell * place)) AS weighted,
             x BETWEEN 4 AND 11 AND y BETWEEN 2 AND 7 AND z BETWEEN 1 AND 3 AS in_box
      FROM ({oriented_samples((1, 1, 1))}))
GROUP BY ALL"""
