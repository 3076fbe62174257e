"""DuckDB SQL equivalents of the reports, used as an independent cross-check."""

from voxelmill.operators.sql import (
    frame_cells_sql,
    label_expr,
    moved,
    plane_voxels,
    signed_voxels,
    unsigned_voxels,
)
from voxelmill.sources.sql import as_unsigned, current_planes, usable_planes

LABEL_BALANCE = f"""WITH {unsigned_voxels}
SELECT volume_id,
       count(*) FILTER (label = 'foreground') AS foreground_count,
       count(*) FILTER (label = 'background') AS background_count,
       count(*) FILTER (label = 'unknown') AS unknown_count,
       foreground_count / nullif(foreground_count + background_count, 0) AS foreground_share
FROM joined GROUP BY volume_id"""

CHANNEL_ALIGNMENT = f"""WITH {unsigned_voxels}
SELECT volume_id, volume_id IN (SELECT volume_id FROM scan_volumes) AS listed,
       count(DISTINCT z) FILTER (brightness IS NOT NULL)::INT AS image_planes,
       count(DISTINCT z) FILTER (distance IS NOT NULL)::INT AS dist_planes,
       count(brightness + distance) AS matched_count,
       count(*) FILTER (distance IS NULL) AS image_only_count,
       count(*) FILTER (brightness IS NULL) AS dist_only_count
FROM image FULL JOIN dist USING (volume_id, x, y, z) GROUP BY volume_id"""

LABEL_OVERLAY_PROJECTION = f"""WITH {unsigned_voxels}
SELECT volume_id, x, y, brightness AS max_brightness, z AS peak_z, label AS peak_label,
       (count(*) FILTER (label = 'foreground') OVER (PARTITION BY volume_id, x, y))::INT AS foreground_depth
FROM image LEFT JOIN dist USING (volume_id, x, y, z)
QUALIFY row_number() OVER (PARTITION BY volume_id, x, y ORDER BY brightness DESC, z) = 1"""

SIGNED_BYTE_LOSS = f"""WITH {signed_voxels}
SELECT volume_id, count(*) FILTER (label <> 'unknown') AS kept_count, count(*) FILTER (distance < 0) AS lost_count,
       count(*) FILTER (brightness < 0 AND label = 'foreground') AS negative_foreground,
       count(*) FILTER (brightness < 0 AND label = 'background') AS negative_background
FROM joined GROUP BY volume_id"""

COMPAT_DIVERGENCE = f"""WITH {signed_voxels}, {moved},
centres AS (
    SELECT volume_id, place, coalesce(label, 'unknown') AS centre FROM indexed LEFT JOIN dist USING (volume_id, x, y, z)
),
reads AS (
    SELECT *, CASE WHEN p <= x_dim AND q <= y_dim THEN (z::BIGINT * y_dim + q) * x_dim + p END AS place FROM moved
)
SELECT volume_id, variant, count(*) AS sample_count, count(*) FILTER (centre IS NULL) AS no_centre,
       count(*) FILTER (centre = label) AS same_label,
       count(*) FILTER (centre NOT IN (label, 'unknown')) AS opposite_label,
       count(*) FILTER (centre = 'unknown') AS unlabelled_centre
FROM reads LEFT JOIN centres USING (volume_id, place) GROUP BY ALL"""

VECTOR_LENGTH_PROFILE = f"""WITH {unsigned_voxels},
lengths AS (
    SELECT volume_id, x, y, z, label, count(*)::INT AS vector_length FROM {frame_cells_sql("labelled", (2, 2, 1))} GROUP BY ALL
)
SELECT label, vector_length, count(*) AS sample_count, count(*) / sum(count(*)) OVER (PARTITION BY label) AS label_share
FROM lengths GROUP BY label, vector_length"""

FORECAST_OUTPUT_SIZE = f"""WITH {unsigned_voxels},
frames(frame, r, rz, cells) AS (VALUES ('3x3x3', 1, 1, 27), ('7x7x3', 3, 1, 147), ('21x21x7', 10, 3, 3087)),
along_x AS (
    SELECT *, count(*) AS n
    FROM (SELECT frames.*, volume_id, unnest(generate_series(greatest(x - r, 0), x + r)) AS x, y, z FROM image, frames)
    GROUP BY ALL
),
along_y AS (
    SELECT * REPLACE (sum(n) AS n)
    FROM (SELECT * REPLACE (unnest(generate_series(greatest(y - r, 0), y + r)) AS y) FROM along_x) GROUP BY ALL
),
along_z AS (
    SELECT * REPLACE (sum(n) AS n)
    FROM (SELECT * REPLACE (unnest(generate_series(greatest(z - rz, 0), z + rz)) AS z) FROM along_y) GROUP BY ALL
)
SELECT volume_id, frame, 8 * count(*) AS sample_count, 8 * sum(n)::BIGINT AS cell_count,
       8 * count(*) FILTER (n = cells) AS full_count
FROM labelled JOIN along_z USING (volume_id, x, y, z) GROUP BY ALL"""

BRIGHTNESS_BY_DISTANCE = f"""WITH {unsigned_voxels}
SELECT distance, label, count(*) AS voxel_count, count(DISTINCT volume_id) AS volume_count,
       avg(brightness) AS mean_brightness,
       list(brightness ORDER BY brightness)[(count(*) + 1) // 2] AS median_brightness
FROM joined GROUP BY distance, label"""

APPROX_BRIGHTNESS_QUANTILES = f"""WITH {unsigned_voxels}
SELECT volume_id, label, n AS voxel_count, ascending[(5 * n + 99) // 100] AS p05,
       ascending[(50 * n + 99) // 100] AS p50, ascending[(95 * n + 99) // 100] AS p95
FROM (SELECT volume_id, label, count(*) AS n, list(brightness ORDER BY brightness) AS ascending
      FROM labelled GROUP BY ALL)"""

ITERATIVE_THRESHOLD = f"""WITH RECURSIVE {unsigned_voxels},
cuts(volume_id, step, cut) AS (
    SELECT volume_id, 0, sum(brightness) // count(*) FROM image GROUP BY volume_id
    UNION ALL
    SELECT volume_id, step + 1, (dark_sum * bright + bright_sum * dark) // (2 * dark * bright) AS next_cut
    FROM (SELECT volume_id, step, cut,
                 count(*) FILTER (brightness <= cut) AS dark, sum(brightness) FILTER (brightness <= cut) AS dark_sum,
                 count(*) FILTER (brightness > cut) AS bright, sum(brightness) FILTER (brightness > cut) AS bright_sum
          FROM cuts JOIN image USING (volume_id) GROUP BY ALL)
    WHERE bright > 0 AND next_cut <> cut
)
SELECT volume_id, threshold, count(*) AS voxel_count, count(*) FILTER (brightness > threshold) AS bright_count
FROM (SELECT volume_id, arg_max(cut, step)::INT AS threshold FROM cuts GROUP BY volume_id) JOIN image USING (volume_id)
GROUP BY ALL"""

BEST_BRIGHTNESS_THRESHOLD = f"""WITH {unsigned_voxels},
cuts AS (
    SELECT volume_id, cut::INT AS threshold,
           count(*) FILTER (label = 'foreground') AS positives, count(*) FILTER (label = 'background') AS negatives,
           count(*) FILTER (label = 'foreground' AND brightness >= cut) AS true_foreground,
           count(*) FILTER (label = 'background' AND brightness >= cut) AS false_foreground
    FROM labelled, range(257) r(cut) GROUP BY ALL
)
SELECT volume_id, threshold,
       (true_foreground / positives + (negatives - false_foreground) / negatives) / 2 AS balanced_accuracy,
       true_foreground, false_foreground
FROM cuts WHERE positives > 0 AND negatives > 0
QUALIFY row_number() OVER (
    PARTITION BY volume_id ORDER BY true_foreground * negatives - false_foreground * positives DESC, threshold) = 1"""

DEPTH_PROFILE = f"""WITH {current_planes}, {plane_voxels("(FROM current_planes WHERE channel = 'image')")}
SELECT volume_id, z, avg(value) AS mean_brightness, count(*) FILTER (value = 255)::INT AS saturated_count,
       avg(abs(value - before)) AS mean_step
FROM voxels LEFT JOIN (SELECT volume_id, x, y, z + 1 AS z, value AS before FROM voxels) USING (volume_id, x, y, z)
GROUP BY ALL"""

REVISION_LABEL_CHANGES = f"""WITH {usable_planes},
pixels AS (
    SELECT volume_id, z, unnest(arg_min(pixels, revision)) AS old, unnest(arg_max(pixels, revision)) AS new
    FROM usable_planes WHERE channel = 'dist' GROUP BY volume_id, z
)
SELECT volume_id, {label_expr(as_unsigned("old"))} AS old_label, {label_expr(as_unsigned("new"))} AS new_label,
       count(*) AS voxel_count, count(DISTINCT z)::INT AS plane_count
FROM pixels WHERE old_label <> new_label GROUP BY ALL"""
