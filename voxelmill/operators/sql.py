"""DuckDB SQL reference implementations of the operator queries, used as an independent cross-check.

These queries are deliberately naive: they reorient whole volumes and join every voxel to each of its
neighbours. Lower-case names define common table expressions (CTEs) that other queries build on.
"""

from voxelmill.sources.sql import as_unsigned, current_planes


def label_expr(distance: str) -> str:
    """Return a SQL expression that maps a distance to its label."""
    return (
        f"CASE WHEN {distance} IN (0, 1) THEN 'foreground' WHEN {distance} > 3 THEN 'background' "
        f"WHEN {distance} IS NOT NULL THEN 'unknown' END"
    )


def frame(rx: int, ry: int, rz: int) -> str:
    """Return a subquery that generates all offsets within the given radii."""
    return f"""(SELECT dx::INT AS dx, dy::INT AS dy, dz::INT AS dz, dx = 0 AND dy = 0 AND dz = 0 AS centre
        FROM generate_series(-{rx}, {rx}) a(dx), generate_series(-{ry}, {ry}) b(dy),
             generate_series(-{rz}, {rz}) c(dz))"""


def frame_cells_sql(
    centres: str,
    radii: tuple[int, int, int],
    image: str = "image",
    join_keys: str = "volume_id",
) -> str:
    """Return a subquery joining each centre to every image cell in its frame, with that brightness as `cell`."""
    return f"""(
        FROM (SELECT *, x + dx::BIGINT AS a, y + dy::BIGINT AS b, z + dz::BIGINT AS c FROM {centres}, {frame(*radii)})
        JOIN (SELECT {join_keys}, x AS a, y AS b, z AS c, brightness AS cell FROM {image}) USING ({join_keys}, a, b, c))"""


vector = "coalesce(list(cell ORDER BY centre, dx, dy, dz) FILTER (cell IS NOT NULL), []) AS neighbours"

channels = f"""
image AS (SELECT volume_id, x, y, z, value AS brightness FROM voxels WHERE channel = 'image'),
dist AS (SELECT volume_id, x, y, z, value AS distance, {label_expr("value")} AS label FROM voxels WHERE channel = 'dist'),
joined AS (FROM image JOIN dist USING (volume_id, x, y, z)),
labelled AS (FROM joined WHERE label <> 'unknown')"""

_STORED = """(
    SELECT volume_id, 'image' AS channel, x, y, z, brightness AS value FROM image_voxels WHERE brightness IS NOT NULL
    UNION SELECT volume_id, 'dist', x, y, z, distance FROM dist_voxels WHERE distance IS NOT NULL)"""

signed_voxels = f"voxels AS {_STORED}, {channels}"
unsigned_voxels = f"voxels AS (SELECT * REPLACE ({as_unsigned('value')} AS value) FROM {_STORED}), {channels}"


def plane_voxels(planes: str) -> str:
    """Return a `voxels` CTE that unnests the pixels of `planes`."""
    return f"""
voxels AS (
    SELECT volume_id, channel, (place % x_dim)::INT AS x, (place // x_dim)::INT AS y, z, stored,
           {as_unsigned("stored")} AS value
    FROM (SELECT volume_id, channel, z, x_dim, unnest(pixels) AS stored, generate_subscripts(pixels, 1) - 1 AS place
          FROM {planes})
)"""


def samples(radii: tuple[int, int, int]) -> str:
    """Return a query for the samples of `labelled` in their original orientation."""
    return f"SELECT volume_id, x, y, z, brightness, label, {vector} FROM {frame_cells_sql('labelled', radii)} GROUP BY ALL"


def all_orientations_sql(table: str) -> str:
    """Return a subquery for the catalogued volumes' rows in all eight orientations, with the reoriented `width`."""
    return f"""(
        SELECT t.* EXCLUDE (x, y), t.x AS src_x, t.y AS src_y, 'rotate' || degrees || '_' || side AS variant,
               if(side = 'mirror', width - 1 - p, p) AS x, q AS y, width
        FROM {table} t JOIN scan_volumes USING (volume_id),
             LATERAL (VALUES (0, t.x, t.y, x_dim), (90, t.y, x_dim - 1 - t.x, y_dim),
                             (180, x_dim - 1 - t.x, y_dim - 1 - t.y, x_dim), (270, y_dim - 1 - t.y, t.x, y_dim)
             ) turns(degrees, p, q, width),
             (VALUES ('nomirror'), ('mirror')) sides(side))"""


def oriented_samples(radii: tuple[int, int, int]) -> str:
    """Return a query for the samples of `labelled` in all eight orientations."""
    return f"""SELECT volume_id, variant, src_x, src_y, x, y, z, brightness, label, {vector}
    FROM {frame_cells_sql(all_orientations_sql("labelled"), radii, all_orientations_sql("image"), "volume_id, variant")} GROUP BY ALL"""


moved = """
moved AS (
    SELECT l.* EXCLUDE (x, y), l.x AS src_x, l.y AS src_y, x_dim, y_dim, variant, p, q
    FROM labelled l JOIN scan_volumes USING (volume_id),
         LATERAL (VALUES ('rotate0_nomirror', x, y), ('rotate0_mirror', x_dim - x, y),
                         ('rotate90_nomirror', y, x_dim - x), ('rotate90_mirror', y_dim - y, x_dim - x),
                         ('rotate180_nomirror', x_dim - x, y_dim - y), ('rotate180_mirror', x, y_dim - y),
                         ('rotate270_nomirror', y_dim - y, x), ('rotate270_mirror', y, x)) moves(variant, p, q)
),
indexed AS (
    SELECT i.*, x_dim, y_dim, (z::BIGINT * y_dim + y) * x_dim + x AS place
    FROM image i JOIN scan_volumes USING (volume_id)
)"""


def _wrapped_cells_sql(centres: str) -> str:
    return f"""(
        FROM (SELECT *, CASE WHEN p + dx BETWEEN 0 AND x_dim AND q + dy BETWEEN 0 AND y_dim AND z + dz >= 0
                             THEN ((z + dz)::BIGINT * y_dim + q + dy) * x_dim + p + dx END AS place
              FROM {centres}, {frame(1, 1, 1)})
        LEFT JOIN (SELECT volume_id, place, brightness AS cell FROM indexed) USING (volume_id, place))"""


compat_samples = f"""{moved},
compat_samples AS (
    SELECT volume_id, variant, src_x, src_y, if(variant = 'rotate270_nomirror', -src_y, p) AS x, q AS y, z,
           brightness, label, {vector}
    FROM {_wrapped_cells_sql("moved")} GROUP BY ALL
)"""


def _links_ctes(table: str, condition: str) -> str:
    return f"""
nodes AS (SELECT *, row_number() OVER (ORDER BY volume_id, z, y, x) AS node FROM {table}),
links AS (
    SELECT s.node AS source, t.node AS target
    FROM (SELECT node, volume_id, x + dx AS x, y + dy AS y, z + dz AS z
          FROM nodes, {frame(1, 1, 1)} WHERE {condition}) s
    JOIN nodes t USING (volume_id, x, y, z)
)"""


TO_VOXELS = f"""WITH {current_planes}, {plane_voxels("current_planes")}
SELECT volume_id, channel, x, y, z, value, concat_ws(';', x, y, z, stored) AS record_text FROM voxels"""

ASSEMBLE_VOLUME = f"""WITH {current_planes}
SELECT volume_id, channel, x_dim, y_dim, count(*)::INT AS z_dim, flatten(list(pixels ORDER BY z)) AS pixels
FROM current_planes GROUP BY ALL HAVING list(z ORDER BY z) = range(count(*))"""

ASSEMBLE_SLABS = f"""WITH {current_planes},
starts AS (
    SELECT volume_id, channel, z FROM current_planes p
    WHERE z % 8 = 0
       OR NOT EXISTS (FROM current_planes q WHERE (q.volume_id, q.channel, q.z) = (p.volume_id, p.channel, p.z - 1))
)
SELECT volume_id, channel, s.z AS z_start, count(*)::INT AS plane_count, x_dim, y_dim,
       flatten(list(pixels ORDER BY p.z)) AS pixels
FROM current_planes p ASOF JOIN starts s USING (volume_id, channel, z) GROUP BY ALL"""

PACK_PLANES = f"""WITH {unsigned_voxels},
cells AS (
    SELECT volume_id, z, x_dim, y_dim, place, place % x_dim AS x, place // x_dim AS y
    FROM (SELECT *, unnest(range(x_dim * y_dim)) AS place
          FROM (SELECT DISTINCT volume_id, z, x_dim, y_dim FROM image JOIN scan_volumes USING (volume_id)))
)
SELECT volume_id, z, x_dim, y_dim, list(brightness ORDER BY place) AS pixels,
       (count(*) - count(brightness))::INT AS missing_count
FROM cells LEFT JOIN image USING (volume_id, x, y, z) GROUP BY ALL"""

ORIENT_PLANES = f"""WITH {current_planes}, {plane_voxels("current_planes")}
SELECT volume_id, channel, z, variant, width AS x_dim, max(y) + 1 AS y_dim, list(value ORDER BY y, x) AS pixels
FROM {all_orientations_sql("voxels")} GROUP BY ALL"""

LABEL_VOXELS = f"""WITH {signed_voxels}
SELECT volume_id, x, y, z, {as_unsigned("d.distance")} AS distance, {label_expr(as_unsigned("d.distance"))} AS label,
       d.label AS label_compat
FROM dist d"""

JOIN_CHANNELS = f"WITH {unsigned_voxels} FROM joined"

FIBRE_CONTEXT_CUBES = f"""WITH {unsigned_voxels}
SELECT c.volume_id, c.x, c.y, c.z, c.brightness,
       list(i.brightness ORDER BY (i.x, i.y, i.z) = (c.x, c.y, c.z), i.x, i.y, i.z) AS neighbours
FROM joined c JOIN image i
  ON i.volume_id = c.volume_id AND abs(i.x - c.x) <= 10 AND abs(i.y - c.y) <= 10 AND abs(i.z - c.z) <= 10
WHERE c.distance = 0 GROUP BY ALL"""

DROP_UNKNOWN = f"WITH {unsigned_voxels} FROM labelled"

IN_BOUNDS = f"""
WITH cells AS (
    SELECT *, x + dx AS a, y + dy AS b, z + dz AS c, x_dim::BIGINT * y_dim AS area
    FROM (SELECT DISTINCT volume_id, x, y, z, x_dim, y_dim, max(z) OVER (PARTITION BY volume_id) + 1 AS z_dim
          FROM image_voxels JOIN scan_volumes USING (volume_id)), {frame(1, 1, 1)}
)
SELECT volume_id, x, y, z,
       count(*) FILTER (least(a, b, c) >= 0 AND a < x_dim AND b < y_dim AND c < z_dim)::INT AS geometric_cells,
       count(*) FILTER (least(a, b, c) >= 0 AND a <= x_dim AND b <= y_dim
                        AND c * area + b * x_dim + a < area * z_dim)::INT AS compat_cells
FROM cells GROUP BY ALL"""

NEIGHBOURHOOD = f"""WITH {unsigned_voxels}
SELECT volume_id, x, y, z, brightness, {vector} FROM {frame_cells_sql("image", (2, 1, 1))} GROUP BY ALL"""

NEIGHBOURHOOD_COMPAT = f"""WITH {signed_voxels}, {moved}
SELECT volume_id, x, y, z, brightness, {vector}
FROM {_wrapped_cells_sql("(SELECT * EXCLUDE (place), x AS p, y AS q FROM indexed)")} GROUP BY ALL"""

TO_SAMPLES = f"WITH {unsigned_voxels} {samples((1, 1, 1))}"

TO_SAMPLES_COMPAT = f"""WITH {signed_voxels}, {compat_samples}
SELECT * EXCLUDE (variant, src_x, src_y) FROM compat_samples WHERE variant = 'rotate0_nomirror'"""

WIDE_FRAME_SAMPLES = (
    f"WITH {unsigned_voxels} {samples((4, 4, 1))} HAVING count(*) = 243"
)

AUGMENT = f"WITH {unsigned_voxels} {oriented_samples((2, 1, 0))}"

AUGMENT_COMPAT = f"WITH {signed_voxels}, {compat_samples} FROM compat_samples"

_ORIENTED = f"WITH {unsigned_voxels} FROM ({oriented_samples((1, 1, 1))})"
ROTATE0_NOMIRROR = f"{_ORIENTED} WHERE variant = 'rotate0_nomirror'"
ROTATE0_MIRROR = f"{_ORIENTED} WHERE variant = 'rotate0_mirror'"
ROTATE90_NOMIRROR = f"{_ORIENTED} WHERE variant = 'rotate90_nomirror'"
ROTATE90_MIRROR = f"{_ORIENTED} WHERE variant = 'rotate90_mirror'"
ROTATE180_NOMIRROR = f"{_ORIENTED} WHERE variant = 'rotate180_nomirror'"
ROTATE180_MIRROR = f"{_ORIENTED} WHERE variant = 'rotate180_mirror'"
ROTATE270_NOMIRROR = f"{_ORIENTED} WHERE variant = 'rotate270_nomirror'"
ROTATE270_MIRROR = f"{_ORIENTED} WHERE variant = 'rotate270_mirror'"

NEIGHBOURHOOD_STATS = f"""WITH {unsigned_voxels}
SELECT volume_id, x, y, z, label, count(*)::INT AS cell_count, min(cell) AS min_brightness,
       max(cell) AS max_brightness, avg(cell) AS mean_brightness, var_pop(cell) AS var_brightness
FROM {frame_cells_sql("labelled", (2, 2, 1))} GROUP BY ALL"""

MEAN_VECTOR_BY_LABEL = f"""WITH {unsigned_voxels}
SELECT label, dx, dy, dz, count(*) AS cell_count, avg(cell) AS mean_brightness
FROM {frame_cells_sql("labelled", (2, 2, 1))} GROUP BY ALL"""

FOREGROUND_COMPONENTS = f"""WITH RECURSIVE {unsigned_voxels},
{_links_ctes("(FROM dist WHERE label = 'foreground')", "NOT centre")},
firsts(node, first) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT target, min(offer.first)
    FROM firsts offer JOIN links ON source = offer.node JOIN recurring.firsts known ON known.node = target
    WHERE offer.first < known.first GROUP BY target
)
SELECT n.volume_id, f.x AS first_x, f.y AS first_y, f.z AS first_z, count(*) AS voxel_count,
       max(n.x) - min(n.x) + 1 AS x_span, max(n.y) - min(n.y) + 1 AS y_span, max(n.z) - min(n.z) + 1 AS z_span
FROM firsts JOIN nodes n USING (node) JOIN nodes f ON f.node = first GROUP BY ALL"""

GROW_BRIGHT_REGIONS = f"""WITH RECURSIVE {unsigned_voxels},
{_links_ctes("(FROM image WHERE brightness >= 64)", "abs(dx) + abs(dy) + abs(dz) = 1")},
reached(node) AS (
    SELECT node FROM nodes WHERE brightness >= 128
    UNION SELECT target FROM reached JOIN links ON source = node
)
SELECT volume_id, x, y, z, brightness, label
FROM reached JOIN nodes USING (node) LEFT JOIN dist USING (volume_id, x, y, z)"""

TRACE_STEP_DISTANCE = f"""WITH RECURSIVE {unsigned_voxels}, {_links_ctes("dist", "NOT centre")},
steps(node, step_count) USING KEY (node) AS (
    SELECT node, 0 FROM nodes WHERE distance = 0
    UNION ALL
    SELECT DISTINCT target, step_count + 1 FROM steps JOIN links ON source = node
    WHERE target NOT IN (SELECT node FROM recurring.steps)
)
SELECT volume_id, x, y, z, distance, step_count FROM nodes LEFT JOIN steps USING (node)"""
