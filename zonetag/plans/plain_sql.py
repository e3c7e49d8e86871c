"""Reference implementations of the core jobs as brute-force DuckDB SQL over views of the input tables.

No job runs this SQL. It defines their expected results independently, for use in tests and for
checking a small extract without Spark.
"""

_NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:E[+-]?\d+)?"
_POSITION = f"({_NUMBER}) ({_NUMBER})(?: {_NUMBER})?"

# WKT grammar, applied after every coordinate tuple has been replaced with the placeholder p.
_LINE, _RING = r"\(p(,p)+\)", r"\(p(,p){3,}\)"
_POLYGON = rf"\({_RING}(,{_RING})*\)"
_MEMBER = (
    rf"(POINT ?Z?\(p\)|LINESTRING ?Z?{_LINE}|POLYGON ?Z?{_POLYGON}"
    rf"|MULTIPOINT ?Z?\((p|\(p\))(,p|,\(p\))*\)|MULTILINESTRING ?Z?\({_LINE}(,{_LINE})*\)"
    rf"|MULTIPOLYGON ?Z?\({_POLYGON}(,{_POLYGON})*\))"
)
_KIND = "((MULTI)?(POINT|LINESTRING|POLYGON)|GEOMETRYCOLLECTION)"
_GEOMETRY = (
    rf"{_MEMBER}|GEOMETRYCOLLECTION ?Z?\({_MEMBER}(,{_MEMBER})*\)|{_KIND} ?Z? EMPTY"
)


def _coordinates_sql(text: str, axis: int) -> str:
    return f"[try_cast(v AS double) FOR v IN regexp_extract_all({text}, '{_POSITION}', {axis})]"


def _parsed(table: str) -> str:
    """Build the CTEs for ``TABLE_parsed``: every row with its ``kind``, envelope and normalized WKT ``text``."""
    xs = _coordinates_sql("ring", 1)
    ys = _coordinates_sql("ring", 2)
    polygons = "array_to_string(regexp_extract_all(text, 'POLYGON[^A-DF-Y]*'), '')"
    rings = rf"regexp_extract_all({polygons}, '\([^()]*\)')"
    return rf"""
    {table}_tidied AS (
        SELECT *, row_number() OVER () AS row_no, regexp_replace(
            trim(regexp_replace(upper(wkt), '[[:space:]]+', ' ', 'g')), ' ?([(),]) ?', '\1', 'g') AS text
        FROM {table}),
    {table}_checked AS (
        SELECT *, {_coordinates_sql("text", 1)} AS xs, {_coordinates_sql("text", 2)} AS ys,
            strlen(wkt) = length(wkt)
            AND regexp_full_match(regexp_replace(text, '{_POSITION}', 'p', 'g'), '{_GEOMETRY}')
            AND len([v FOR v IN xs || ys IF isfinite(v) IS NOT TRUE]) = 0
            AND list_bool_and([{xs}[1] = {xs}[-1] AND {ys}[1] = {ys}[-1] FOR ring IN {rings}])
                IS NOT FALSE AS is_readable
        FROM {table}_tidied),
    {table}_parsed AS MATERIALIZED (
        SELECT *, IF(is_readable, regexp_extract(text, '{_KIND}'), NULL) AS kind,
            IF(is_readable, list_min(xs), NULL) AS minx, IF(is_readable, list_max(xs), NULL) AS maxx,
            IF(is_readable, list_min(ys), NULL) AS miny, IF(is_readable, list_max(ys), NULL) AS maxy
        FROM {table}_checked)"""


def _placed(table: str, key: str, label_col: str) -> str:
    """Build the CTEs for ``TABLE_placed``: the ``placement`` of every point within each area's envelope."""
    cross_product = "((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1))"
    return rf"""
    {table}_polygons AS (
        SELECT * EXCLUDE (texts), unnest(texts) AS polygon, generate_subscripts(texts, 1) AS polygon_no
        FROM (SELECT DISTINCT {key}, coalesce({label_col}, '') AS {label_col}, minx, maxx, miny, maxy,
                regexp_extract_all(text, '\((?:\([^()]*\),?)+\)') AS texts
            FROM {table}_parsed WHERE kind LIKE '%POLYGON')),
    {table}_edges AS (
        SELECT * EXCLUDE (xs, ys), unnest(xs[:-2]) AS x1, unnest(ys[:-2]) AS y1,
            unnest(xs[2:]) AS x2, unnest(ys[2:]) AS y2
        FROM (SELECT * EXCLUDE (polygon, ring), {_coordinates_sql("ring", 1)} AS xs, {_coordinates_sql("ring", 2)} AS ys
            FROM {table}_polygons, unnest(regexp_extract_all(polygon, '\([^()]*\)')) AS rings(ring))),
    {table}_rays AS (
        SELECT poi_id, {key}, {label_col}, polygon_no,
            bool_or(x BETWEEN least(x1, x2) AND greatest(x1, x2)
                AND abs({cross_product}) <= 1e-10 * (abs(x2 - x1) + abs(y2 - y1))) AS is_on,
            count_if((y1 > y) != (y2 > y) AND ({cross_product} > 0) = (y2 > y1)) % 2 = 1 AS is_odd
        FROM points JOIN {table}_edges
            ON y BETWEEN least(y1, y2) AND greatest(y1, y2) AND x BETWEEN minx AND maxx
        GROUP BY ALL),
    {table}_placed AS (
        SELECT poi_id, {key}, {label_col}, CASE WHEN bool_or(is_odd AND NOT is_on) THEN 'inside'
            WHEN bool_or(is_on) THEN 'border' ELSE 'outside' END AS placement
        FROM {table}_rays GROUP BY ALL),
    {table}_matches AS (SELECT * EXCLUDE (placement) FROM {table}_placed WHERE placement = 'inside'),
    {table}_tags AS (
        SELECT poi_id, min({key}) AS {key}, coalesce(arg_min({label_col}, {key}), '') AS {label_col}
        FROM points LEFT JOIN {table}_matches USING (poi_id) GROUP BY ALL)"""


def _boxes_intersect_sql(a: str, b: str) -> str:
    return " AND ".join(
        f"{a}.min{axis} <= {b}.max{axis} AND {b}.min{axis} <= {a}.max{axis}"
        for axis in "xy"
    )


def _cell_bounds_sql(axis: str, index: str) -> str:
    low, high = f"min{axis}", f"max{axis}"
    return f"""{low} + ({high} - {low}) / 7 * {index} AS {low},
        IF({index} = 6, e.{high}, e.{low} + (e.{high} - e.{low}) / 7 * ({index} + 1)) AS {high}"""


def _cell_index_sql(axis: str) -> str:
    low, high = f"min{axis}", f"max{axis}"
    return f"IF({high} = {low}, 0, least(floor(({axis} - {low}) / (({high} - {low}) / 7)), 6))"


_VIEWS = f"""WITH {_parsed("pois")}, {_parsed("boundaries")}, {_parsed("districts")},
    points AS (
        SELECT DISTINCT poi_id, account_id, occupancy, insured_value, minx AS x, miny AS y,
            coalesce(insured_value, 0) AS value
        FROM pois_parsed WHERE kind = 'POINT' AND minx IS NOT NULL),
    {_placed("boundaries", "boundary_id", "risk_label")},
    {_placed("districts", "district_id", "district_name")},
    extent AS (
        SELECT min(minx) AS minx, max(maxx) AS maxx, min(miny) AS miny, max(maxy) AS maxy,
            count(*) AS poi_rows, count(minx) AS envelope_rows
        FROM pois_parsed),
    cells AS (
        SELECT (7 * i + j)::int AS cell_id, {_cell_bounds_sql("x", "i")}, {_cell_bounds_sql("y", "j")}
        FROM extent AS e, range(7) AS along_x(i), range(7) AS along_y(j)),
    poi_cells AS (SELECT poi_id, cell_id FROM pois_parsed AS p JOIN cells AS c ON {_boxes_intersect_sql("p", "c")}),
    map_cells AS (
        SELECT row_no, cell_id FROM boundaries_parsed AS b JOIN cells AS c ON {_boxes_intersect_sql("b", "c")})
"""

GEOMETRY_ENVELOPES = f"""{_VIEWS}
    SELECT 'poi' AS side, poi_id AS record_id, kind AS geometry_kind, minx, maxx, miny, maxy
    FROM pois_parsed
    UNION SELECT 'boundary', boundary_id, kind, minx, maxx, miny, maxy FROM boundaries_parsed"""

POI_EXTENT = f"{_VIEWS} SELECT * FROM extent"

POI_CELLS_CLOSED = f"{_VIEWS} SELECT * FROM poi_cells"

POINT_HOME_CELL = f"""{_VIEWS}
    SELECT poi_id, x, y, (7 * {_cell_index_sql("x")} + {_cell_index_sql("y")})::int AS cell_id FROM points, extent"""

CELL_HISTOGRAM = f"""{_VIEWS}
    SELECT cell_id, count(poi_id) AS poi_rows, min(poi_id) AS min_poi_id, max(poi_id) AS max_poi_id
    FROM cells LEFT JOIN poi_cells USING (cell_id) GROUP BY ALL"""

BOUNDARY_CELLS = f"""{_VIEWS}
    SELECT boundary_id, cell_id
    FROM boundaries_parsed
    LEFT JOIN (SELECT * FROM map_cells SEMI JOIN poi_cells USING (cell_id)) USING (row_no)
    WHERE minx IS NOT NULL"""

TAG_POINTS = f"""{_VIEWS}
    SELECT p.poi_id, t.poi_id IS NOT NULL AS has_point, boundary_id,
        coalesce(risk_label, '') AS risk_label
    FROM pois AS p LEFT JOIN boundaries_tags AS t ON p.poi_id = t.poi_id"""

TAG_POINTS_ALL_MATCHES = f"""{_VIEWS}
    SELECT *, count(*) OVER (PARTITION BY poi_id) AS match_count FROM boundaries_matches"""

EXPOSURE_BY_LABEL = f"""{_VIEWS}
    SELECT (2 - grouping(risk_label) - grouping(occupancy))::int AS group_level, risk_label, occupancy,
        count(*) AS poi_count, coalesce(sum(value), 0)::bigint AS total_value
    FROM points JOIN boundaries_tags USING (poi_id) GROUP BY ROLLUP (risk_label, occupancy)"""

STACKED_POSITIONS = f"""{_VIEWS}
    SELECT x, y, count(*) AS poi_count, count(DISTINCT account_id) AS account_count,
        sum(value)::bigint AS total_value, min(poi_id) AS first_poi_id, risk_label
    FROM points JOIN boundaries_tags USING (poi_id) GROUP BY ALL HAVING account_count >= 3"""

MAP_COVERAGE_BY_DISTRICT = f"""{_VIEWS}
    SELECT district_id, district_name, count(*) AS poi_count,
        count(*) - count(boundary_id) AS unmapped_count, sum(value)::bigint AS total_value,
        sum(IF(boundary_id IS NULL, value, 0))::bigint AS unmapped_value
    FROM points JOIN boundaries_tags USING (poi_id) JOIN districts_tags USING (poi_id) GROUP BY ALL"""

LOSS_SHARE_BY_LABEL = f"""{_VIEWS}
    SELECT risk_label, count(*) AS poi_count, count_if(had_loss)::bigint AS loss_count, severity,
        count_if(had_loss) / count(*) AS loss_share
    FROM boundaries_tags JOIN poi_losses USING (poi_id) LEFT JOIN risk_classes USING (risk_label)
    WHERE had_loss IS NOT NULL GROUP BY ALL"""
