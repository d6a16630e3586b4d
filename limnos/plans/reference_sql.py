"""Reference SQL (DuckDB dialect) stating what jobs return, for testing the Spark plans.

Each constant reads the landed tables as views under their own names. The
spatial statements test every point against every edge, without buckets, so they
check the bucketed Spark joins independently.
"""

from __future__ import annotations

from limnos import settings


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_PARAMS = _quoted(settings.SELECTED_PARAMETERS)
_SITE_TYPES = _quoted(settings.SITE_TYPES)
_MEDIA = _quoted(settings.SAMPLE_MEDIA)
_RESULT_TEXT = [
    "org_id", "site_id", "start_date", "start_time", "time_zone", "characteristic", "value_original",
    "limit_value_original", "fraction", "unit", "limit_unit", "detection_condition", "result_comment",
    "temperature_basis", "media", "result_id", "activity_id", "result_status", "value_type", "method_id",
]
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_TRIM = r"regexp_replace({c}, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"


def _parsed(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_matches({t}, {_NUM}) THEN CAST({t} AS DOUBLE) END"


CROSSWALK_SQL = "SELECT unnest(char_names) AS characteristic, parameter FROM param_groups"

VOCABULARY_SQL = "SELECT DISTINCT characteristic FROM char_vocab WHERE characteristic IS NOT NULL"

_NAMES_CTE = f"""cw AS ({CROSSWALK_SQL}),
voc AS ({VOCABULARY_SQL}),
sel AS (SELECT DISTINCT characteristic FROM cw WHERE parameter IN ({_PARAMS})
        AND characteristic IN (SELECT characteristic FROM voc))"""

SELECT_CHARACTERISTICS_SQL = f"WITH {_NAMES_CTE} SELECT characteristic FROM sel"

VALIDATE_CHARACTERISTICS_SQL = f"""WITH {_NAMES_CTE}
SELECT DISTINCT characteristic,
       EXISTS (SELECT 1 FROM voc WHERE voc.characteristic = cw.characteristic) AS is_valid
FROM cw WHERE characteristic IS NOT NULL"""

SIMILAR_CHARACTERISTICS_SQL = f"""WITH {_NAMES_CTE},
p AS (SELECT DISTINCT parameter, lower(parameter) AS lp, length(parameter) AS m,
             CAST(ceil(0.1 * length(parameter)) AS INTEGER) AS k
      FROM param_groups WHERE parameter IN ({_PARAMS})),
v AS (SELECT characteristic, lower(characteristic) AS lv FROM voc),
s AS (SELECT DISTINCT p.parameter, v.characteristic
      FROM p CROSS JOIN v,
           range(1, greatest(length(v.lv), 1) + 1) AS r(i),
           range(greatest(p.m - p.k, 0), p.m + p.k + 1) AS n(len)
      WHERE levenshtein(substring(v.lv, CAST(r.i AS INTEGER), CAST(n.len AS INTEGER)), p.lp) <= p.k)
SELECT s.parameter, s.characteristic,
       EXISTS (SELECT 1 FROM cw WHERE cw.parameter = s.parameter AND cw.characteristic = s.characteristic) AS selected
FROM s"""

NAMES_REPORT_SQL = f"""WITH sim AS ({SIMILAR_CHARACTERISTICS_SQL})
SELECT parameter, CASE WHEN selected THEN 'selected' ELSE 'not selected' END AS section, characteristic AS line
FROM sim"""

COERCE_NUMERIC_SQL = f"""SELECT org_id, site_id, start_date, start_time, time_zone, characteristic,
       value AS value_original, limit_value AS limit_value_original,
       {_parsed('value')} AS value, {_parsed('limit_value')} AS limit_value,
       fraction, unit, limit_unit, detection_condition, result_comment, temperature_basis, media,
       result_id, activity_id, result_status, value_type, method_id, landed_at
FROM wq_results"""


def _blanked(source: str) -> str:
    cols = []
    for c in ["org_id", "site_id", "start_date", "start_time", "time_zone", "characteristic", "value_original",
              "limit_value_original", "value", "limit_value", "fraction", "unit", "limit_unit",
              "detection_condition", "result_comment", "temperature_basis", "media", "result_id", "activity_id",
              "result_status", "value_type", "method_id", "landed_at"]:
        if c in _RESULT_TEXT:
            cols.append(f"CASE WHEN {c} IN ('', ' ', '<Blank>') THEN NULL ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return "SELECT " + ", ".join(cols) + f" FROM ({source})"


BLANK_TO_NULL_SQL = _blanked(COERCE_NUMERIC_SQL)
ARRANGE_COLUMNS_SQL = BLANK_TO_NULL_SQL

UNPARSED_VALUES_SQL = f"""SELECT value_original, count(*) AS n_rows FROM ({BLANK_TO_NULL_SQL})
WHERE value IS NULL AND value_original IS NOT NULL GROUP BY value_original"""

ATTACH_PARAMETER_SQL = f"""WITH b AS ({BLANK_TO_NULL_SQL}), cw AS ({CROSSWALK_SQL})
SELECT b.*, cw.parameter FROM b LEFT JOIN cw ON b.characteristic = cw.characteristic"""

REQUEST_FILTER_SQL = f"""SELECT r.* FROM wq_results r
WHERE r.media IN ({_MEDIA}) AND r.start_date BETWEEN '{settings.START_DATE}' AND '{settings.END_DATE}'
  AND EXISTS (SELECT 1 FROM wq_sites s WHERE s.site_id = r.site_id AND s.site_type IN ({_SITE_TYPES}))"""

CHANGED_PARTITIONS_SQL = """WITH c AS (SELECT site_id, grid_id, characteristic, result_count, count(*) AS n
           FROM wq_inventory GROUP BY ALL),
p AS (SELECT site_id, grid_id, characteristic, result_count, count(*) AS n FROM wq_inventory_prev GROUP BY ALL),
d AS (SELECT coalesce(c.grid_id, p.grid_id) AS grid_id, coalesce(c.characteristic, p.characteristic) AS characteristic
      FROM c FULL JOIN p ON c.site_id IS NOT DISTINCT FROM p.site_id AND c.grid_id IS NOT DISTINCT FROM p.grid_id
        AND c.characteristic IS NOT DISTINCT FROM p.characteristic
        AND c.result_count IS NOT DISTINCT FROM p.result_count
      WHERE c.n IS DISTINCT FROM p.n)
SELECT DISTINCT grid_id, characteristic,
       EXISTS (SELECT 1 FROM wq_inventory i WHERE i.grid_id = d.grid_id AND i.characteristic = d.characteristic)
         AS in_current
FROM d"""

SITES_IN_BOX_SQL = """SELECT site_id, provider, datum, lon, lat FROM wq_sites
WHERE lon BETWEEN -122 AND -108 AND lat BETWEEN 35 AND 45"""

ATTACH_DATUM_SQL = """SELECT i.site_id, i.org_id, i.org_name, i.provider, i.site_type, i.characteristic, i.lon, i.lat,
       i.grid_id, i.result_count, s.datum
FROM wq_inventory i LEFT JOIN wq_sites s ON i.site_id = s.site_id"""

# NAD27 -> WGS84 by geocentric translation (Clarke 1866, shift -8, 160, 176 m), as in limnos.functions.datum.
_NAD27 = """
n27 AS (SELECT *, radians(lat) AS _phi, radians(lon) AS _lam FROM {src}),
x27 AS (SELECT *, 6378206.4 / sqrt(1 - (1 - pow(6356583.8 / 6378206.4, 2)) * pow(sin(_phi), 2)) AS _n FROM n27),
g27 AS (SELECT *, _n * cos(_phi) * cos(_lam) - 8 AS _x, _n * cos(_phi) * sin(_lam) + 160 AS _y,
               _n * pow(6356583.8 / 6378206.4, 2) * sin(_phi) + 176 AS _z FROM x27),
w27 AS (SELECT *, sqrt(_x * _x + _y * _y) AS _p,
               atan2(_z * 6378137.0, sqrt(_x * _x + _y * _y) * (6378137.0 * (1 - 1 / 298.257223563))) AS _th FROM g27),
h27 AS (SELECT *, degrees(atan2(_y, _x)) AS _lon84,
               degrees(atan2(_z + ((pow(6378137.0, 2) - pow(6378137.0 * (1 - 1 / 298.257223563), 2))
                                   / pow(6378137.0 * (1 - 1 / 298.257223563), 2))
                                  * (6378137.0 * (1 - 1 / 298.257223563)) * pow(sin(_th), 3),
                             _p - (1 / 298.257223563) * (2 - 1 / 298.257223563) * 6378137.0 * pow(cos(_th), 3)))
                 AS _lat84 FROM w27)"""

_INV_COLUMNS = "site_id, org_id, org_name, provider, site_type, characteristic, lon, lat, grid_id, result_count, datum"


def _harmonized(src: str, keep_null: bool = False) -> str:
    where = "" if keep_null else "WHERE datum IS NOT NULL"
    return _NAD27.format(src=f"(SELECT * FROM {src} {where})") + f""",
hd AS (SELECT site_id, org_id, org_name, provider, site_type, characteristic,
              CASE WHEN datum = 'NAD27' THEN _lon84 ELSE lon END AS lon,
              CASE WHEN datum = 'NAD27' THEN _lat84 ELSE lat END AS lat, grid_id, result_count,
              CASE WHEN datum IN ('NAD83', 'WGS84', 'UNKWN', 'OTHER', 'NAD27') THEN 'WGS84' ELSE datum END AS datum
       FROM h27)"""


HARMONIZE_DATUM_SQL = f"WITH ad AS ({ATTACH_DATUM_SQL}), {_harmonized('ad')} SELECT {_INV_COLUMNS} FROM hd"

_SITES = "(SELECT *, NULL AS characteristic, NULL AS grid_id, NULL AS result_count FROM wq_sites)"
SITES_IN_NAD83_SQL = f"""WITH {_harmonized(_SITES)}
SELECT site_id, org_id, org_name, provider, site_type, lon, lat, CASE WHEN datum = 'WGS84' THEN 'NAD83' ELSE datum END AS datum FROM hd"""

MALFORMED_IDS_SQL = r"""SELECT DISTINCT site_id FROM wq_sites
WHERE regexp_extract(site_id, '[\pL\pM\pN_]+.*\S') <> '' AND site_id <> regexp_extract(site_id, '[\pL\pM\pN_]+.*\S')"""

LAYER_EXTENT_SQL = """WITH v AS (SELECT 'watersheds' AS layer, feature_id, lon, lat FROM watersheds
           UNION ALL SELECT 'lakes', feature_id, lon, lat FROM lakes
           UNION ALL SELECT 'flowlines', feature_id, lon, lat FROM flowlines)
SELECT layer, feature_id, min(lon) AS xmin, min(lat) AS ymin, max(lon) AS xmax, max(lat) AS ymax
FROM v GROUP BY GROUPING SETS ((layer), (layer, feature_id))"""


def _edges(table: str, ring: bool) -> str:
    part = "feature_id, part, ring" if ring else "feature_id, part"
    return f"""(SELECT feature_id, part, lon AS lon1, lat AS lat1, lon2, lat2 FROM (
        SELECT *, lead(lon) OVER w AS lon2, lead(lat) OVER w AS lat2 FROM {table}
        WINDOW w AS (PARTITION BY {part} ORDER BY seq))
      WHERE lon2 IS NOT NULL AND NOT (lon = lon2 AND lat = lat2))"""


def _near(points: str, edges: str, radius_m: float) -> str:
    """Distinct (lon, lat, feature_id) within radius_m of an edge arc, testing all pairs."""
    r = settings.EARTH_RADIUS_M
    return f"""(SELECT DISTINCT lon, lat, feature_id FROM (
  SELECT p.lon, p.lat, e.feature_id,
         cos(radians(p.lat)) * cos(radians(p.lon)) AS px, cos(radians(p.lat)) * sin(radians(p.lon)) AS py,
         sin(radians(p.lat)) AS pz,
         cos(radians(e.lat1)) * cos(radians(e.lon1)) AS ax, cos(radians(e.lat1)) * sin(radians(e.lon1)) AS ay,
         sin(radians(e.lat1)) AS az,
         cos(radians(e.lat2)) * cos(radians(e.lon2)) AS bx, cos(radians(e.lat2)) * sin(radians(e.lon2)) AS by_,
         sin(radians(e.lat2)) AS bz
  FROM {points} p CROSS JOIN {edges} e) q,
  LATERAL (SELECT ay * bz - az * by_ AS nx0, az * bx - ax * bz AS ny0, ax * by_ - ay * bx AS nz0) n0,
  LATERAL (SELECT sqrt(nx0 * nx0 + ny0 * ny0 + nz0 * nz0) AS nn, px * ax + py * ay + pz * az AS pa,
                  px * bx + py * by_ + pz * bz AS pb, ax * bx + ay * by_ + az * bz AS ab) n1,
  LATERAL (SELECT CASE WHEN nn > 1e-15 AND pb - ab * pa >= 0 AND pa - ab * pb >= 0
                       THEN asin(least(abs((px * nx0 + py * ny0 + pz * nz0) / nn), 1.0))
                       ELSE least(2 * asin(least(sqrt(pow(px - ax, 2) + pow(py - ay, 2) + pow(pz - az, 2)) / 2, 1.0)),
                                  2 * asin(least(sqrt(pow(px - bx, 2) + pow(py - by_, 2) + pow(pz - bz, 2)) / 2, 1.0)))
                  END * {r} AS d) dist
  WHERE d <= {radius_m})"""


def _inside(points: str, edges: str) -> str:
    """Distinct (lon, lat, feature_id) strictly inside a polygon part by the northward ray parity test."""
    return f"""(SELECT DISTINCT lon, lat, feature_id FROM (
  SELECT p.lon, p.lat, e.feature_id, e.part, count(*) AS n FROM {points} p JOIN {edges} e
    ON ((e.lon1 <= p.lon AND p.lon < e.lon2) OR (e.lon2 <= p.lon AND p.lon < e.lon1))
   AND (tan(radians(e.lat1)) * sin(radians(e.lon2 - p.lon)) + tan(radians(e.lat2)) * sin(radians(p.lon - e.lon1)))
       / sin(radians(e.lon2 - e.lon1)) > tan(radians(p.lat))
  GROUP BY ALL) WHERE n % 2 = 1)"""


def _in_or_near(points: str, table: str, radius_m: float) -> str:
    edges = _edges(table, ring=True)
    return f"({_inside(points, edges)} UNION {_near(points, edges, max(radius_m, 1e-3))})"


def _area_inventory(keep_null: bool = False) -> str:
    return f"""WITH {_NAMES_CTE},
ai0 AS (SELECT i.*, s.datum FROM wq_inventory i JOIN wq_sites s ON i.site_id = s.site_id
        WHERE i.site_type IN ({_SITE_TYPES}) AND i.characteristic IN (SELECT characteristic FROM sel)),
{_harmonized('ai0', keep_null)},
pts AS (SELECT DISTINCT lon, lat FROM hd WHERE lon IS NOT NULL AND lat IS NOT NULL),
hit AS (SELECT DISTINCT lon, lat FROM {_in_or_near('pts', 'watersheds', 0.0)})
SELECT {_INV_COLUMNS} FROM hd WHERE (lon, lat) IN (SELECT (lon, lat) FROM hit)"""


AREA_INVENTORY_SQL = _area_inventory()
KEEP_NULL_DATUM_INVENTORY_SQL = _area_inventory(keep_null=True)


def _over_area(body: str) -> str:
    return f"WITH area AS ({AREA_INVENTORY_SQL}) {body}"


SITE_COUNTS_SQL = _over_area("""SELECT site_id, lon, lat, datum, grid_id, characteristic,
       CAST(coalesce(sum(result_count), 0) AS BIGINT) AS results_count FROM area GROUP BY ALL""")

OVERSIZED_SITES_SQL = f"SELECT * FROM ({SITE_COUNTS_SQL}) WHERE results_count > {settings.MAX_RESULTS}"

INVENTORY_SUMMARY_SQL = _over_area("""SELECT characteristic, count(*) AS n_sites,
       CASE WHEN count(result_count) = count(*) THEN sum(result_count) END AS n_records FROM area GROUP BY ALL""")

SITE_DICTIONARY_SQL = _over_area("SELECT DISTINCT site_id, site_type, lon, lat FROM area")

PROVIDER_ROW_SHARE_SQL = _over_area("""SELECT provider, 100.0 * count(*) / (SELECT count(*) FROM area) AS percent_rows
FROM area GROUP BY provider""")

PROVIDER_SITE_SHARE_SQL = _over_area("""SELECT provider,
       100.0 * count(DISTINCT site_id) / (SELECT count(DISTINCT site_id) FROM area) AS percent_sites
FROM area GROUP BY provider""")

CHARACTERISTICS_PER_SITE_SQL = _over_area("""SELECT site_id, provider, org_name, true AS by_org, count(*) AS n_rows
FROM area GROUP BY ALL
UNION ALL SELECT site_id, provider, NULL, false, count(*) FROM area GROUP BY site_id, provider""")

TOP_SITES_SQL = _over_area("""SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, site_id, provider, org_name) AS INTEGER)
         AS rank, site_id, provider, org_name, n_rows
FROM (SELECT site_id, provider, org_name, count(*) AS n_rows FROM area GROUP BY ALL)
ORDER BY rank LIMIT 6""")

TOP_SITE_DETAIL_SQL = _over_area("""SELECT * FROM area WHERE site_id = (
  SELECT site_id FROM (SELECT site_id, provider, org_name, count(*) AS n FROM area GROUP BY ALL)
  ORDER BY n DESC, site_id, provider, org_name LIMIT 1)""")

RICH_SITE_CHARACTERISTICS_SQL = _over_area("""SELECT DISTINCT characteristic FROM area WHERE site_id IN (
  SELECT site_id FROM area GROUP BY site_id, provider, org_name HAVING count(*) = 13)""")

SITE_WATERSHEDS_SQL = _over_area(f""", d AS (SELECT DISTINCT site_id, site_type, lon, lat FROM area),
hit AS (SELECT DISTINCT h.lon, h.lat, w.lake_w_state
        FROM {_in_or_near('(SELECT DISTINCT lon, lat FROM d)', 'watersheds', 0.0)} h
        JOIN (SELECT DISTINCT feature_id, lake_w_state FROM watersheds) w ON h.feature_id = w.feature_id)
SELECT d.site_id, d.site_type, d.lon, d.lat, hit.lake_w_state FROM d LEFT JOIN hit ON d.lon = hit.lon AND d.lat = hit.lat""")

_R = settings.WATERBODY_DISTANCE_M

SITES_NEAR_STREAMS_SQL = _over_area(f""", pts AS (SELECT DISTINCT lon, lat FROM area)
SELECT DISTINCT site_id FROM area WHERE (lon, lat) IN (
  SELECT (lon, lat) FROM {_near('pts', _edges('flowlines', ring=False), _R)})""")

SITES_NEAR_LAKES_SQL = _over_area(f""", pts AS (SELECT DISTINCT lon, lat FROM area)
SELECT DISTINCT site_id FROM area WHERE (lon, lat) IN (SELECT (lon, lat) FROM {_in_or_near('pts', 'lakes', _R)})""")

WATERBODY_CATEGORY_SQL = f"""WITH s AS ({SITES_NEAR_STREAMS_SQL}), l AS ({SITES_NEAR_LAKES_SQL}),
ids AS (SELECT DISTINCT site_id FROM ({AREA_INVENTORY_SQL}))
SELECT site_id, CASE WHEN site_id IN (SELECT site_id FROM s) THEN '{settings.CATEGORY_STREAM}'
                     WHEN site_id IN (SELECT site_id FROM l) THEN '{settings.CATEGORY_LAKE}'
                     ELSE '{settings.CATEGORY_NEITHER}' END AS stream_order_category FROM ids"""

SITES_IN_AREA_SQL = f"""WITH ad AS ({ATTACH_DATUM_SQL}), {_harmonized('ad')},
pts AS (SELECT DISTINCT lon, lat FROM hd WHERE lon IS NOT NULL AND lat IS NOT NULL),
hit AS (SELECT DISTINCT lon, lat FROM {_in_or_near('pts', 'watersheds', 0.0)})
SELECT {_INV_COLUMNS} FROM hd WHERE (lon, lat) IN (SELECT (lon, lat) FROM hit)"""

_CELL_SITES = """(SELECT DISTINCT *, NULL AS characteristic, NULL AS result_count,
    CAST(CAST(least(greatest(floor((lat + 90) / 2), 0), 89) * 180 + least(greatest(floor((lon + 180) / 2), 0), 179) + 1 AS BIGINT) AS VARCHAR) AS grid_id
  FROM wq_sites)"""
BUFFERED_INVENTORY_SQL = f"""WITH {_harmonized(_CELL_SITES)},
pts AS (SELECT DISTINCT lon, lat FROM hd WHERE lon IS NOT NULL AND lat IS NOT NULL),
hit AS (SELECT DISTINCT lon, lat FROM {_in_or_near('pts', 'watersheds', 5000.0)}),
r AS (SELECT site_id, characteristic, count(*) AS n FROM wq_results
      WHERE media IN ({_MEDIA}) AND start_date BETWEEN '{settings.START_DATE}' AND '{settings.END_DATE}'
        AND characteristic IN ({SELECT_CHARACTERISTICS_SQL}) GROUP BY ALL)
SELECT site_id, org_id, org_name, provider, site_type, r.characteristic, lon, lat, grid_id, r.n AS result_count, datum
FROM hd JOIN r USING (site_id) WHERE site_type IN ({_SITE_TYPES}) AND (lon, lat) IN (SELECT (lon, lat) FROM hit)"""

_MALFORMED = r"(regexp_extract({c}, '[\pL\pM\pN_]+.*\S') <> '' AND {c} <> regexp_extract({c}, '[\pL\pM\pN_]+.*\S'))"

WELL_FORMED_SITES_SQL = f"SELECT * FROM ({SITE_COUNTS_SQL}) WHERE NOT {_MALFORMED.format(c='site_id')}"


def _capacity_bins(max_results: int = settings.MAX_RESULTS, max_sites: int = settings.MAX_SITES) -> str:
    """Greedy bins per (cell, name) as a recursive walk down the ordered rows."""
    split = f"b.total + o.results_count > {max_results} OR b.n + 1 > {max_sites}"
    return f"""WITH RECURSIVE wf AS ({WELL_FORMED_SITES_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY grid_id, characteristic
                                   ORDER BY results_count DESC, site_id, lon, lat, datum) AS rn FROM wf),
b AS (SELECT grid_id, characteristic, rn, results_count AS total, 1 AS n, 1 AS bin FROM o WHERE rn = 1
      UNION ALL
      SELECT o.grid_id, o.characteristic, o.rn,
             CASE WHEN {split} THEN o.results_count ELSE b.total + o.results_count END,
             CASE WHEN {split} THEN 1 ELSE b.n + 1 END,
             CASE WHEN {split} THEN b.bin + 1 ELSE b.bin END
      FROM b JOIN o ON o.grid_id = b.grid_id AND o.characteristic = b.characteristic AND o.rn = b.rn + 1)
SELECT o.site_id, o.lon, o.lat, o.datum, o.grid_id, o.characteristic, o.results_count, CAST(b.bin AS INTEGER) AS bin
FROM o JOIN b ON o.grid_id = b.grid_id AND o.characteristic = b.characteristic AND o.rn = b.rn"""


CAPACITY_BINS_SQL = _capacity_bins()

DOWNLOAD_PLAN_SQL = f"""WITH bins AS ({CAPACITY_BINS_SQL}), sc AS ({SITE_COUNTS_SQL}),
good AS (SELECT *, dense_rank() OVER (PARTITION BY grid_id ORDER BY characteristic, bin) AS num, true AS pull_by_id
         FROM bins),
mx AS (SELECT coalesce(max(num), 0) AS m FROM good),
bad AS (SELECT sc.*, (SELECT m FROM mx) + dense_rank() OVER (ORDER BY site_id) AS num, false AS pull_by_id
        FROM sc WHERE {_MALFORMED.format(c='site_id')}),
allp AS (SELECT site_id, lat, lon, datum, grid_id, characteristic, results_count, num, pull_by_id FROM good
         UNION ALL SELECT site_id, lat, lon, datum, grid_id, characteristic, results_count, num, pull_by_id FROM bad),
w AS (SELECT length(CAST(max(num) AS VARCHAR)) AS width FROM allp)
SELECT site_id, lat, lon, datum, grid_id, characteristic, results_count,
       grid_id || '_' || lpad(CAST(num AS VARCHAR), CAST((SELECT width FROM w) AS INTEGER), '0') AS download_grp, pull_by_id
FROM allp"""

NUMBER_BATCHES_SQL = DOWNLOAD_PLAN_SQL

SITE_BBOX_SQL = f"""SELECT download_grp, min(lon) - 0.005 AS xmin, min(lat) - 0.005 AS ymin,
       max(lon) + 0.005 AS xmax, max(lat) + 0.005 AS ymax FROM ({DOWNLOAD_PLAN_SQL}) GROUP BY download_grp"""

_REQUESTED = f"""SELECT * FROM wq_results
WHERE media IN ({_MEDIA}) AND start_date BETWEEN '{settings.START_DATE}' AND '{settings.END_DATE}'"""

_PLAN_KEYS = f"""plan AS ({DOWNLOAD_PLAN_SQL}),
bbox AS (SELECT download_grp, min(lon) - 0.005 AS xmin, min(lat) - 0.005 AS ymin,
                max(lon) + 0.005 AS xmax, max(lat) + 0.005 AS ymax FROM plan WHERE NOT pull_by_id GROUP BY download_grp),
id_keys AS (SELECT DISTINCT site_id, characteristic FROM plan WHERE pull_by_id),
box_keys AS (SELECT DISTINCT p.site_id, p.characteristic FROM plan p JOIN bbox b ON p.download_grp = b.download_grp
             JOIN wq_sites s ON s.site_id = p.site_id
             WHERE NOT p.pull_by_id AND s.lon BETWEEN b.xmin AND b.xmax AND s.lat BETWEEN b.ymin AND b.ymax)"""


def _fetch(keys: str) -> str:
    return f"""WITH {_PLAN_KEYS}
SELECT r.* FROM ({_REQUESTED}) r
WHERE EXISTS (SELECT 1 FROM {keys} k WHERE k.site_id = r.site_id AND k.characteristic = r.characteristic)"""


FETCH_BY_ID_SQL = _fetch("id_keys")
FETCH_BY_BBOX_SQL = _fetch("box_keys")
FETCH_RESULTS_SQL = _fetch("(SELECT * FROM id_keys UNION SELECT * FROM box_keys)")

DOWNLOAD_SUMMARY_SQL = f"""SELECT characteristic, count(DISTINCT site_id) AS n_sites, count(*) AS n_records
FROM ({FETCH_RESULTS_SQL}) GROUP BY characteristic"""


def _reconcile(full: bool) -> str:
    join = "FULL JOIN" if full else "LEFT JOIN"
    return f"""WITH a AS ({DOWNLOAD_SUMMARY_SQL}), e AS ({INVENTORY_SUMMARY_SQL}),
j AS (SELECT coalesce(a.characteristic, e.characteristic) AS characteristic,
             coalesce(a.n_sites, 0) AS n_sites, coalesce(a.n_records, 0) AS n_records,
             e.n_sites AS expected_sites, e.n_records AS expected_records
      FROM a {join} e ON a.characteristic = e.characteristic)
SELECT characteristic, n_sites, n_records, expected_sites, CAST(expected_records AS BIGINT) AS expected_records,
       expected_sites - n_sites AS diff_sites, CAST(expected_records - n_records AS BIGINT) AS diff_records,
       CASE WHEN expected_records IS NULL THEN 'unexpected' WHEN expected_records - n_records > 0 THEN 'shortfall'
            WHEN expected_records - n_records < 0 THEN 'surplus' ELSE 'match' END AS status
FROM j"""


DOWNLOAD_RECONCILIATION_SQL = _reconcile(False)
RECONCILE_COUNTS_FULL_SQL = _reconcile(True)


def _formatted(source: str) -> str:
    coerce = COERCE_NUMERIC_SQL.replace("FROM wq_results", f"FROM ({source})")
    return _blanked(coerce)


_FETCHED_FORMATTED = _formatted(FETCH_RESULTS_SQL)

_MISSING = """((value IS NULL AND limit_value IS NULL)
  OR coalesce(contains(lower(detection_condition), 'not reported'), false)
  OR coalesce(contains(lower(result_comment), 'analysis lost') OR contains(lower(result_comment), 'not analyzed')
              OR contains(lower(result_comment), 'not recorded') OR contains(lower(result_comment), 'not collected')
              OR contains(lower(result_comment), 'no measurement taken'), false))"""

FLAG_MISSING_SQL = f"SELECT *, {_MISSING} AS flag_missing_result FROM ({_FETCHED_FORMATTED})"

_KEY = "org_id, site_id, start_date, start_time, characteristic, fraction"
_ORDER = """time_zone, value_original, limit_value_original, value, limit_value, unit, limit_unit, detection_condition,
  result_comment, temperature_basis, media, result_id, activity_id, result_status, value_type, method_id, landed_at,
  parameter, flag_missing_result"""

_FLAGGED = f"""SELECT f.*, cw.parameter FROM ({_FETCHED_FORMATTED}) f
LEFT JOIN ({CROSSWALK_SQL}) cw ON f.characteristic = cw.characteristic"""

_OUT = """org_id, site_id, start_date, start_time, time_zone, characteristic, value_original, limit_value_original,
  value, limit_value, fraction, unit, limit_unit, detection_condition, result_comment, temperature_basis, media,
  result_id, activity_id, result_status, value_type, method_id, landed_at, parameter, flag_missing_result"""

FLAG_DUPLICATES_SQL = f"""SELECT {_OUT}, count(*) OVER (PARTITION BY {_KEY}) > 1 AS flag_duplicated_row
FROM (SELECT *, {_MISSING} AS flag_missing_result FROM ({_FLAGGED}))"""

REMOVE_DUPLICATES_SQL = f"""SELECT {_OUT}, flag_duplicated_row FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY {_ORDER}) AS _rn FROM ({FLAG_DUPLICATES_SQL}))
WHERE _rn = 1"""

CLEAN_RESULTS_SQL = REMOVE_DUPLICATES_SQL

_CLEANED_COLS = _OUT.replace("value, limit_value, fraction, unit,", "{value} AS value, limit_value, fraction, {unit} AS unit,")

_TEMP_HIT = "(value IS NOT NULL AND coalesce(contains(lower(unit), 'deg f'), false))"
_TEMP_VALUE = f"CASE WHEN {_TEMP_HIT} THEN (value - 32) * 5 / 9 ELSE value END"
_TEMP_UNIT = f"CASE WHEN {_TEMP_HIT} THEN 'deg C' ELSE unit END"
_COND_VALUE = """CASE WHEN value IS NOT NULL AND unit IS NULL THEN NULL
  WHEN value IS NOT NULL AND unit = 'mS/cm' THEN value * 1000 ELSE value END"""
_COND_UNIT = """CASE WHEN value IS NOT NULL AND unit IN ('mS/cm', 'umho/cm', 'uS/cm @25C') THEN 'uS/cm' ELSE unit END"""
_NIT_HIT = "(value IS NOT NULL AND coalesce(contains(lower(unit), 'ug/l'), false))"
_NIT_VALUE = f"CASE WHEN {_NIT_HIT} THEN value * 0.001 ELSE value END"
_NIT_UNIT = f"CASE WHEN {_NIT_HIT} THEN 'mg/L' ELSE unit END"
_BORROW_UNIT = "CASE WHEN value IS NOT NULL AND unit IS NULL THEN limit_unit ELSE unit END"


def _harmonize(source: str, rules: dict[str, tuple[str, str]], where: str = "") -> str:
    value = "CASE " + " ".join(f"WHEN parameter = '{p}' THEN {v}" for p, (v, _) in rules.items()) + " ELSE value END"
    unit = "CASE " + " ".join(f"WHEN parameter = '{p}' THEN {u}" for p, (_, u) in rules.items()) + " ELSE unit END"
    cols = _CLEANED_COLS.format(value=value, unit=unit)
    return f"SELECT {cols}, flag_duplicated_row FROM ({source}) {where}"


_DEFAULT_RULES = {"temperature": (_TEMP_VALUE, _TEMP_UNIT), "conductivity": (_COND_VALUE, _COND_UNIT)}

HARMONIZED_RESULTS_SQL = _harmonize(CLEAN_RESULTS_SQL, _DEFAULT_RULES)
CLEAN_BY_PARAMETER_SQL = HARMONIZED_RESULTS_SQL
CUSTOM_PARAMETER_CLEANER_SQL = _harmonize(CLEAN_RESULTS_SQL, {**_DEFAULT_RULES, "nitrate": (_NIT_VALUE, _NIT_UNIT)})
HARMONIZE_TEMPERATURE_SQL = _harmonize(CLEAN_RESULTS_SQL, _DEFAULT_RULES, "WHERE parameter = 'temperature'")
HARMONIZE_CONDUCTIVITY_SQL = _harmonize(CLEAN_RESULTS_SQL, _DEFAULT_RULES, "WHERE parameter = 'conductivity'")
HARMONIZE_NITRATE_SQL = _harmonize(
    CLEAN_RESULTS_SQL, {"nitrate": (_NIT_VALUE, _NIT_UNIT)}, "WHERE parameter = 'nitrate'"
)
CONDUCTIVITY_BORROW_LIMIT_UNIT_SQL = _harmonize(
    f"SELECT * REPLACE ({_BORROW_UNIT} AS unit) FROM ({CLEAN_RESULTS_SQL})",
    {"conductivity": ("CASE WHEN value IS NOT NULL AND unit = 'mS/cm' THEN value * 1000 ELSE value END", _COND_UNIT)},
    "WHERE parameter = 'conductivity'",
)

DROP_MISSING_SQL = f"SELECT * FROM ({HARMONIZED_RESULTS_SQL}) WHERE NOT flag_missing_result"

RECORDS_SUMMARY_SQL = f"""SELECT parameter, characteristic, unit, count(*) AS n_records FROM ({HARMONIZED_RESULTS_SQL})
GROUP BY ALL"""

ENRICHED_INVENTORY_SQL = f"""WITH a AS ({AREA_INVENTORY_SQL}), c AS ({WATERBODY_CATEGORY_SQL})
SELECT a.*, c.stream_order_category FROM a LEFT JOIN c ON a.site_id = c.site_id"""

ENRICHED_RESULTS_SQL = f"""WITH h AS ({DROP_MISSING_SQL}), c AS ({WATERBODY_CATEGORY_SQL}), d AS ({SITE_WATERSHEDS_SQL})
SELECT h.*, c.stream_order_category, d.site_type, d.lake_w_state
FROM h LEFT JOIN c ON h.site_id = c.site_id LEFT JOIN d ON h.site_id = d.site_id"""

COVERAGE_SQL = f"""WITH e AS (SELECT site_id, characteristic, TRY_CAST(start_date AS DATE) AS d, value
           FROM ({ENRICHED_RESULTS_SQL})),
y AS (SELECT site_id, characteristic, string_agg(CAST(yr AS VARCHAR), ', ' ORDER BY first_d, yr) AS years_coverage
      FROM (SELECT site_id, characteristic, year(d) AS yr, min(d) AS first_d FROM e WHERE d IS NOT NULL GROUP BY ALL)
      GROUP BY ALL),
m AS (SELECT site_id, characteristic, string_agg(CAST(mo AS VARCHAR), ', ' ORDER BY first_d, mo) AS months_coverage
      FROM (SELECT site_id, characteristic, month(d) AS mo, min(d) AS first_d FROM e WHERE d IS NOT NULL GROUP BY ALL)
      GROUP BY ALL),
s AS (SELECT site_id, characteristic, min(d) AS min_date, max(d) AS max_date, count(*) AS nbr_observations,
             CASE WHEN count(value) = count(*) THEN avg(value) END AS mean_value FROM e GROUP BY ALL)
SELECT s.site_id, s.characteristic, s.min_date, s.max_date, s.nbr_observations,
       coalesce(y.years_coverage, '') AS years_coverage, coalesce(m.months_coverage, '') AS months_coverage,
       s.mean_value,
       CASE WHEN s.nbr_observations <= 10 THEN '<10' WHEN s.nbr_observations <= 100 THEN '10-100'
            WHEN s.nbr_observations <= 1000 THEN '100-1,000' ELSE '>1,000' END AS nbr_obs_classes
FROM s LEFT JOIN y ON s.site_id = y.site_id AND s.characteristic = y.characteristic
       LEFT JOIN m ON s.site_id = m.site_id AND s.characteristic = m.characteristic"""

CATEGORY_SUMMARY_SQL = f"""SELECT parameter, stream_order_category, count(DISTINCT site_id) AS n_sites,
       count(*) AS n_records, min(TRY_CAST(start_date AS DATE)) AS min_date, max(TRY_CAST(start_date AS DATE)) AS max_date
FROM ({ENRICHED_RESULTS_SQL}) GROUP BY parameter, stream_order_category"""

OBSERVATION_CLASSES_SQL = f"SELECT * FROM ({COVERAGE_SQL}) WHERE nbr_obs_classes = '>1,000'"

LOCATE_COVERAGE_SQL = f"""WITH c AS ({COVERAGE_SQL}), p AS (SELECT DISTINCT site_id, lon, lat FROM ({AREA_INVENTORY_SQL}))
SELECT c.*, p.lon, p.lat FROM c LEFT JOIN p ON c.site_id = p.site_id"""

TEMPERATURE_COVERAGE_SQL = f"SELECT * FROM ({LOCATE_COVERAGE_SQL}) WHERE regexp_matches(characteristic, '[tT]emp')"

DATASET_PROFILE_SQL = f"""WITH plan AS ({DOWNLOAD_PLAN_SQL})
SELECT (SELECT count(*) FROM ({FETCH_RESULTS_SQL})) AS n_raw,
       (SELECT count(*) FROM ({HARMONIZED_RESULTS_SQL})) AS n_harmonized,
       (SELECT count(*) FROM ({_FLAGGED})) - (SELECT count(*) FROM ({HARMONIZED_RESULTS_SQL})) AS n_removed_duplicates,
       (SELECT count(DISTINCT site_id) FROM plan WHERE NOT pull_by_id) AS n_malformed_sites,
       (SELECT CAST(coalesce(sum(results_count), 0) AS BIGINT) FROM plan WHERE NOT pull_by_id) AS n_malformed_records,
       (SELECT count(DISTINCT site_id) FROM ({AREA_INVENTORY_SQL})) AS n_area_sites,
       (SELECT max(max_date) FROM ({COVERAGE_SQL})) AS latest_date,
       (SELECT list_sort(list(DISTINCT stream_order_category)) FROM ({ENRICHED_RESULTS_SQL})) AS categories"""

CELLS_IN_AREA_SQL = f"""WITH e AS {_edges('watersheds', ring=True)},
g AS (SELECT CAST(i + 1 AS VARCHAR) AS grid_id, (i % 180) * 2.0 - 180 AS xmin, floor(i / 180) * 2.0 - 90 AS ymin,
             (i % 180) * 2.0 - 178 AS xmax, floor(i / 180) * 2.0 - 88 AS ymax FROM range(16200) t(i)),
near AS (SELECT g.* FROM g WHERE xmax >= (SELECT min(lon) FROM watersheds) AND xmin <= (SELECT max(lon) FROM watersheds)
         AND ymax >= (SELECT min(lat) FROM watersheds) AND ymin <= (SELECT max(lat) FROM watersheds)),
seg AS (SELECT DISTINCT g.grid_id FROM near g JOIN e ON greatest(0.0,
          CASE WHEN e.lon2 <> e.lon1 THEN least((g.xmin - e.lon1) / (e.lon2 - e.lon1), (g.xmax - e.lon1) / (e.lon2 - e.lon1))
               WHEN e.lon1 BETWEEN g.xmin AND g.xmax THEN 0.0 ELSE 2.0 END,
          CASE WHEN e.lat2 <> e.lat1 THEN least((g.ymin - e.lat1) / (e.lat2 - e.lat1), (g.ymax - e.lat1) / (e.lat2 - e.lat1))
               WHEN e.lat1 BETWEEN g.ymin AND g.ymax THEN 0.0 ELSE 2.0 END)
        <= least(1.0,
          CASE WHEN e.lon2 <> e.lon1 THEN greatest((g.xmin - e.lon1) / (e.lon2 - e.lon1), (g.xmax - e.lon1) / (e.lon2 - e.lon1))
               WHEN e.lon1 BETWEEN g.xmin AND g.xmax THEN 1.0 ELSE -1.0 END,
          CASE WHEN e.lat2 <> e.lat1 THEN greatest((g.ymin - e.lat1) / (e.lat2 - e.lat1), (g.ymax - e.lat1) / (e.lat2 - e.lat1))
               WHEN e.lat1 BETWEEN g.ymin AND g.ymax THEN 1.0 ELSE -1.0 END)),
centres AS (SELECT grid_id, (xmin + xmax) / 2 AS lon, (ymin + ymax) / 2 AS lat FROM near),
inner_cells AS (SELECT c.grid_id FROM centres c WHERE (c.lon, c.lat) IN (
  SELECT (lon, lat) FROM {_inside('centres', _edges('watersheds', ring=True))}))
SELECT grid_id, xmin, ymin, xmax, ymax FROM g WHERE grid_id IN (SELECT grid_id FROM seg UNION SELECT grid_id FROM inner_cells)"""

CELL_NAME_PAIRS_SQL = f"""WITH {_NAMES_CTE}, cells AS ({CELLS_IN_AREA_SQL})
SELECT cells.grid_id, sel.characteristic FROM cells CROSS JOIN sel"""

BUILD_INVENTORY_SQL = f"""WITH pairs AS ({CELL_NAME_PAIRS_SQL}),
r AS (SELECT site_id, characteristic, count(*) AS n FROM wq_results
      WHERE media IN ({_MEDIA}) AND start_date BETWEEN '{settings.START_DATE}' AND '{settings.END_DATE}' GROUP BY ALL),
j AS (SELECT s.site_id, s.org_id, s.org_name, s.provider, s.site_type, r.characteristic, s.lon, s.lat,
             CAST(CAST(least(greatest(floor((s.lat + 90) / 2), 0), 89) * 180
                  + least(greatest(floor((s.lon + 180) / 2), 0), 179) + 1 AS BIGINT) AS VARCHAR) AS grid_id, r.n
      FROM r JOIN wq_sites s ON r.site_id = s.site_id
      WHERE s.site_type IN ({_SITE_TYPES}) AND s.lon IS NOT NULL AND s.lat IS NOT NULL)
SELECT site_id, org_id, org_name, provider, site_type, characteristic, lon, lat, grid_id,
       CAST(sum(n) AS BIGINT) AS result_count
FROM j WHERE (grid_id, characteristic) IN (SELECT (grid_id, characteristic) FROM pairs)
GROUP BY ALL HAVING sum(n) >= {settings.MIN_RESULTS}"""

AREA_POLYGONS_SQL = """WITH r AS (SELECT feature_id, part, ring, any_value(lake_w_state) AS lake_w_state,
                  list({'lon': lon, 'lat': lat} ORDER BY seq) AS pts FROM watersheds GROUP BY ALL)
SELECT feature_id, part, any_value(lake_w_state) AS lake_w_state,
       any_value(pts) FILTER (WHERE ring = 0) AS outline,
       coalesce(list(pts ORDER BY ring) FILTER (WHERE ring <> 0), []) AS holes
FROM r GROUP BY feature_id, part"""

DISSOLVE_FLOWLINES_SQL = """WITH l AS (SELECT comid, stream_order, feature_id, part,
                  list({'lon': lon, 'lat': lat} ORDER BY seq) AS line FROM flowlines GROUP BY ALL)
SELECT comid, stream_order, list(line ORDER BY feature_id, part) AS lines,
       CAST(sum(len(line)) AS BIGINT) AS n_vertices FROM l GROUP BY comid, stream_order"""

LANDING_LAG_SQL = """WITH r AS (SELECT DISTINCT result_id, org_id, site_id, characteristic, epoch_us(landed_at) AS landed FROM wq_results),
l AS (SELECT org_id, landed - min(landed) OVER (PARTITION BY site_id, characteristic) AS lag FROM r),
o AS (SELECT org_id, lag, row_number() OVER (PARTITION BY org_id ORDER BY lag) AS place, count(*) OVER (PARTITION BY org_id) AS n FROM l)
SELECT org_id, count(*) AS n_records, min(lag) FILTER (WHERE 100 * place >= 99 * n) / 86400e6 AS settled_lag_days,
       max(lag) / 86400e6 AS max_lag_days FROM o GROUP BY org_id"""

EXPORT_DATASETS_SQL = f"""SELECT 'harmonized_results' AS dataset, (SELECT count(*) FROM ({HARMONIZED_RESULTS_SQL})) AS n_rows
UNION ALL SELECT 'enriched_results', (SELECT count(*) FROM ({ENRICHED_RESULTS_SQL}))
UNION ALL SELECT 'enriched_inventory', (SELECT count(*) FROM ({ENRICHED_INVENTORY_SQL}))"""

_PREV = "FROM wq_inventory i JOIN wq_sites s"
assert _PREV in FETCH_RESULTS_SQL
_PREV_FETCH_SQL = FETCH_RESULTS_SQL.replace(_PREV, "FROM wq_inventory_prev i JOIN wq_sites s")
_PREV_PLAN_SQL = DOWNLOAD_PLAN_SQL.replace(_PREV, "FROM wq_inventory_prev i JOIN wq_sites s")

REFRESH_CHANGED_GROUPS_SQL = f"""WITH changed AS ({CHANGED_PARTITIONS_SQL}),
pp AS ({_PREV_PLAN_SQL}), cp AS ({DOWNLOAD_PLAN_SQL}),
pairs AS (SELECT DISTINCT site_id, characteristic FROM (
            SELECT grid_id, characteristic, site_id FROM pp UNION ALL SELECT grid_id, characteristic, site_id FROM cp) u
          WHERE EXISTS (SELECT 1 FROM changed c WHERE c.grid_id = u.grid_id AND c.characteristic = u.characteristic)),
pf AS ({_PREV_FETCH_SQL}), cf AS ({FETCH_RESULTS_SQL})
SELECT * FROM pf WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.site_id = pf.site_id AND p.characteristic = pf.characteristic)
UNION ALL
SELECT * FROM cf WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.site_id = cf.site_id AND p.characteristic = cf.characteristic)"""

RESUME_DOWNLOAD_SQL = FETCH_RESULTS_SQL
HARMONIZE_RESULTS_STREAM_SQL = HARMONIZED_RESULTS_SQL
