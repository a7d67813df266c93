"""DuckDB SQL for queries whose result plain SQL can state, used to test the Spark versions.

Each constant reads the input tables as views named after them and returns the same columns as its query.
"""

_NUM = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"

_ZONES_CTE = rf"""
zones_used AS (
    SELECT line_no, TRY_CAST(trim(zone_id) AS INTEGER) AS zone_id, trim(zone_name) AS zone_name,
           TRY_CAST(trim(lon_min) AS DOUBLE) AS a_lon, TRY_CAST(trim(lon_max) AS DOUBLE) AS b_lon,
           TRY_CAST(trim(lat_min) AS DOUBLE) AS a_lat, TRY_CAST(trim(lat_max) AS DOUBLE) AS b_lat
    FROM zone_rows
    WHERE regexp_full_match(coalesce(trim(zone_id), ''), '[+-]?\d+')
      AND regexp_full_match(coalesce(trim(lon_min), ''), '{_NUM}')
      AND regexp_full_match(coalesce(trim(lon_max), ''), '{_NUM}')
      AND regexp_full_match(coalesce(trim(lat_min), ''), '{_NUM}')
      AND regexp_full_match(coalesce(trim(lat_max), ''), '{_NUM}')
),
zones_first AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY line_no) AS rn FROM zones_used
),
catalog AS (
    SELECT line_no, zone_id, zone_name,
           least(a_lon, b_lon) AS lon_min, greatest(a_lon, b_lon) AS lon_max,
           least(a_lat, b_lat) AS lat_min, greatest(a_lat, b_lat) AS lat_max,
           (least(a_lon, b_lon) + greatest(a_lon, b_lon)) / 2 AS centroid_lon,
           (least(a_lat, b_lat) + greatest(a_lat, b_lat)) / 2 AS centroid_lat
    FROM zones_first WHERE rn = 1
)"""

# Clean zone rectangles from the zone file.
ZONE_CATALOG_SQL = f"""
WITH {_ZONES_CTE}
SELECT zone_id, zone_name, lon_min, lon_max, lat_min, lat_max, centroid_lon, centroid_lat FROM catalog
"""

# Every other zone ranked by centroid haversine distance (radius 6371 km), ties by file order.
ZONE_PROXIMITY_SQL = f"""
WITH {_ZONES_CTE},
pairs AS (
    SELECT a.zone_id, b.zone_id AS other_zone_id, b.line_no AS other_line,
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin(radians(b.centroid_lat - a.centroid_lat) / 2), 2)
               + cos(radians(a.centroid_lat)) * cos(radians(b.centroid_lat))
                 * pow(sin(radians(b.centroid_lon - a.centroid_lon) / 2), 2)))) AS distance_km
    FROM catalog a JOIN catalog b ON a.zone_id <> b.zone_id
)
SELECT zone_id, other_zone_id, distance_km,
       CAST(row_number() OVER (PARTITION BY zone_id ORDER BY distance_km, other_line) AS INTEGER) AS rank
FROM pairs
"""

# Zone type classes, area, median-filled population and density.
ZONE_ATTRIBUTES_SQL = f"""
WITH {_ZONES_CTE},
med AS (SELECT median(CAST(population AS DOUBLE)) AS m FROM zone_facts WHERE population IS NOT NULL),
z AS (
    SELECT c.zone_id,
           CASE WHEN c.zone_id <= 5 THEN 'commercial' WHEN c.zone_id <= 10 THEN 'residential' ELSE 'transit_hub' END
               AS zone_type,
           greatest((c.lon_max - c.lon_min) * 111.32 * cos(radians((c.lat_min + c.lat_max) / 2))
                    * (c.lat_max - c.lat_min) * 111.32, 0.01) AS area_km2,
           coalesce(CAST(f.population AS DOUBLE), (SELECT m FROM med)) AS population
    FROM catalog c LEFT JOIN zone_facts f ON f.zone_id = c.zone_id
)
SELECT zone_id, zone_type,
       CAST(zone_type = 'commercial' AS INTEGER) AS zone_type_commercial,
       CAST(zone_type = 'residential' AS INTEGER) AS zone_type_residential,
       CAST(zone_type = 'transit_hub' AS INTEGER) AS zone_type_transit_hub,
       area_km2, population, population / area_km2 AS density
FROM z
"""

# Bounding boxes of the road nodes and of the zones.
ROAD_EXTENT_SQL = f"""
WITH {_ZONES_CTE}
SELECT 'road_nodes' AS source, min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat
FROM road_nodes
UNION ALL
SELECT 'zones', min(lon_min), max(lon_max), min(lat_min), max(lat_max) FROM catalog
"""

# Hourly weather flags, one row per distinct hour.
WEATHER_FEATURES_SQL = """
SELECT DISTINCT obs_time,
       coalesce(precipitation > 0, false) AS is_raining,
       CAST(CASE WHEN temperature_2m < 15 THEN 0 WHEN temperature_2m > 28 THEN 2 ELSE 1 END AS INTEGER)
           AS temperature_bucket
FROM weather_hourly
"""

# Plausible metered trips with km, whole-second duration and speed.
PLAUSIBLE_METERED_TRIPS_SQL = """
WITH t AS (
    SELECT pickup_at, dropoff_at, trip_distance, fare_amount, passenger_count, pu_location_id, do_location_id,
           trip_distance * 1.60934 AS trip_km,
           CAST(floor(epoch(dropoff_at)) - floor(epoch(pickup_at)) AS BIGINT) AS duration_s
    FROM metered_trips
)
SELECT *, trip_km / (duration_s / 3600.0) AS speed_kmh
FROM t
WHERE trip_distance > 0.1 AND fare_amount > 2.5 AND duration_s BETWEEN 60 AND 10800
  AND trip_km / (duration_s / 3600.0) <= 100
"""


def _curated_cte() -> str:
    """Curated trips in SQL: usable lines, one per trip, endpoints mapped into the city frame, zones of both ends."""
    from cityflow.config import CITY_FRAME as dst
    from cityflow.config import TRACK_FRAME as src

    def remap(v, smin, sspan, dmin, dspan):
        rel = f"(({v}) - ({smin!r})) / ({sspan!r})"
        return f"CASE WHEN {v} IS NULL THEN NULL ELSE ({dmin!r}) + greatest(0.0, least(1.0, {rel})) * ({dspan!r}) END"

    return f"""
{_ZONES_CTE},
track_lines AS (
    SELECT *, TRY_CAST(polyline AS DOUBLE[][]) AS pts FROM trip_tracks
    WHERE coalesce(NOT missing_data, true) AND polyline IS NOT NULL AND trim(polyline) NOT IN ('', '[]')
),
track_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY start_epoch NULLS FIRST,
               coalesce(len(pts), -1) DESC, polyline NULLS FIRST, call_type NULLS FIRST, origin_call NULLS FIRST,
               origin_stand NULLS FIRST, taxi_id NULLS FIRST, day_type NULLS FIRST, missing_data NULLS FIRST) AS rn
    FROM track_lines
),
track_ends AS (
    SELECT trip_id, call_type, taxi_id, to_timestamp(start_epoch) AS start_time,
           CAST(len(pts) AS INTEGER) AS n_points,
           pts[1][1] AS o_x, pts[1][2] AS o_y, pts[len(pts)][1] AS d_x, pts[len(pts)][2] AS d_y
    FROM track_ranked WHERE rn = 1 AND pts IS NOT NULL AND len(pts) > 0
),
track_mapped AS (
    SELECT trip_id, call_type, taxi_id, start_time, strftime(start_time, '%Y-%m') AS year_month, n_points,
           {remap('o_x', src.lon_min, src.lon_span, dst.lon_min, dst.lon_span)} AS origin_lon,
           {remap('o_y', src.lat_min, src.lat_span, dst.lat_min, dst.lat_span)} AS origin_lat,
           {remap('d_x', src.lon_min, src.lon_span, dst.lon_min, dst.lon_span)} AS dest_lon,
           {remap('d_y', src.lat_min, src.lat_span, dst.lat_min, dst.lat_span)} AS dest_lat
    FROM track_ends
),
origin_hit AS (
    SELECT t.trip_id, min(c.zone_id) AS zone_id FROM track_mapped t JOIN catalog c
      ON t.origin_lon BETWEEN c.lon_min AND c.lon_max AND t.origin_lat BETWEEN c.lat_min AND c.lat_max
    GROUP BY t.trip_id
),
dest_hit AS (
    SELECT t.trip_id, min(c.zone_id) AS zone_id FROM track_mapped t JOIN catalog c
      ON t.dest_lon BETWEEN c.lon_min AND c.lon_max AND t.dest_lat BETWEEN c.lat_min AND c.lat_max
    GROUP BY t.trip_id
),
curated AS (
    SELECT t.*, coalesce(o.zone_id, 0) AS origin_zone_id, coalesce(oc.zone_name, 'Out-of-bounds') AS origin_zone_name,
           coalesce(d.zone_id, 0) AS dest_zone_id, coalesce(dc.zone_name, 'Out-of-bounds') AS dest_zone_name
    FROM track_mapped t
    LEFT JOIN origin_hit o ON o.trip_id = t.trip_id LEFT JOIN catalog oc ON oc.zone_id = o.zone_id
    LEFT JOIN dest_hit d ON d.trip_id = t.trip_id LEFT JOIN catalog dc ON dc.zone_id = d.zone_id
),
kpi AS (
    SELECT trip_id, start_time, n_points, origin_zone_name, CAST(date_trunc('week', start_time) AS DATE) AS week_start,
           CAST(hour(start_time) AS INTEGER) AS hour, origin_zone_id AS zone_id, dest_zone_id
    FROM curated
)"""


_CURATED = _curated_cte()

# The curated trip table.
CURATED_TRIPS_SQL = f"""
WITH {_CURATED}
SELECT trip_id, call_type, taxi_id, start_time, year_month, n_points, origin_lon, origin_lat, dest_lon, dest_lat,
       origin_zone_id, origin_zone_name, dest_zone_id, dest_zone_name
FROM curated
"""

# Distinct trips per week and origin zone.
WEEKLY_TRIPS_PER_ZONE_SQL = f"""
WITH {_CURATED}
SELECT week_start, zone_id, origin_zone_name AS zone_name, count(DISTINCT trip_id) AS trips
FROM kpi WHERE zone_id > 0 GROUP BY week_start, zone_id, origin_zone_name
"""

# Trip count and mean duration (n_points x 15 s) per week and origin zone.
WEEKLY_AVG_DURATION_SQL = f"""
WITH {_CURATED}
SELECT week_start, zone_id, count(*) AS n_trips, avg(n_points * 15 / 60.0) AS avg_duration_min
FROM kpi GROUP BY week_start, zone_id
"""

# Trips per week, hour and zone, with zone 0 as the week-hour total.
HOURLY_TRIP_COUNTS_SQL = f"""
WITH {_CURATED}
SELECT week_start, hour AS hour_of_day, zone_id, count(*) AS trip_count FROM kpi WHERE zone_id > 0
GROUP BY week_start, hour, zone_id
UNION ALL
SELECT week_start, hour, 0, count(*) FROM kpi WHERE zone_id > 0 GROUP BY week_start, hour
"""

# All-history trips per zone divided by 7.
NAIVE_DAILY_FORECAST_SQL = f"""
WITH {_CURATED}
SELECT zone_id, count(*) AS total_trips, count(*) / 7.0 AS forecast FROM kpi WHERE zone_id > 0 GROUP BY zone_id
"""

# Origin-destination counts between zoned trips with each pair's share of its origin.
OD_FLOWS_SQL = f"""
WITH {_CURATED},
pairs AS (SELECT zone_id AS origin_zone_id, dest_zone_id, count(*) AS n_trips FROM kpi
          WHERE zone_id > 0 AND dest_zone_id > 0 GROUP BY zone_id, dest_zone_id)
SELECT origin_zone_id, dest_zone_id, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY origin_zone_id) AS share,
       origin_zone_id = dest_zone_id AS is_intra
FROM pairs
"""

# Trips for every (weekday Sunday=1, hour), zero-filled.
WEEKDAY_HOUR_HEATMAP_SQL = f"""
WITH {_CURATED},
cells AS (SELECT d AS day_of_week, h AS hour FROM range(1, 8) t(d), range(0, 24) u(h)),
counts AS (SELECT dayofweek(start_time) + 1 AS day_of_week, hour(start_time) AS hour, count(*) AS trips
           FROM curated GROUP BY 1, 2)
SELECT CAST(c.day_of_week AS INTEGER) AS day_of_week, CAST(c.hour AS INTEGER) AS hour,
       coalesce(n.trips, 0) AS trips
FROM cells c LEFT JOIN counts n ON n.day_of_week = c.day_of_week AND n.hour = c.hour
"""

# The three busiest hours per week and zone, ties to the smaller hour.
PEAK_HOURS_SQL = f"""
WITH {_CURATED},
c AS (SELECT week_start, zone_id, hour, count(*) AS trips FROM kpi WHERE zone_id > 0 GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start, zone_id ORDER BY trips DESC, hour) AS rank FROM c)
SELECT week_start, zone_id, CAST(rank AS INTEGER) AS rank, hour, trips FROM r WHERE rank <= 3
"""

# Zone-weeks with supply below 2 and more than 50 trips, scored trips - 100 x supply.
COVERAGE_GAP_SQL = f"""
WITH {_CURATED},
w AS (SELECT week_start, zone_id, origin_zone_name AS zone_name, count(DISTINCT trip_id) AS trips
      FROM kpi WHERE zone_id > 0 GROUP BY 1, 2, 3)
SELECT w.week_start, w.zone_id, w.zone_name, w.trips, f.supply_level, w.trips - 100 * f.supply_level AS gap_score
FROM w JOIN zone_facts f ON f.zone_id = w.zone_id
WHERE f.supply_level IS NOT NULL AND f.supply_level < 2 AND w.trips > 50
"""


def _haversine(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return (f"2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2))))")


def _points_cte() -> str:
    """One row per point of every usable, deduplicated track, mapped into the city frame with a clamp flag."""
    from cityflow.config import CITY_FRAME as dst
    from cityflow.config import TRACK_FRAME as src

    def axis(v, smin, sspan, dmin, dspan):
        rel = f"(({v}) - ({smin!r})) / ({sspan!r})"
        mapped = f"CASE WHEN {v} IS NULL THEN NULL ELSE ({dmin!r}) + greatest(0.0, least(1.0, {rel})) * ({dspan!r}) END"
        clamp = f"CASE WHEN {v} IS NULL THEN false ELSE {rel} < 0 OR {rel} > 1 END"
        return mapped, clamp

    x, cx = axis("p[1]", src.lon_min, src.lon_span, dst.lon_min, dst.lon_span)
    y, cy = axis("p[2]", src.lat_min, src.lat_span, dst.lat_min, dst.lat_span)
    return f""",
track_points_raw AS (
    SELECT trip_id, unnest(pts) AS p, unnest(generate_series(0, len(pts) - 1)) AS point_index
    FROM track_ranked WHERE rn = 1 AND pts IS NOT NULL
),
track_points AS (
    SELECT trip_id, CAST(point_index AS INTEGER) AS point_index, p[1] AS raw_lon, p[2] AS raw_lat,
           {x} AS lon, {y} AS lat, ({cx}) OR ({cy}) AS clamped
    FROM track_points_raw
)"""


_POINTS = _CURATED + _points_cte()

# One line per trip id among usable lines.
DEDUP_TRIP_TRACKS_SQL = f"""
WITH {_CURATED}
SELECT trip_id, call_type, origin_call, origin_stand, taxi_id, start_epoch, day_type, missing_data, polyline
FROM track_ranked WHERE rn = 1
"""

# Every track point in the city frame with its clamp flag.
REMAP_TRACK_POINTS_SQL = f"""
WITH {_POINTS}
SELECT trip_id, point_index, raw_lon, raw_lat, lon, lat, clamped FROM track_points
"""

# Length of every track along its mapped points (segments touching a null coordinate count 0).
TRACK_LENGTH_SQL = f"""
WITH {_POINTS},
seg AS (
    SELECT trip_id, lon, lat, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat
    FROM track_points WINDOW w AS (PARTITION BY trip_id ORDER BY point_index)
)
SELECT trip_id, CAST(count(*) AS INTEGER) AS n_points,
       coalesce(sum(CASE WHEN lon IS NULL OR lat IS NULL OR plon IS NULL OR plat IS NULL THEN 0.0
                    ELSE {_haversine('plon', 'plat', 'lon', 'lat')} END), 0.0) AS length_km
FROM seg GROUP BY trip_id
"""

# Points per trip and zone (lowest containing id, 0 if none) with first and last index.
ASSIGN_ZONE_POINTS_SQL = f"""
WITH {_POINTS},
hits AS (
    SELECT p.trip_id, p.point_index, coalesce(min(c.zone_id), 0) AS zone_id
    FROM track_points p LEFT JOIN catalog c
      ON p.lon BETWEEN c.lon_min AND c.lon_max AND p.lat BETWEEN c.lat_min AND c.lat_max
    WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL
    GROUP BY p.trip_id, p.point_index
)
SELECT trip_id, zone_id, count(*) AS n_points, min(point_index) AS first_index, max(point_index) AS last_index
FROM hits GROUP BY trip_id, zone_id
"""

# Every zone containing each curated origin, or -1.
ALL_CONTAINING_ZONES_SQL = f"""
WITH {_CURATED}
SELECT t.trip_id, coalesce(c.zone_id, -1) AS zone_id
FROM curated t LEFT JOIN catalog c
  ON t.origin_lon BETWEEN c.lon_min AND c.lon_max AND t.origin_lat BETWEEN c.lat_min AND c.lat_max
"""

# Curated trips with a straight-line length between 0.5 and 20 km.
DISTANCE_BAND_FILTER_SQL = f"""
WITH {_CURATED},
d AS (SELECT trip_id, {_haversine('origin_lon', 'origin_lat', 'dest_lon', 'dest_lat')} AS distance_km FROM curated)
SELECT trip_id, distance_km FROM d WHERE distance_km BETWEEN 0.5 AND 20
"""

# Counts, mean straight-line km and mean duration per call type and overall.
TRIP_SUMMARY_SQL = f"""
WITH {_CURATED}
SELECT call_type, count(*) AS n_trips,
       avg({_haversine('origin_lon', 'origin_lat', 'dest_lon', 'dest_lat')}) AS mean_km,
       avg(n_points * 15 / 60.0) AS mean_duration_min
FROM curated GROUP BY ROLLUP (call_type)
"""

# Out-of-zone and clamp rates of trip ends with the gate status.
MAPPING_AUDIT_SQL = f"""
WITH {_POINTS},
ends AS (
    SELECT c.trip_id, c.origin_zone_id, c.dest_zone_id, o.clamped AS oc, d.clamped AS dc
    FROM curated c
    JOIN track_points o ON o.trip_id = c.trip_id AND o.point_index = 0
    JOIN track_points d ON d.trip_id = c.trip_id AND d.point_index = c.n_points - 1
),
s AS (
    SELECT count(*) AS n_trips,
           CASE WHEN count(*) > 0 THEN avg(CAST(origin_zone_id = 0 AS DOUBLE)) END AS origin_out_of_zone_rate,
           CASE WHEN count(*) > 0 THEN avg(CAST(dest_zone_id = 0 AS DOUBLE)) END AS dest_out_of_zone_rate,
           CASE WHEN count(*) > 0 THEN avg(CAST(oc AS DOUBLE)) END AS origin_clamp_rate,
           CASE WHEN count(*) > 0 THEN avg(CAST(dc AS DOUBLE)) END AS dest_clamp_rate
    FROM ends
)
SELECT *, CASE WHEN n_trips = 0 OR origin_out_of_zone_rate > 0.3 OR dest_out_of_zone_rate > 0.3 THEN 'fail'
               WHEN origin_clamp_rate > 0.1 OR dest_clamp_rate > 0.1 THEN 'warn' ELSE 'ok' END AS status
FROM s
"""

_KPI_LONG = f"""
{_CURATED},
weekly AS (SELECT week_start, zone_id, count(DISTINCT trip_id) AS trips FROM kpi WHERE zone_id > 0 GROUP BY 1, 2),
durations AS (SELECT week_start, zone_id, avg(n_points * 15 / 60.0) AS v FROM kpi GROUP BY 1, 2),
hours AS (SELECT week_start, zone_id, hour, count(*) AS trips FROM kpi WHERE zone_id > 0 GROUP BY 1, 2, 3),
peaks AS (SELECT *, row_number() OVER (PARTITION BY week_start, zone_id ORDER BY trips DESC, hour) AS rank FROM hours),
gaps AS (SELECT w.week_start, w.zone_id, w.trips - 100 * f.supply_level AS v FROM weekly w
         JOIN zone_facts f ON f.zone_id = w.zone_id
         WHERE f.supply_level IS NOT NULL AND f.supply_level < 2 AND w.trips > 50),
long_rows AS (
    SELECT 'trips_per_zone' AS kpi_name, week_start, zone_id, CAST(trips AS DOUBLE) AS metric_value,
           'trips_per_zone' AS detail FROM weekly
    UNION ALL SELECT 'avg_trip_duration', week_start, zone_id, v, 'avg_trip_duration' FROM durations
    UNION ALL SELECT 'peak_demand_hours', week_start, zone_id, CAST(trips AS DOUBLE),
                     'rank=' || rank || ',hour=' || hour FROM peaks WHERE rank <= 3
    UNION ALL SELECT 'coverage_gap', week_start, zone_id, v, 'coverage_gap' FROM gaps
),
kpis AS (
    SELECT 'casablanca' AS city, l.kpi_name, l.week_start, l.zone_id, c.zone_name, l.metric_value, l.detail
    FROM long_rows l LEFT JOIN catalog c ON c.zone_id = l.zone_id
)"""

# The long weekly KPI table.
WEEKLY_KPI_SQL = f"""
WITH {_KPI_LONG}
SELECT city, kpi_name, week_start, zone_id, zone_name, metric_value, detail FROM kpis
"""

# The 16 newest rows of each KPI.
KPI_BOARD_SQL = f"""
WITH {_KPI_LONG},
r AS (SELECT *, row_number() OVER (PARTITION BY kpi_name ORDER BY week_start DESC, zone_id, detail) AS board_rank
      FROM kpis)
SELECT kpi_name, CAST(board_rank AS INTEGER) AS board_rank, week_start, zone_id, zone_name, metric_value, detail
FROM r WHERE board_rank <= 16
"""

_GRID = f"""
{_CURATED},
slot_counts AS (
    SELECT origin_zone_id AS zone_id, to_timestamp(floor(epoch(start_time) / 1800) * 1800) AS slot_start,
           count(*) AS trip_count
    FROM curated WHERE origin_zone_id > 0 GROUP BY 1, 2
),
slots AS (
    SELECT unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 30 MINUTE)) AS slot_start
    FROM slot_counts HAVING count(*) > 0
),
grid AS (
    SELECT c.zone_id, s.slot_start, coalesce(n.trip_count, 0) AS trip_count
    FROM catalog c CROSS JOIN slots s
    LEFT JOIN slot_counts n ON n.zone_id = c.zone_id AND n.slot_start = s.slot_start
)"""

# Trips per zone and 30-minute slot on the dense grid.
SLOT_DEMAND_GRID_SQL = f"""
WITH {_GRID}
SELECT zone_id, slot_start, trip_count FROM grid
"""

# One-day and one-week lags and the previous week's mean per zone and slot.
DEMAND_LAG_FEATURES_SQL = f"""
WITH {_GRID}
SELECT zone_id, slot_start,
       lag(trip_count, 48, 0) OVER w AS demand_lag_1d,
       lag(trip_count, 336, 0) OVER w AS demand_lag_7d,
       coalesce(avg(trip_count) OVER (w ROWS BETWEEN 336 PRECEDING AND 1 PRECEDING), 0.0) AS rolling_7d_mean,
       trip_count
FROM grid WINDOW w AS (PARTITION BY zone_id ORDER BY slot_start)
"""

# Places strictly inside each zone and the attractiveness score.
ZONE_ATTRACTIVENESS_SQL = f"""
WITH {_ZONES_CTE},
med AS (SELECT median(CAST(population AS DOUBLE)) AS m FROM zone_facts WHERE population IS NOT NULL),
pop AS (SELECT c.zone_id, coalesce(CAST(f.population AS DOUBLE), (SELECT m FROM med)) AS population
        FROM catalog c LEFT JOIN zone_facts f ON f.zone_id = c.zone_id),
n AS (SELECT c.zone_id, count(p.place_id) AS n_places FROM catalog c LEFT JOIN places p
        ON p.lon > c.lon_min AND p.lon < c.lon_max AND p.lat > c.lat_min AND p.lat < c.lat_max GROUP BY c.zone_id)
SELECT pop.zone_id, n.n_places, 0.30 * pop.population + 3 * n.n_places AS score
FROM pop JOIN n ON n.zone_id = pop.zone_id
"""


def _bearing(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    y = f"sin(radians(({lon2}) - ({lon1}))) * cos(radians({lat2}))"
    x = (f"cos(radians({lat1})) * sin(radians({lat2})) - "
         f"sin(radians({lat1})) * cos(radians({lat2})) * cos(radians(({lon2}) - ({lon1})))")
    return f"fmod(degrees(atan2({y}, {x})) + 360.0, 360.0)"


# Trips heading toward the centre (-7.620, 33.588): bearing within 60 degrees of the bearing to it.
INBOUND_FLAG_SQL = f"""
WITH {_CURATED},
b AS (SELECT trip_id, origin_lon, origin_lat, dest_lon, dest_lat,
             {_bearing('origin_lon', 'origin_lat', 'dest_lon', 'dest_lat')} AS bearing_deg,
             {_bearing('origin_lon', 'origin_lat', '-7.62', '33.588')} AS centre_bearing_deg FROM curated)
SELECT trip_id, bearing_deg, centre_bearing_deg,
       coalesce(CASE WHEN (origin_lon = dest_lon AND origin_lat = dest_lat) OR (origin_lon = -7.62 AND origin_lat = 33.588)
                     THEN false
                     ELSE least(abs(bearing_deg - centre_bearing_deg), 360.0 - abs(bearing_deg - centre_bearing_deg)) < 60
                END, false) AS inbound
FROM b
"""

# Start times moved by 3,652 days with the shifted hour and whether the weekday is kept.
SHIFT_TRIP_TIMES_SQL = f"""
WITH {_CURATED}
SELECT trip_id, start_time, start_time + INTERVAL 3652 DAY AS shifted_time,
       CAST(hour(start_time + INTERVAL 3652 DAY) AS INTEGER) AS hour,
       dayofweek(start_time + INTERVAL 3652 DAY) = dayofweek(start_time) AS weekday_kept
FROM curated
"""

_FEATURES = f"""
{_GRID},
lags AS (
    SELECT zone_id, slot_start, lag(trip_count, 48, 0) OVER w AS demand_lag_1d,
           lag(trip_count, 336, 0) OVER w AS demand_lag_7d,
           coalesce(avg(trip_count) OVER (w ROWS BETWEEN 336 PRECEDING AND 1 PRECEDING), 0.0) AS rolling_7d_mean,
           trip_count
    FROM grid WINDOW w AS (PARTITION BY zone_id ORDER BY slot_start)
),
med AS (SELECT median(CAST(population AS DOUBLE)) AS m FROM zone_facts WHERE population IS NOT NULL),
attrs AS (
    SELECT c.zone_id,
           coalesce(CAST(f.population AS DOUBLE), (SELECT m FROM med))
             / greatest((c.lon_max - c.lon_min) * 111.32 * cos(radians((c.lat_min + c.lat_max) / 2))
                        * (c.lat_max - c.lat_min) * 111.32, 0.01) AS density,
           CAST(c.zone_id > 5 AND c.zone_id <= 10 AS INTEGER) AS zone_type_residential,
           CAST(c.zone_id <= 5 AS INTEGER) AS zone_type_commercial,
           CAST(c.zone_id > 10 AS INTEGER) AS zone_type_transit_hub
    FROM catalog c LEFT JOIN zone_facts f ON f.zone_id = c.zone_id
),
weather AS (
    SELECT DISTINCT obs_time, coalesce(precipitation > 0, false) AS is_raining,
           CASE WHEN temperature_2m < 15 THEN 0 WHEN temperature_2m > 28 THEN 2 ELSE 1 END AS temperature_bucket
    FROM weather_hourly
),
features AS (
    SELECT l.zone_id, CAST(coalesce(CAST(floor(a.density) AS INTEGER), 5000) AS INTEGER) AS zone_population_density,
           coalesce(a.zone_type_residential, 0) AS zone_type_residential,
           coalesce(a.zone_type_commercial, 0) AS zone_type_commercial,
           coalesce(a.zone_type_transit_hub, 0) AS zone_type_transit_hub,
           l.slot_start, CAST(hour(l.slot_start) AS INTEGER) AS hour_of_day,
           CAST(dayofweek(l.slot_start) + 1 AS INTEGER) AS day_of_week,
           dayofweek(l.slot_start) IN (0, 6) AS is_weekend, dayofweek(l.slot_start) = 5 AS is_friday,
           coalesce(w.is_raining, false) AS is_raining, CAST(coalesce(w.temperature_bucket, 1) AS INTEGER) AS temperature_bucket,
           l.demand_lag_1d, l.demand_lag_7d, l.rolling_7d_mean, l.trip_count
    FROM lags l LEFT JOIN attrs a ON a.zone_id = l.zone_id
    LEFT JOIN weather w ON w.obs_time = date_trunc('hour', l.slot_start)
)"""

# The zone x 30-minute feature table.
DEMAND_FEATURES_SQL = f"""
WITH {_FEATURES}
SELECT * FROM features
"""

# Train / test tag of every feature row at 2014-05-01.
TIME_SPLIT_SQL = f"""
WITH {_FEATURES}
SELECT zone_id, slot_start, CASE WHEN slot_start < TIMESTAMPTZ '2014-05-01 00:00:00+00' THEN 'train' ELSE 'test' END AS split
FROM features
"""

# Nearest road node (Euclidean degrees, ties by smallest id) of both ends of every curated trip.
SNAP_TO_ROAD_NODES_SQL = f"""
WITH {_CURATED},
ends AS (SELECT trip_id, 'origin' AS "end", origin_lon AS lon, origin_lat AS lat FROM curated
         UNION ALL SELECT trip_id, 'dest', dest_lon, dest_lat FROM curated),
ranked AS (
    SELECT e.trip_id, e."end", n.node_id, e.lon, e.lat, n.lon AS n_lon, n.lat AS n_lat,
           row_number() OVER (PARTITION BY e.trip_id, e."end"
                              ORDER BY pow(n.lon - e.lon, 2) + pow(n.lat - e.lat, 2), n.node_id) AS rn
    FROM ends e CROSS JOIN road_nodes n
)
SELECT trip_id, "end", node_id, {_haversine('lon', 'lat', 'n_lon', 'n_lat')} * 1000.0 AS snap_m
FROM ranked WHERE rn = 1
"""
