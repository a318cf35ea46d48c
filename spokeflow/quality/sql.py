"""DuckDB SQL equivalents of the data quality reports."""

from spokeflow.operators.sql import (
    FIRST_AND_VERSIONS_CTE,
    READINGS_CTE,
    RECORDS_CTE,
    SAMPLES_CTE,
)

VOLUME_BY_PREFIX = r"""
WITH lines AS (
    SELECT 'availability' AS feed, * FROM availability_lines
    UNION ALL SELECT 'stations', * FROM station_lines
),
grained AS (
    SELECT *, unnest(CASE WHEN regexp_matches(file_name, '^\d{4}-\d\d-\d\d-\d{6}-')
                          THEN ['year', 'month', 'day', 'hour'] ELSE ['undated'] END) AS grain
    FROM lines
)
SELECT feed, grain,
       left(file_name, CASE grain WHEN 'year' THEN 4 WHEN 'month' THEN 7 WHEN 'day' THEN 10
                                  WHEN 'hour' THEN 13 ELSE 0 END) AS prefix,
       count(DISTINCT folder) AS folder_count, count(DISTINCT (folder, file_name)) AS file_count,
       count(*) AS line_count, sum(strlen(line_text))::BIGINT AS text_bytes
FROM grained
GROUP BY ALL
"""

OUTAGES = """
WITH times AS (
    SELECT DISTINCT folder, updated_at FROM dock_readings
    WHERE updated_at BETWEEN fetched_at - INTERVAL 7 DAY AND fetched_at
),
gaps AS (
    SELECT folder, updated_at AS gap_start,
           lead(updated_at) OVER (PARTITION BY folder ORDER BY updated_at) AS gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM times
    QUALIFY gap_seconds > 3600
),
counted AS (
    SELECT *, (SELECT count(DISTINCT fetched_at) FROM dock_readings r
               WHERE r.folder = gaps.folder AND fetched_at > gap_start + INTERVAL 60 SECOND
                 AND fetched_at < gap_end) AS fetch_count
    FROM gaps
)
SELECT *, if(fetch_count = 0, 'collector_down', 'feed_stale') AS cause FROM counted
"""

LAGS = """
WITH lags AS (
    SELECT DISTINCT reading_id, folder, fetched_at::DATE AS fetch_date,
           (epoch_us(fetched_at) - epoch_us(updated_at)) / 1e6 AS age
    FROM dock_readings
),
days AS (
    SELECT folder, fetch_date, count(*) AS reading_count,
           count(*) FILTER (age IS NULL) AS undated_count,
           count(*) FILTER (age < 0) AS ahead_count,
           count(*) FILTER (age > 3600) AS late_count,
           list(age ORDER BY age) FILTER (age >= 0) AS ages
    FROM lags
    GROUP BY ALL
)
SELECT * EXCLUDE (ages), ages[(len(ages) + 1) // 2] AS median_lag,
       ages[(99 * len(ages) + 99) // 100] AS p99_lag, ages[-1] AS max_lag
FROM days
"""

DUPLICATES = f"""
WITH {READINGS_CTE}
SELECT station_id, updated_at, count(*) AS row_count, count(DISTINCT reading_id) AS delivery_count,
       count(DISTINCT (bikes, locks, overflow_capacity)) AS variant_count,
       CASE WHEN variant_count > 1 THEN 'conflict' WHEN delivery_count > 1 THEN 'refetch'
            ELSE 'reload' END AS kind,
       last(reading_id ORDER BY fetched_at, reading_id) AS kept_reading_id
FROM readings
WHERE updated_at IS NOT NULL
GROUP BY station_id, updated_at
HAVING count(*) > 1
"""

STUCK_COUNTERS = f"""
WITH {SAMPLES_CTE},
marked AS (
    SELECT *, bikes = lag(bikes) OVER w AND locks = lag(locks) OVER w
              AND updated_at <= lag(updated_at) OVER w + INTERVAL 3 HOUR AS continues
    FROM samples
    WINDOW w AS (PARTITION BY station_id ORDER BY updated_at)
),
numbered AS (
    SELECT *, count_if(continues IS NOT TRUE)
                  OVER (PARTITION BY station_id ORDER BY updated_at) AS run
    FROM marked
)
SELECT station_id, min(updated_at) AS started_at, max(updated_at) AS last_at, bikes, locks,
       count(*) AS sample_count
FROM numbered
WHERE bikes > 0 AND locks > 0
GROUP BY station_id, run, bikes, locks
HAVING last_at >= started_at + INTERVAL 24 HOUR
"""

STALE_READINGS = f"""
WITH {READINGS_CTE}, {FIRST_AND_VERSIONS_CTE},
compared AS (
    SELECT r.station_id, updated_at,
           v.in_service IS DISTINCT FROM e.in_service AS service,
           v.title IS DISTINCT FROM e.title AS renamed,
           v.number_of_locks IS DISTINCT FROM e.number_of_locks AS resized,
           v.latitude IS DISTINCT FROM e.latitude
               OR v.longitude IS DISTINCT FROM e.longitude AS moved,
           service OR renamed OR resized OR moved AS stale
    FROM (SELECT DISTINCT * FROM readings) r
    ASOF JOIN versions v ON r.station_id = v.station_id AND r.updated_at >= v.fetched_at
    JOIN earliest e ON e.station_id = r.station_id
)
SELECT station_id, count(*) AS reading_count, count(*) FILTER (service) AS stale_service,
       count(*) FILTER (renamed) AS stale_title, count(*) FILTER (resized) AS stale_locks,
       count(*) FILTER (moved) AS stale_position, count(*) FILTER (stale) AS stale_any,
       min(updated_at) FILTER (stale) AS stale_since
FROM compared
GROUP BY ALL
"""

COVERAGE = """
WITH seen AS (
    SELECT station_id, fetched_at, reading_id, NULL AS record_id FROM dock_readings
    UNION ALL SELECT station_id, fetched_at, NULL, record_id FROM station_records
)
SELECT station_id, fetched_at::DATE AS fetch_date, count(DISTINCT reading_id) AS reading_count,
       count(record_id) AS record_count,
       CASE WHEN reading_count = 0 THEN 'metadata_only'
            WHEN record_count > 0 THEN 'matched'
            WHEN station_id IN (SELECT station_id FROM station_records) THEN 'metadata_other_day'
            ELSE 'no_metadata' END AS status
FROM seen
GROUP BY station_id, fetch_date
"""

CAPACITY_SHORTFALLS = f"""
WITH {SAMPLES_CTE}, {FIRST_AND_VERSIONS_CTE},
compared AS (
    SELECT s.*, number_of_locks - bikes - locks AS shortfall
    FROM samples s
    ASOF JOIN versions v ON s.station_id = v.station_id AND s.updated_at >= v.fetched_at
    WHERE number_of_locks > 0
)
SELECT station_id, updated_at::DATE AS service_date, count(*) AS sample_count,
       count(*) FILTER (shortfall > 0) AS short_samples,
       count(*) FILTER (shortfall < 0) AS over_samples,
       count(*) FILTER (shortfall < 0 AND overflow_capacity IS NOT TRUE) AS unexplained_samples,
       min(shortfall) AS min_shortfall, max(shortfall) AS max_shortfall,
       avg(shortfall) AS mean_shortfall
FROM compared
GROUP BY ALL
"""

ROSTER_CHANGES = """
WITH rosters AS (
    SELECT folder, fetched_at, list(DISTINCT station_id) AS roster,
           lag(fetched_at) OVER w AS previous_at, lag(roster) OVER w AS previous
    FROM station_records
    GROUP BY folder, fetched_at
    WINDOW w AS (PARTITION BY folder ORDER BY fetched_at)
),
listed AS (
    SELECT *, unnest(list_distinct(roster || previous)) AS station_id
    FROM rosters WHERE previous_at IS NOT NULL
)
SELECT folder, fetched_at, station_id, previous_at,
       CASE WHEN list_contains(previous, station_id) THEN 'removed'
            WHEN EXISTS (FROM station_records r WHERE r.folder = l.folder
                         AND r.station_id = l.station_id AND r.fetched_at < l.fetched_at)
            THEN 'returned' ELSE 'added' END AS change_kind
FROM listed l
WHERE list_contains(roster, station_id) <> list_contains(previous, station_id)
"""

BOUNDS_VALIDATION = f"""
WITH {RECORDS_CTE},
judged AS (
    SELECT *, CASE
        WHEN coalesce(len(bounds), 0) = 0 THEN 'missing'
        WHEN len([p FOR p IN bounds IF abs(p.latitude) <= 90 AND abs(p.longitude) <= 180])
             < len(bounds) THEN 'bad_point'
        WHEN len(bounds) < 4 THEN 'too_short'
        WHEN bounds[1] <> bounds[-1] THEN 'open'
        ELSE 'ok' END AS status
    FROM records
),
points AS (
    SELECT record_id, latitude, longitude, bounds[1] AS origin,
           unnest(bounds[:-2]) AS p, unnest(bounds[2:]) AS q
    FROM judged WHERE status = 'ok'
),
measured AS (
    SELECT record_id,
           abs(sum(pow(6371000, 2) * cos(radians(origin.latitude)) * (
               radians(p.longitude - origin.longitude) * radians(q.latitude - origin.latitude)
               - radians(q.longitude - origin.longitude) * radians(p.latitude - origin.latitude)
           ))) / 2 AS area_m2,
           count(*) FILTER ((p.latitude > latitude) <> (q.latitude > latitude)
               AND longitude < p.longitude + (latitude - p.latitude) / (q.latitude - p.latitude)
                                             * (q.longitude - p.longitude)) AS crossings
    FROM points
    GROUP BY ALL
)
SELECT record_id, station_id, status, area_m2,
       if(latitude + longitude IS NOT NULL, crossings % 2 = 1, NULL) AS center_inside
FROM judged LEFT JOIN measured USING (record_id)
"""
