"""Shared views of readings and stations, as DuckDB common table expressions.

The ``sql`` modules are reference implementations, written for clarity rather than scale. They
document the queries, and the tests compare the Spark jobs against them.
"""

READINGS_CTE = (
    "readings AS (SELECT * EXCLUDE (availability), availability.* FROM dock_readings)"
)

RECORDS_CTE = "records AS (SELECT * EXCLUDE (center), center.* FROM station_records)"

DEDUPLICATED_CTE = f"""{READINGS_CTE},
settled AS (
    SELECT *,
           CASE WHEN coalesce(bikes, -1) < 0 OR coalesce(locks, -1) < 0 THEN 'offline'
                WHEN bikes = 0 AND locks = 0 THEN 'offline'
                WHEN bikes = 0 THEN 'empty'
                WHEN locks = 0 THEN 'full'
                ELSE 'normal' END AS state
    FROM readings
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, updated_at ORDER BY fetched_at DESC, reading_id DESC) = 1
)"""

SAMPLES_CTE = f"""{DEDUPLICATED_CTE},
samples AS (SELECT * FROM settled WHERE bikes >= 0 AND locks >= 0)"""

HOURLY_CTE = f"""{SAMPLES_CTE},
hourly AS (
    SELECT *, date_trunc('hour', updated_at) AS hour_start
    FROM samples
    QUALIFY row_number() OVER (PARTITION BY station_id, hour_start ORDER BY updated_at DESC) = 1
)"""

LATEST_CTE = f"""{RECORDS_CTE},
latest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, record_id DESC) = 1
)"""

FIRST_AND_VERSIONS_CTE = f"""{RECORDS_CTE},
earliest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at, record_id) = 1
),
versions AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY station_id, fetched_at ORDER BY record_id DESC) = 1
)"""

SITES_CTE = f"""{LATEST_CTE},
sites AS (
    SELECT * FROM latest
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
),
distances AS (
    SELECT p.station_id AS a, q.station_id AS b,
           2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(q.latitude - p.latitude) / 2), 2)
               + cos(radians(p.latitude)) * cos(radians(q.latitude))
                 * pow(sin(radians(q.longitude - p.longitude) / 2), 2)))) AS distance_m
    FROM sites p JOIN sites q ON p.station_id <> q.station_id
)"""
