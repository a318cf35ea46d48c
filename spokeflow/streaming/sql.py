"""DuckDB reference queries for each streaming job's output after all input is processed."""

from spokeflow.operators.sql import FIRST_AND_VERSIONS_CTE, LATEST_CTE, READINGS_CTE

_ON_TIME_CTE = f"""{READINGS_CTE},
on_time AS (
    SELECT DISTINCT * FROM readings
    WHERE updated_at BETWEEN fetched_at - INTERVAL 2 HOUR AND fetched_at
)"""

DISTINCT_READINGS = f"""
WITH {READINGS_CTE}
SELECT DISTINCT station_id, updated_at, bikes, locks, overflow_capacity
FROM readings WHERE updated_at IS NOT NULL
"""

STATION_BOARD = f"""
WITH {READINGS_CTE}, {LATEST_CTE}
SELECT station_id, reading_id, updated_at, bikes, locks,
       title, in_service, number_of_locks, latitude, longitude
FROM readings r LEFT JOIN latest USING (station_id)
WHERE updated_at <= r.fetched_at
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY updated_at DESC, r.fetched_at DESC, reading_id DESC) = 1
"""

SLIDING_OCCUPANCY = f"""
WITH {_ON_TIME_CTE},
windowed AS (
    SELECT folder, if(bikes >= 0 AND locks >= 0, bikes, NULL) AS usable_bikes,
           time_bucket(INTERVAL 15 MINUTE, updated_at) - to_minutes(15 * unnest(range(4)))
               AS window_start
    FROM on_time
)
SELECT folder, window_start, count(*) AS reading_count, count(usable_bikes) AS usable_count,
       count(*) FILTER (usable_bikes = 0) AS empty_count, avg(usable_bikes) AS mean_bikes
FROM windowed
GROUP BY ALL
"""

EMPTY_ALERTS = f"""
WITH {_ON_TIME_CTE},
settled AS (
    SELECT * FROM on_time
    QUALIFY row_number() OVER (
        PARTITION BY station_id, updated_at ORDER BY fetched_at DESC, reading_id DESC) = 1
),
marked AS (
    SELECT *, lag(bikes) OVER w = 0
              AND updated_at <= lag(updated_at) OVER w + INTERVAL 1 HOUR AS continues
    FROM settled
    WINDOW w AS (PARTITION BY station_id ORDER BY updated_at)
),
stretches AS (
    SELECT *, max(updated_at) FILTER (continues IS NOT TRUE)
                  OVER (PARTITION BY station_id ORDER BY updated_at) AS started_at
    FROM marked WHERE bikes = 0
)
SELECT station_id, started_at,
       min(updated_at) FILTER (updated_at >= started_at + INTERVAL 1 HOUR) AS alert_at,
       max(updated_at) AS last_at, count(*) AS reading_count
FROM stretches
GROUP BY ALL
HAVING alert_at IS NOT NULL
"""

SILENCES = """
WITH heard AS (SELECT DISTINCT station_id, fetched_at AS last_heard FROM dock_readings)
SELECT *, lead(last_heard) OVER (PARTITION BY station_id ORDER BY last_heard) AS resumed_at,
       (epoch_us(coalesce(resumed_at, max(last_heard) OVER ())) - epoch_us(last_heard)) / 1e6
           AS silent_seconds
FROM heard
QUALIFY silent_seconds > 7200
"""

READINGS_WITH_FRESH_RECORD = f"""
WITH {READINGS_CTE}, {FIRST_AND_VERSIONS_CTE}
SELECT reading_id, r.station_id, updated_at, bikes, locks,
       record_id, title, in_service, number_of_locks
FROM readings r
LEFT JOIN versions v ON v.station_id = r.station_id
    AND v.fetched_at BETWEEN r.fetched_at - INTERVAL 36 HOUR AND r.fetched_at
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY v.fetched_at DESC) = 1
"""
