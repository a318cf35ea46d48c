"""DuckDB SQL equivalents of the batch jobs."""

from spokeflow.operators.sql import (
    FIRST_AND_VERSIONS_CTE,
    LATEST_CTE,
    READINGS_CTE,
    SAMPLES_CTE,
    DEDUPLICATED_CTE,
)

READINGS_WITH_FIRST_RECORD = f"""
WITH {READINGS_CTE}, {FIRST_AND_VERSIONS_CTE}
SELECT station_id AS id, in_service, title, subtitle, number_of_locks,
       latitude AS station_center_lat, longitude AS station_center_lon,
       bikes AS availability_bikes, locks AS availability_locks,
       overflow_capacity AS availability_overflow_capacity, updated_at
FROM readings LEFT JOIN earliest USING (station_id)
"""

READINGS_WITH_POINT_IN_TIME_RECORD = f"""
WITH {READINGS_CTE}, {FIRST_AND_VERSIONS_CTE}
SELECT reading_id, r.station_id, updated_at, bikes, locks,
       record_id, in_service, title, number_of_locks, latitude, longitude
FROM (SELECT DISTINCT * FROM readings) r
ASOF LEFT JOIN versions v ON r.station_id = v.station_id AND r.updated_at >= v.fetched_at
"""

STATION_VERSIONS = f"""
WITH {FIRST_AND_VERSIONS_CTE},
marked AS (
    SELECT *,
           struct_pack(in_service, title, subtitle, number_of_locks, latitude, longitude) AS kept,
           kept IS DISTINCT FROM lag(kept) OVER (PARTITION BY station_id ORDER BY fetched_at)
               AS opens
    FROM versions
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY station_id ORDER BY fetched_at)::INT AS version_no
    FROM marked
)
SELECT station_id, version_no, min(fetched_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY version_no) AS valid_to,
       in_service, title, subtitle, number_of_locks, latitude, longitude, count(*) AS fetch_count
FROM numbered
GROUP BY station_id, version_no, in_service, title, subtitle, number_of_locks, latitude, longitude
"""

UNCHANGED_RUNS = f"""
WITH {DEDUPLICATED_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY updated_at) - row_number() OVER (
                  PARTITION BY station_id, bikes, locks, overflow_capacity ORDER BY updated_at
              ) AS run
    FROM settled
)
SELECT station_id, min(updated_at) AS valid_from, max(updated_at) AS last_seen,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) AS valid_to,
       bikes, locks, overflow_capacity, count(*) AS reading_count
FROM numbered
GROUP BY station_id, bikes, locks, overflow_capacity, run
"""

CURRENT_STATIONS = f"""
WITH {LATEST_CTE}
SELECT station_id, record_id, folder, in_service, title, subtitle, number_of_locks,
       latitude, longitude,
       (SELECT min(fetched_at) FROM records r WHERE r.station_id = l.station_id) AS first_seen,
       fetched_at AS last_seen,
       fetched_at < (SELECT max(fetched_at) FROM records r WHERE r.folder = l.folder) AS retired
FROM latest l
"""

HOURLY_SUMMARY = f"""
WITH {SAMPLES_CTE}
SELECT station_id, date_trunc('hour', updated_at) AS hour_start, count(*) AS sample_count,
       min(bikes) AS min_bikes, max(bikes) AS max_bikes, avg(bikes) AS mean_bikes,
       avg(locks) AS mean_locks, arg_max(bikes, updated_at) AS last_bikes
FROM samples
GROUP BY ALL
"""
