"""DuckDB SQL equivalents of the analytics reports."""

from spokeflow.operators.sql import (
    HOURLY_CTE,
    LATEST_CTE,
    SAMPLES_CTE,
    DEDUPLICATED_CTE,
    SITES_CTE,
)

_STATION_WINDOW = "WINDOW w AS (PARTITION BY station_id ORDER BY updated_at)"

_STEPS = f"""{SAMPLES_CTE},
steps AS (
    SELECT *, lag(updated_at) OVER w AS previous_at, lag(bikes) OVER w AS bikes_before,
           lag(locks) OVER w AS locks_before, bikes - bikes_before AS change
    FROM samples {_STATION_WINDOW}
)"""

EPISODES = f"""
WITH {DEDUPLICATED_CTE},
marked AS (
    SELECT *, lead(updated_at) OVER w AS next_at,
           state = lag(state) OVER w
               AND updated_at <= lag(updated_at) OVER w + INTERVAL 1 HOUR AS continues
    FROM settled {_STATION_WINDOW}
),
numbered AS (SELECT *, count_if(continues IS NOT TRUE) OVER w AS run FROM marked {_STATION_WINDOW})
SELECT station_id, min(updated_at) AS started_at, state, max(updated_at) AS last_at,
       last(if(next_at <= updated_at + INTERVAL 1 HOUR, next_at, NULL) ORDER BY updated_at)
           AS ended_at,
       count(*) AS reading_count
FROM numbered
WHERE state <> 'normal'
GROUP BY station_id, run, state
"""

STATE_DURATIONS = f"""
WITH {DEDUPLICATED_CTE},
spans AS (
    SELECT *, least(lead(updated_at) OVER w, updated_at + INTERVAL 1 HOUR) AS until
    FROM settled {_STATION_WINDOW}
),
days AS (SELECT *, unnest([updated_at::DATE, updated_at::DATE + 1]) AS service_date FROM spans),
parts AS (
    SELECT *, epoch_us(least(until, service_date + 1))
              - epoch_us(greatest(updated_at, service_date)) AS micros
    FROM days
)
SELECT station_id, service_date,
       sum(if(state = 'normal', micros, 0)) / 1e6 AS normal_seconds,
       sum(if(state = 'empty', micros, 0)) / 1e6 AS empty_seconds,
       sum(if(state = 'full', micros, 0)) / 1e6 AS full_seconds,
       sum(if(state = 'offline', micros, 0)) / 1e6 AS offline_seconds,
       sum(if(state = 'normal', micros, 0)) / sum(micros) AS service_level
FROM parts
WHERE micros > 0
GROUP BY ALL
"""

EMPTINESS_RANKING = f"""
WITH {SAMPLES_CTE}, {LATEST_CTE},
weeks AS (
    SELECT folder, date_trunc('week', updated_at)::DATE AS week_start, station_id,
           count(*) AS sample_count, count(*) FILTER (state = 'empty') / count(*) AS empty_share
    FROM samples
    GROUP BY ALL
)
SELECT weeks.folder, week_start,
       row_number() OVER (
           PARTITION BY weeks.folder, week_start ORDER BY empty_share DESC, station_id
       )::INT AS place,
       station_id, title, sample_count, empty_share
FROM weeks LEFT JOIN latest USING (station_id)
WHERE sample_count >= 24 AND in_service IS NOT FALSE
QUALIFY place <= 5
"""

WEEKLY_PROFILE = f"""
WITH {SAMPLES_CTE}
SELECT station_id, isodow(updated_at)::INT AS weekday, hour(updated_at)::INT AS hour_of_day,
       count(*) AS sample_count, avg(bikes) AS mean_bikes, median(bikes) AS median_bikes,
       avg((bikes > 0)::INT) AS bike_chance, avg((locks > 0)::INT) AS lock_chance
FROM samples
GROUP BY ALL
"""

OCCUPANCY_CUBE = f"""
WITH {SAMPLES_CTE}, {LATEST_CTE},
classed AS (
    SELECT samples.*, updated_at::DATE AS service_date,
           CASE WHEN number_of_locks BETWEEN 1 AND 15 THEN 'small'
                WHEN number_of_locks BETWEEN 16 AND 30 THEN 'medium'
                WHEN number_of_locks > 30 THEN 'large' ELSE 'unknown' END AS size_class
    FROM samples LEFT JOIN latest USING (station_id)
)
SELECT folder, service_date, size_class, count(*) AS sample_count,
       count(DISTINCT station_id) AS station_count, count(*) FILTER (bikes = 0) AS empty_samples,
       count(*) FILTER (locks = 0) AS full_samples,
       sum(bikes) / nullif(sum(bikes + locks), 0) AS fill_rate
FROM classed
GROUP BY CUBE (folder, service_date, size_class)
HAVING count(*) > 0
"""

HALF_HOUR_GRID = f"""
WITH {SAMPLES_CTE},
followed AS (
    SELECT *, lead(updated_at) OVER w AS next_at, lead(bikes) OVER w AS next_bikes
    FROM samples {_STATION_WINDOW}
),
ticks AS (
    SELECT *, date_trunc('hour', updated_at) + to_minutes(30 * unnest(range(7))) AS tick_at
    FROM followed
)
SELECT station_id, tick_at, updated_at AS sampled_at, bikes, locks,
       bikes + if(next_at <= updated_at + INTERVAL 2 HOUR,
                  (next_bikes - bikes) * ((epoch_us(tick_at) - epoch_us(updated_at))
                                          / (epoch_us(next_at) - epoch_us(updated_at))),
                  0) AS interpolated_bikes
FROM ticks
WHERE tick_at >= updated_at AND tick_at < least(next_at, updated_at + INTERVAL 2 HOUR)
"""

HOURLY_OUTLIERS = f"""
WITH {HOURLY_CTE},
slotted AS (SELECT *, (station_id, hour(hour_start), isodow(hour_start) > 5) AS peers FROM hourly),
centred AS (SELECT *, median(bikes) OVER (PARTITION BY peers) AS usual_bikes FROM slotted)
SELECT station_id, hour_start, bikes, usual_bikes,
       median(abs(bikes - usual_bikes)) OVER (PARTITION BY peers) AS spread,
       (bikes - usual_bikes) / greatest(spread, 1) AS score
FROM centred
QUALIFY count(*) OVER (PARTITION BY peers) >= 5 AND abs(score) > 5
"""

DAILY_FLOWS = f"""
WITH {_STEPS},
timed AS (
    SELECT *, sum(abs(change)) OVER (
                  PARTITION BY station_id, date_trunc('hour', updated_at)) AS turnover
    FROM steps WHERE updated_at <= previous_at + INTERVAL 1 HOUR
)
SELECT station_id, updated_at::DATE AS service_date, count(*) AS step_count,
       sum(greatest(-change, 0))::BIGINT AS bikes_taken,
       sum(greatest(change, 0))::BIGINT AS bikes_returned, sum(change)::BIGINT AS net_change,
       (first(hour(updated_at) ORDER BY turnover DESC, updated_at) FILTER (turnover > 0))::INT
           AS busiest_hour
FROM timed
GROUP BY ALL
"""

LOST_DEMAND = f"""
WITH {_STEPS},
kinds AS (
    SELECT station_id, updated_at, epoch(updated_at - previous_at) AS duration,
           bikes_before > 0 AND locks_before > 0 AS normal,
           bikes_before = 0 AND locks_before > 0 AS was_empty,
           bikes_before > 0 AND locks_before = 0 AS was_full,
           greatest(least(-change, locks - locks_before), 0) AS pickups,
           greatest(least(change, locks_before - locks), 0) AS dropoffs
    FROM steps WHERE updated_at <= previous_at + INTERVAL 1 HOUR
),
rated AS (
    SELECT *, sum(duration) FILTER (normal) OVER peers AS peer_seconds,
           sum(pickups) FILTER (normal) OVER peers / peer_seconds AS pickup_rate,
           sum(dropoffs) FILTER (normal) OVER peers / peer_seconds AS return_rate
    FROM kinds
    WINDOW peers AS (PARTITION BY station_id, hour(updated_at), isodow(updated_at) >= 6)
)
SELECT station_id, updated_at::DATE AS service_date,
       coalesce(sum(duration) FILTER (was_empty), 0) AS empty_seconds,
       coalesce(sum(duration) FILTER (was_full), 0) AS full_seconds,
       coalesce(sum(duration * pickup_rate) FILTER (was_empty), 0) AS lost_pickups,
       coalesce(sum(duration * return_rate) FILTER (was_full), 0) AS lost_returns,
       coalesce(sum(duration) FILTER (peer_seconds IS NULL), 0) AS unrated_seconds
FROM rated WHERE was_empty OR was_full
GROUP BY ALL
"""

TRUCK_VISITS = f"""
WITH {_STEPS}
SELECT station_id, updated_at, previous_at, bikes_before, bikes AS bikes_after,
       if(change > 0, 'delivery', 'collection') AS direction,
       if(change > 0, bikes_before, locks_before) = 0 AS relieved
FROM steps
WHERE updated_at <= previous_at + INTERVAL 30 MINUTE
  AND (change >= 8 AND locks < locks_before OR change <= -8 AND locks > locks_before)
"""

DOCKED_FLEET = f"""
WITH {HOURLY_CTE}
SELECT folder, hour_start, count(*) AS station_count, sum(bikes)::BIGINT AS docked_bikes,
       sum(locks)::BIGINT AS free_locks,
       max(docked_bikes) OVER (
           PARTITION BY folder ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING) AS fleet_size,
       fleet_size - docked_bikes AS bikes_in_use
FROM hourly
GROUP BY folder, hour_start
"""

NEAREST_STATIONS = f"""
WITH {SITES_CTE}
SELECT a AS station_id, row_number() OVER (PARTITION BY a ORDER BY distance_m, b)::INT AS place,
       b AS neighbour_id, distance_m
FROM distances
QUALIFY place <= 3
"""

FALLBACK_STATIONS = f"""
WITH {HOURLY_CTE}, {SITES_CTE},
choices AS (
    SELECT a AS station_id, hour_start, b, distance_m, bikes AS on_offer
    FROM distances JOIN hourly ON hourly.station_id = b
    WHERE distance_m <= 1000 AND bikes > 0
)
SELECT station_id, hour_start, count(b) AS option_count,
       first(b ORDER BY choices.distance_m, b) AS fallback_id, min(distance_m) AS distance_m,
       first(on_offer ORDER BY choices.distance_m, b) AS fallback_bikes
FROM hourly SEMI JOIN sites USING (station_id) LEFT JOIN choices USING (station_id, hour_start)
WHERE bikes = 0
GROUP BY ALL
"""

TILE_AVAILABILITY = f"""
WITH {HOURLY_CTE}, {SITES_CTE},
zoomed AS (SELECT *, unnest([12, 14, 16]) AS zoom FROM sites WHERE abs(latitude) <= 85)
SELECT zoom, (floor(2 ** zoom * (longitude + 180) / 360) % 2 ** zoom)::INT AS tile_x,
       floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INT AS tile_y,
       hour(hour_start)::INT AS hour_of_day, count(DISTINCT station_id) AS station_count,
       count(*) AS value_count, avg(bikes) AS mean_bikes, avg((bikes = 0)::INT) AS empty_share
FROM hourly JOIN zoomed USING (station_id)
GROUP BY ALL
"""

NEIGHBOUR_CORRELATIONS = f"""
WITH {HOURLY_CTE}, {SITES_CTE}
SELECT a AS station_a, b AS station_b, distance_m, count(*) AS common_hours,
       if(min(x.bikes) < max(x.bikes) AND min(y.bikes) < max(y.bikes), corr(x.bikes, y.bikes), NULL)
           AS correlation
FROM distances
JOIN hourly x ON x.station_id = a
JOIN hourly y ON y.station_id = b AND y.hour_start = x.hour_start
WHERE a < b AND distance_m <= 500
GROUP BY a, b, distance_m
HAVING count(*) >= 24
"""

SERVICE_AREAS = f"""
WITH RECURSIVE {SITES_CTE},
links AS MATERIALIZED (SELECT a, b FROM distances WHERE distance_m <= 400),
reach(station_id, reached) AS (
    SELECT station_id, station_id FROM sites
    UNION SELECT station_id, b FROM reach JOIN links ON a = reached
)
SELECT r.station_id, min(reached) AS cluster_id, count(*) AS cluster_size,
       sum(greatest(number_of_locks, 0))::BIGINT AS cluster_locks,
       (SELECT count(*) FROM links WHERE a = r.station_id) AS link_count
FROM reach r JOIN sites ON sites.station_id = reached
GROUP BY r.station_id
"""

HEAVY_HITTERS = """
SELECT fetched_at::DATE AS fetch_date, station_id,
       sum(count(*)) OVER (PARTITION BY fetch_date)::BIGINT AS day_rows, count(*) AS estimated_rows
FROM dock_readings
GROUP BY fetch_date, station_id
QUALIFY estimated_rows * 50 >= day_rows
"""
