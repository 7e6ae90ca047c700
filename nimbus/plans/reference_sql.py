"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the landed tables registered as
views under their own names.  The tests run them in DuckDB and compare with
the Spark jobs; they are specifications, not an execution path.  Payload
text in single quotes is normalised to double quotes here only because
DuckDB's JSON reader does not accept single quotes.
"""

_NUM = "('DOUBLE', 'BIGINT', 'UBIGINT')"
_INT = "('BIGINT', 'UBIGINT')"

# Every feed record with its parsed JSON and validity.
CHECKED_FEED_CTE = f"""
raw AS (
  SELECT topic, "partition", "offset", "timestamp", value, try(decode(value)) AS txt
  FROM observation_feed),
norm AS (
  SELECT *, CASE WHEN starts_with(ltrim(txt), '{{''') THEN replace(txt, '''', '"')
                 ELSE txt END AS jt
  FROM raw),
parsed AS (
  SELECT *, CASE WHEN json_valid(jt) AND json_type(jt::JSON) = 'OBJECT' THEN jt::JSON END AS j
  FROM norm),
checked AS (
  SELECT topic, "partition", "offset", "timestamp", j,
    coalesce(value IS NOT NULL AND txt IS NOT NULL AND j IS NOT NULL
      AND json_type(j, '$.weather') = 'ARRAY'
      AND json_type(j, '$.weather[0].main') = 'VARCHAR'
      AND json_type(j, '$.main.temp') IN {_NUM}
      AND json_type(j, '$.wind.speed') IN {_NUM}
      AND json_type(j, '$.main.humidity') IN {_INT}
      AND json_type(j, '$.dt') IN {_INT}, false) AS valid
  FROM parsed),
obs AS (
  SELECT topic, "partition", "offset", "timestamp",
    coalesce(json_type(j, '$.coord') NOT IN ('NULL'), false) AS has_coord,
    CAST(j->>'$.coord.lat' AS DOUBLE) AS lat, CAST(j->>'$.coord.lon' AS DOUBLE) AS lon,
    CAST(j->>'$.main.temp' AS DOUBLE) AS temp,
    CAST(j->>'$.main.feels_like' AS DOUBLE) AS feels_like,
    CAST(j->>'$.main.temp_min' AS DOUBLE) AS temp_min,
    CAST(j->>'$.main.temp_max' AS DOUBLE) AS temp_max,
    CAST(j->>'$.main.humidity' AS BIGINT) AS humidity,
    j->>'$.name' AS name, CAST(j->>'$.dt' AS BIGINT) AS dt,
    j->>'$.sys.country' AS country, CAST(j->>'$.sys.sunrise' AS BIGINT) AS sunrise,
    CAST(j->>'$.sys.sunset' AS BIGINT) AS sunset,
    j->>'$.weather[0].main' AS details, j->>'$.weather[0].icon' AS icon,
    CAST(j->>'$.wind.speed' AS DOUBLE) AS speed
  FROM checked WHERE valid),
located AS (SELECT * FROM obs WHERE has_coord),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lat, lon
      ORDER BY dt DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM located) WHERE rn = 1),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lat, lon, dt
      ORDER BY "timestamp", "partition", "offset") AS rn
    FROM located) WHERE rn = 1),
bucketed AS (
  SELECT topic, "partition", "offset", details AS outlook, temp, humidity, speed AS windy,
    CASE WHEN details IS NULL THEN NULL WHEN details = 'Clear' THEN 'Sunny'
         WHEN details IN ('Rain', 'Drizzle', 'Thunderstorm', 'Snow') THEN 'Rainy'
         ELSE 'Overcast' END AS f_outlook,
    CASE WHEN temp IS NULL THEN NULL WHEN temp < 15 THEN 'Cool' WHEN temp < 25 THEN 'Mild'
         ELSE 'Hot' END AS f_temp,
    CASE WHEN humidity IS NULL THEN NULL WHEN humidity >= 70 THEN 'High'
         ELSE 'Normal' END AS f_humidity,
    CASE WHEN speed IS NULL THEN NULL WHEN speed >= 8 THEN 't' ELSE 'f' END AS f_windy
  FROM obs)
"""

CURRENT_COLUMNS = ("lat, lon, temp, feels_like, temp_min, temp_max, humidity, name, dt, country, "
            "sunrise, sunset, details, icon, speed")

VALIDATE_PAYLOADS = f"""WITH {CHECKED_FEED_CTE}
SELECT topic, "partition", "offset", valid FROM checked"""

EXTRACT_FEATURES = f"""WITH {CHECKED_FEED_CTE}
SELECT topic, "partition", "offset", details AS outlook, temp, humidity, speed AS windy,
  CAST(dt AS VARCHAR) AS date FROM obs"""

FLATTEN_CURRENT = f"""WITH {CHECKED_FEED_CTE}
SELECT topic, "partition", "offset", {CURRENT_COLUMNS} FROM obs"""

DISCRETIZE_FEATURES = f"""WITH {CHECKED_FEED_CTE}
SELECT topic, "partition", "offset", f_outlook AS "Outlook", f_temp AS "Temp",
  f_humidity AS "Humidity", f_windy AS "Windy" FROM bucketed"""

LATEST_CONDITIONS = f"""WITH {CHECKED_FEED_CTE}
SELECT topic, "partition", "offset", {CURRENT_COLUMNS} FROM latest"""

BUSIEST_LOCATIONS = f"""WITH {CHECKED_FEED_CTE},
per AS (SELECT lat, lon, count(*) AS records FROM located GROUP BY lat, lon),
ranked AS (SELECT *, row_number() OVER (ORDER BY records DESC, lat, lon) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, r.lat, r.lon, records, l.name
FROM ranked r LEFT JOIN latest l ON r.lat = l.lat AND r.lon = l.lon WHERE rank <= 10"""

APPROX_DISTINCT_LOCATIONS_DAILY = f"""WITH {CHECKED_FEED_CTE}
SELECT CAST(to_timestamp(dt) AT TIME ZONE 'UTC' AS DATE) AS date,
  count(DISTINCT (lat, lon)) AS locations
FROM located GROUP BY 1"""

ARRIVAL_LAG_STATS = f"""WITH {CHECKED_FEED_CTE},
l AS (SELECT lat, lon, epoch_us("timestamp") / 1e6 - dt AS lag FROM located)
SELECT lat, lon, count(*) AS records, avg(lag) AS mean_lag, max(lag) AS max_lag,
  count(*) FILTER (WHERE lag > 3600) AS late
FROM l GROUP BY lat, lon"""

REJECT_REPORT = f"""WITH {CHECKED_FEED_CTE}
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS records,
  count(*) FILTER (WHERE NOT valid) AS rejected,
  count(*) FILTER (WHERE NOT valid) / count(*) AS rejected_share
FROM checked GROUP BY 1"""

FEED_GAPS = f"""WITH {CHECKED_FEED_CTE},
t AS (SELECT DISTINCT lat, lon, dt FROM located),
p AS (SELECT lat, lon, dt, lag(dt) OVER (PARTITION BY lat, lon ORDER BY dt) AS prev FROM t)
SELECT lat, lon, prev AS gap_start, dt AS gap_end, dt - prev AS gap_seconds
FROM p WHERE dt - prev > 600"""

CONDITION_SHARE = f"""WITH {CHECKED_FEED_CTE},
c AS (SELECT lat, lon, details, count(*) AS n FROM dedup GROUP BY lat, lon, details)
SELECT lat, lon, details, n, n / sum(n) OVER (PARTITION BY lat, lon) AS share FROM c"""

DAILY_LOCATION_SUMMARY = f"""WITH {CHECKED_FEED_CTE}
SELECT lat, lon, CAST(to_timestamp(dt) AT TIME ZONE 'UTC' AS DATE) AS date,
  count(*) AS observations, min(temp) AS min_temp, max(temp) AS max_temp,
  avg(temp) AS mean_temp, avg(humidity) AS mean_humidity, max(speed) AS max_speed,
  avg(CASE WHEN details IN ('Rain', 'Drizzle', 'Thunderstorm') THEN 1.0 ELSE 0.0 END)
    AS wet_share
FROM dedup GROUP BY lat, lon, 3"""

RAIN_ONSET_EVENTS = f"""WITH {CHECKED_FEED_CTE},
p AS (SELECT lat, lon, dt, details,
  lag(dt) OVER (PARTITION BY lat, lon ORDER BY dt) AS prev_dt,
  lag(details) OVER (PARTITION BY lat, lon ORDER BY dt) AS prev_details FROM dedup)
SELECT lat, lon, dt, details, prev_dt, prev_details FROM p
WHERE details IN ('Rain', 'Drizzle', 'Thunderstorm') AND prev_dt IS NOT NULL
  AND coalesce(prev_details NOT IN ('Rain', 'Drizzle', 'Thunderstorm'), true)"""

COUNTRY_CONDITIONS = f"""WITH {CHECKED_FEED_CTE}
SELECT country, count(*) AS locations, avg(temp) AS mean_temp, max(speed) AS max_speed,
  count(*) FILTER (WHERE details IN ('Rain', 'Drizzle', 'Thunderstorm')) AS wet
FROM latest GROUP BY country"""

CONVERT_UNITS = f"""WITH {CHECKED_FEED_CTE}
SELECT lat, lon, 'metric' AS units, temp, feels_like, temp_min, temp_max, humidity, speed
FROM latest
UNION ALL
SELECT lat, lon, 'imperial', temp * 9 / 5 + 32, feels_like * 9 / 5 + 32, temp_min * 9 / 5 + 32,
  temp_max * 9 / 5 + 32, humidity, speed / 0.44704
FROM latest"""

TEMPERATURE_BAND = f"""WITH {CHECKED_FEED_CTE},
c AS (SELECT lat, lon, 'metric' AS units, temp FROM latest
      UNION ALL SELECT lat, lon, 'imperial', temp * 9 / 5 + 32 FROM latest)
SELECT lat, lon, units, temp,
  CASE WHEN temp > CASE WHEN units = 'imperial' THEN 60 ELSE 20 END THEN 'warm'
       ELSE 'cool' END AS band
FROM c"""

CITY_SEARCH = f"""WITH {CHECKED_FEED_CTE}
SELECT {CURRENT_COLUMNS} FROM latest WHERE lower(trim(name)) = 'berlin'"""

WATCHLIST_WEATHER = f"""WITH {CHECKED_FEED_CTE}
SELECT {CURRENT_COLUMNS} FROM latest
WHERE lower(trim(name)) IN (SELECT lower(trim(title)) FROM watchlist)"""

LABELLED_MODEL_CTE = """labelled AS (SELECT * FROM training_rows WHERE "Play" IS NOT NULL),
long AS (
  SELECT 'Outlook' AS feature, "Outlook" AS value, "Play" AS label FROM labelled
  UNION ALL SELECT 'Temp', "Temp", "Play" FROM labelled
  UNION ALL SELECT 'Humidity', "Humidity", "Play" FROM labelled
  UNION ALL SELECT 'Windy', "Windy", "Play" FROM labelled),
counts AS (SELECT feature, value, label, count(*) AS n FROM long WHERE value IS NOT NULL
           GROUP BY ALL),
labels AS (SELECT "Play" AS label, count(*) AS n_c FROM labelled GROUP BY 1),
vocab AS (SELECT DISTINCT feature, value FROM counts),
ks AS (SELECT feature, count(*) AS k FROM vocab GROUP BY 1),
nl AS (SELECT feature, label, sum(n) AS n_label FROM counts GROUP BY ALL),
model AS (
  SELECT v.feature, v.value, l.label, coalesce(c.n, 0) AS n,
    coalesce(nl.n_label, 0) AS n_label, ks.k, (SELECT count(*) FROM labelled) AS total
  FROM vocab v CROSS JOIN labels l
  LEFT JOIN counts c ON c.feature = v.feature AND c.value = v.value AND c.label = l.label
  LEFT JOIN nl ON nl.feature = v.feature AND nl.label = l.label
  JOIN ks ON ks.feature = v.feature)"""

CLASS_PRIORS = """SELECT "Play" AS label, count(*) AS n,
  count(*) / sum(count(*)) OVER () AS prior
FROM training_rows WHERE "Play" IS NOT NULL GROUP BY 1"""

NAIVE_BAYES_FIT = f"""WITH {LABELLED_MODEL_CTE}
SELECT feature, value, label, n, n_label, k, total FROM model"""

LIKELIHOOD_TABLE = f"""WITH {LABELLED_MODEL_CTE}
SELECT feature, value, label, n, (n + 1) / (n_label + k) AS likelihood_laplace,
  CASE WHEN n_label > 0 THEN (n + 1) / n_label END AS likelihood_add_one FROM model"""

EVIDENCE_CTE = f"""WITH {CHECKED_FEED_CTE}, {LABELLED_MODEL_CTE},
ev AS (
  SELECT topic, "partition", "offset", 'Outlook' AS feature, f_outlook AS value FROM bucketed
  UNION ALL SELECT topic, "partition", "offset", 'Temp', f_temp FROM bucketed
  UNION ALL SELECT topic, "partition", "offset", 'Humidity', f_humidity FROM bucketed
  UNION ALL SELECT topic, "partition", "offset", 'Windy', f_windy FROM bucketed),
nlk AS (SELECT DISTINCT feature, label, n_label, k FROM model),
lik AS (
  SELECT e.topic, e."partition", e."offset", nlk.label, e.feature, e.value,
    coalesce(m.n, 0) AS n, (coalesce(m.n, 0) + 1) / (nlk.n_label + nlk.k) AS likelihood,
    CASE WHEN nlk.n_label > 0 THEN (coalesce(m.n, 0) + 1) / nlk.n_label END AS lik_add_one
  FROM ev e JOIN nlk ON nlk.feature = e.feature
  LEFT JOIN model m ON m.feature = e.feature AND m.value = e.value AND m.label = nlk.label
  WHERE e.value IS NOT NULL),
allrec AS (SELECT b.topic, b."partition", b."offset", l.label, l.n_c FROM bucketed b
           CROSS JOIN labels l),
scores AS (
  SELECT a.topic, a."partition", a."offset", a.label,
    ln(a.n_c / (SELECT count(*) FROM labelled)) + coalesce(sum(ln(lik.likelihood)), 0)
      AS log_score,
    ln(a.n_c / (SELECT count(*) FROM labelled)) + coalesce(sum(ln(lik.lik_add_one)), 0)
      AS log_score_add_one
  FROM allrec a LEFT JOIN lik ON lik.topic = a.topic AND lik."partition" = a."partition"
    AND lik."offset" = a."offset" AND lik.label = a.label
  GROUP BY a.topic, a."partition", a."offset", a.label, a.n_c),
mx AS (
  SELECT *, max(log_score) OVER w AS m, max(log_score_add_one) OVER w AS m_add
  FROM scores WINDOW w AS (PARTITION BY topic, "partition", "offset")),
post AS (
  SELECT *, exp(log_score - m) / sum(exp(log_score - m)) OVER w AS p,
    exp(log_score_add_one - m_add) / sum(exp(log_score_add_one - m_add)) OVER w AS p_add_one
  FROM mx WINDOW w AS (PARTITION BY topic, "partition", "offset"))"""

EVIDENCE_LIKELIHOODS = EVIDENCE_CTE + """
SELECT topic, "partition", "offset", label, feature, value, n, likelihood FROM lik"""

CLASS_SCORES = EVIDENCE_CTE + """
SELECT topic, "partition", "offset", label, exp(log_score) AS score, log_score FROM scores"""

OBSERVATION_POSTERIOR = EVIDENCE_CTE + """,
pick AS (SELECT topic, "partition", "offset", arg_max(label, (p, -rank)) AS prediction
  FROM (SELECT *, dense_rank() OVER (ORDER BY label) AS rank FROM post)
  GROUP BY topic, "partition", "offset")
SELECT b.topic, b."partition", b."offset", b.outlook, b.temp, b.humidity, b.windy,
  y.p AS p_yes, n.p AS p_no, y.p_add_one AS p_yes_add_one, pick.prediction
FROM bucketed b
LEFT JOIN post y ON y.topic = b.topic AND y."partition" = b."partition"
  AND y."offset" = b."offset" AND y.label = 'yes'
LEFT JOIN post n ON n.topic = b.topic AND n."partition" = b."partition"
  AND n."offset" = b."offset" AND n.label = 'no'
JOIN pick ON pick.topic = b.topic AND pick."partition" = b."partition"
  AND pick."offset" = b."offset\""""

TRAINING_TABLE_PROFILE = """WITH long AS (
  SELECT 'Outlook' AS "column", "Outlook" AS value FROM training_rows
  UNION ALL SELECT 'Temp', "Temp" FROM training_rows
  UNION ALL SELECT 'Humidity', "Humidity" FROM training_rows
  UNION ALL SELECT 'Windy', "Windy" FROM training_rows
  UNION ALL SELECT 'Play', "Play" FROM training_rows)
SELECT "column", value, count(*) AS n,
  coalesce(("column" = 'Outlook' AND value IN ('Overcast', 'Rainy', 'Sunny'))
    OR ("column" = 'Temp' AND value IN ('Cool', 'Mild', 'Hot'))
    OR ("column" = 'Humidity' AND value IN ('High', 'Normal'))
    OR ("column" = 'Windy' AND value IN ('t', 'f'))
    OR ("column" = 'Play' AND value IN ('yes', 'no')), false) AS expected
FROM long GROUP BY ALL"""

FEATURE_DISTRIBUTION_SHIFT = f"""WITH {CHECKED_FEED_CTE}, {LABELLED_MODEL_CTE},
live AS (
  SELECT 'Outlook' AS feature, f_outlook AS value FROM bucketed
  UNION ALL SELECT 'Temp', f_temp FROM bucketed
  UNION ALL SELECT 'Humidity', f_humidity FROM bucketed
  UNION ALL SELECT 'Windy', f_windy FROM bucketed),
lc AS (SELECT feature, value, count(*) AS n FROM live WHERE value IS NOT NULL
       GROUP BY feature, value),
tc AS (SELECT feature, value, count(*) AS n FROM long WHERE value IS NOT NULL
       GROUP BY feature, value),
ls AS (SELECT feature, value, n / sum(n) OVER (PARTITION BY feature) AS s FROM lc),
ts AS (SELECT feature, value, n / sum(n) OVER (PARTITION BY feature) AS s FROM tc)
SELECT coalesce(ts.feature, ls.feature) AS feature, coalesce(ts.value, ls.value) AS value,
  coalesce(ts.s, 0) AS train_share, coalesce(ls.s, 0) AS live_share,
  coalesce(ls.s, 0) - coalesce(ts.s, 0) AS shift
FROM ts FULL OUTER JOIN ls ON ts.feature = ls.feature AND ts.value = ls.value"""

CLASSIFIER_CONFUSION = f"""WITH {LABELLED_MODEL_CTE},
nlk AS (SELECT DISTINCT feature, label, n_label, k FROM model),
rows_ AS (SELECT row_number() OVER () AS rid, * FROM labelled),
ev AS (
  SELECT rid, 'Outlook' AS feature, "Outlook" AS value FROM rows_
  UNION ALL SELECT rid, 'Temp', "Temp" FROM rows_
  UNION ALL SELECT rid, 'Humidity', "Humidity" FROM rows_
  UNION ALL SELECT rid, 'Windy', "Windy" FROM rows_),
lik AS (SELECT e.rid, nlk.label, ln((coalesce(m.n, 0) + 1) / (nlk.n_label + nlk.k)) AS ll
  FROM ev e JOIN nlk ON nlk.feature = e.feature
  LEFT JOIN model m ON m.feature = e.feature AND m.value = e.value AND m.label = nlk.label
  WHERE e.value IS NOT NULL),
scores AS (SELECT r.rid, r."Play" AS actual, l.label,
    ln(l.n_c / (SELECT count(*) FROM labelled)) + coalesce(sum(lik.ll), 0) AS s
  FROM rows_ r CROSS JOIN labels l
  LEFT JOIN lik ON lik.rid = r.rid AND lik.label = l.label
  GROUP BY r.rid, r."Play", l.label, l.n_c),
pred AS (SELECT rid, actual, arg_max(label, (s, -rank)) AS predicted
  FROM (SELECT *, dense_rank() OVER (ORDER BY label) AS rank FROM scores) GROUP BY rid, actual)
SELECT actual, predicted, count(*) AS n FROM pred GROUP BY ALL"""

FORECASTS_CTE = """fcd AS (SELECT DISTINCT ON (fetch_id) * FROM provider_forecasts),
latest_fc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY fetched_at DESC, fetch_id DESC)
      AS rn FROM fcd) WHERE rn = 1),
zones AS (SELECT name FROM pg_timezone_names())"""

LATEST_FORECASTS = f"""WITH {FORECASTS_CTE}
SELECT lat, lon, fetch_id, fetched_at, timezone, hourly, daily FROM latest_fc"""

DAILY_FORECAST = f"""WITH {FORECASTS_CTE},
e AS (SELECT lat, lon, timezone, unnest(daily[2:6]) AS d,
        unnest(generate_series(1, len(daily[2:6]))) AS position FROM latest_fc)
SELECT lat, lon, CAST(position AS INTEGER) AS position, d.dt AS dt,
  CASE WHEN timezone IN (SELECT name FROM zones)
       THEN strftime(timezone(timezone, to_timestamp(d.dt)), '%a') END AS title,
  d.temp.day AS temp, d.weather[1].icon AS icon
FROM e"""

HOURLY_FORECAST = f"""WITH {FORECASTS_CTE},
e AS (SELECT lat, lon, timezone, unnest(hourly[2:6]) AS h,
        unnest(generate_series(1, len(hourly[2:6]))) AS position FROM latest_fc)
SELECT lat, lon, CAST(position AS INTEGER) AS position, h.dt AS dt,
  CASE WHEN timezone IN (SELECT name FROM zones)
       THEN strftime(timezone(timezone, to_timestamp(h.dt)), '%I:%M %p') END AS title,
  h.temp AS temp, h.weather[1].icon AS icon
FROM e"""

FORECAST_PAYLOAD_CHECK = f"""WITH {FORECASTS_CTE}
SELECT fetch_id, CAST(coalesce(len(hourly), 0) AS INTEGER) AS hourly_count,
  CAST(coalesce(len(daily), 0) AS INTEGER) AS daily_count,
  CAST(coalesce(len(list_filter(hourly, lambda x: x.humidity IS NULL)), 0) AS INTEGER)
    AS missing_humidity,
  CAST(coalesce(len(list_filter(hourly, lambda x: x.wind_speed IS NULL)), 0) AS INTEGER)
    AS missing_wind,
  CAST(coalesce(len(list_filter(hourly, lambda x: len(x.weather) = 0)), 0) AS INTEGER)
    AS empty_weather,
  coalesce(len(hourly), 0) < 2 OR coalesce(list_bool_and(list_transform(
    generate_series(2, len(hourly)), lambda i: hourly[i].dt - hourly[i - 1].dt = 3600)), false)
    AS hourly_spaced,
  coalesce(len(hourly), 0) >= 6 AND coalesce(len(daily), 0) >= 6
    AND coalesce(timezone IN (SELECT name FROM zones), false) AS usable
FROM fcd"""

WEATHER_AT_POINT = f"""WITH {CHECKED_FEED_CTE},
pts AS (SELECT request_id, lat, lon FROM location_requests
        WHERE lat IS NOT NULL AND lon IS NOT NULL),
d AS (
  SELECT p.request_id, pl.location_id, pl.name, pl.lat AS plat, pl.lon AS plon,
    2 * 6371 * asin(least(1, sqrt(pow(sin(radians(pl.lat - p.lat) / 2), 2)
      + cos(radians(p.lat)) * cos(radians(pl.lat))
      * pow(sin(radians(pl.lon - p.lon) / 2), 2)))) AS distance_km
  FROM pts p CROSS JOIN places pl),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance_km, location_id)
      AS rn FROM d WHERE distance_km <= 50) WHERE rn = 1)
SELECT p.request_id, b.location_id, b.name, b.distance_km, l.temp, l.details, l.dt
FROM pts p LEFT JOIN best b ON b.request_id = p.request_id
LEFT JOIN latest l ON l.lat = b.plat AND l.lon = b.plon"""

# Current conditions joined with the current forecast, entries rendered in the
# response's zone (null title for an unknown zone).
REPORT_CTE = f"""{CHECKED_FEED_CTE}, {FORECASTS_CTE},
fcz AS (SELECT *, CASE WHEN timezone IN (SELECT name FROM zones) THEN timezone END AS z
        FROM latest_fc),
report AS (
  SELECT l.lat, l.lon, l.temp, l.feels_like, l.temp_min, l.temp_max, l.humidity, l.name, l.dt,
    l.country, l.sunrise, l.sunset, l.details, l.icon, l.speed, f.timezone, f.z,
    coalesce(list_transform(f.daily[2:6], lambda d: {{'title': CASE WHEN f.z IS NOT NULL
        THEN strftime(timezone(f.z, to_timestamp(d.dt)), '%a') END,
      'temp': d.temp.day, 'icon': d.weather[1].icon}}), []) AS daily,
    coalesce(list_transform(f.hourly[2:6], lambda h: {{'title': CASE WHEN f.z IS NOT NULL
        THEN strftime(timezone(f.z, to_timestamp(h.dt)), '%I:%M %p') END,
      'temp': h.temp, 'icon': h.weather[1].icon}}), []) AS hourly
  FROM latest l JOIN fcz f ON l.lat = f.lat AND l.lon = f.lon)"""

WEATHER_REPORT = f"""WITH {REPORT_CTE}
SELECT {CURRENT_COLUMNS}, timezone, daily, hourly FROM report"""

_LOCAL = "'%A, %d %b %Y | Local time: %I:%M %p'"

LOCAL_TIMES = f"""WITH {REPORT_CTE}
SELECT lat, lon, timezone,
  CASE WHEN z IS NOT NULL AND dt IS NOT NULL
       THEN strftime(timezone(z, to_timestamp(dt)), {_LOCAL}) END AS local_time,
  CASE WHEN z IS NOT NULL AND sunrise IS NOT NULL
       THEN strftime(timezone(z, to_timestamp(sunrise)), '%I:%M %p') END AS sunrise_local,
  CASE WHEN z IS NOT NULL AND sunset IS NOT NULL
       THEN strftime(timezone(z, to_timestamp(sunset)), '%I:%M %p') END AS sunset_local
FROM report"""

WATCHLIST_REPORTS = f"""WITH {REPORT_CTE}
SELECT w.watch_id, w.title, r.lat, r.lon, r.name, r.temp, r.details, r.icon, r.timezone,
  r.daily, r.hourly
FROM watchlist w JOIN report r ON lower(trim(r.name)) = lower(trim(w.title))"""

_WHOLE = "CASE WHEN {x} IS NULL THEN NULL ELSE printf('%.0f', round({x})) END"
_TEMP_IN = "CASE WHEN u.units = 'imperial' THEN {x} * 9 / 5 + 32 ELSE {x} END"


def _deg(x: str) -> str:
    t = _TEMP_IN.format(x=x)
    return f"({_WHOLE.format(x=t)} || '°')"


DISPLAY_REPORT = f"""WITH {REPORT_CTE},
u AS (SELECT r.*, units FROM report r CROSS JOIN (VALUES ('metric'), ('imperial')) v(units))
SELECT lat, lon, units, name || ', ' || country AS place,
  {_deg('temp')} AS temp_text, {_deg('feels_like')} AS feels_like_text,
  {_deg('temp_max')} AS high_text, {_deg('temp_min')} AS low_text,
  CAST(humidity AS VARCHAR) || '%' AS humidity_text,
  {_WHOLE.format(x="CASE WHEN units = 'imperial' THEN speed / 0.44704 ELSE speed END")}
    || CASE WHEN units = 'imperial' THEN ' mph' ELSE ' m/s' END AS wind_text,
  'https://openweathermap.org/img/wn/' || icon || '@2x.png' AS icon_url,
  list_transform(daily, lambda e: {{'title': e.title,
    'temp_text': {_deg('e.temp')},
    'icon_url': 'https://openweathermap.org/img/wn/' || e.icon || '@2x.png'}}) AS daily,
  list_transform(hourly, lambda e: {{'title': e.title,
    'temp_text': {_deg('e.temp')},
    'icon_url': 'https://openweathermap.org/img/wn/' || e.icon || '@2x.png'}}) AS hourly
FROM u"""

RESOLVED_REQUESTS_CTE = """req AS (
  SELECT *, CASE WHEN trim(q) <> '' THEN 'name'
                 WHEN lat IS NOT NULL AND lon IS NOT NULL THEN 'point' ELSE 'none' END AS kind
  FROM location_requests),
named AS (
  SELECT r.request_id, r.units, r.kind, p.location_id, p.lat AS plat, p.lon AS plon
  FROM req r LEFT JOIN places p ON lower(trim(p.name)) = lower(trim(r.q))
  WHERE r.kind = 'name'),
dist AS (
  SELECT r.request_id, p.location_id, p.lat AS plat, p.lon AS plon,
    2 * 6371 * asin(least(1, sqrt(pow(sin(radians(p.lat - r.lat) / 2), 2)
      + cos(radians(r.lat)) * cos(radians(p.lat))
      * pow(sin(radians(p.lon - r.lon) / 2), 2)))) AS d
  FROM req r CROSS JOIN places p WHERE r.kind = 'point'),
nearest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY d, location_id) AS rn
    FROM dist WHERE d <= 50) WHERE rn = 1),
pointed AS (
  SELECT r.request_id, r.units, r.kind, n.location_id, n.plat, n.plon
  FROM req r LEFT JOIN nearest n ON n.request_id = r.request_id WHERE r.kind = 'point'),
resolved AS (
  SELECT * FROM named UNION ALL SELECT * FROM pointed
  UNION ALL SELECT request_id, units, kind, NULL, NULL, NULL FROM req WHERE kind = 'none')"""

_CONV = "CASE WHEN coalesce(s.units, 'metric') = 'imperial' THEN {x} * 9 / 5 + 32 ELSE {x} END"

WEATHER_REPORT_BATCH = f"""WITH {REPORT_CTE}, {RESOLVED_REQUESTS_CTE}
SELECT s.request_id, s.location_id, coalesce(s.units, 'metric') AS units, r.name, r.country,
  {_CONV.format(x='r.temp')} AS temp, {_CONV.format(x='r.feels_like')} AS feels_like,
  {_CONV.format(x='r.temp_min')} AS temp_min, {_CONV.format(x='r.temp_max')} AS temp_max,
  r.humidity,
  CASE WHEN coalesce(s.units, 'metric') = 'imperial' THEN r.speed / 0.44704 ELSE r.speed END
    AS speed,
  r.details, r.icon, r.dt, r.timezone,
  CASE WHEN r.z IS NOT NULL THEN strftime(timezone(r.z, to_timestamp(r.dt)), {_LOCAL}) END
    AS local_time,
  list_transform(r.daily, lambda e: {{'title': e.title,
    'temp': {_CONV.format(x='e.temp')}, 'icon': e.icon}}) AS daily,
  list_transform(r.hourly, lambda e: {{'title': e.title,
    'temp': {_CONV.format(x='e.temp')}, 'icon': e.icon}}) AS hourly
FROM resolved s JOIN report r ON r.lat = s.plat AND r.lon = s.plon"""

UNRESOLVED_REQUESTS = f"""WITH {REPORT_CTE}, {RESOLVED_REQUESTS_CTE},
answered AS (SELECT DISTINCT s.request_id FROM resolved s
             JOIN report r ON r.lat = s.plat AND r.lon = s.plon),
per AS (SELECT request_id, any_value(kind) AS kind, count(location_id) AS resolved
        FROM resolved GROUP BY request_id)
SELECT request_id,
  CASE WHEN kind = 'none' THEN 'no_input'
       WHEN kind = 'name' AND resolved = 0 THEN 'unknown_name'
       WHEN kind = 'point' AND resolved = 0 THEN 'no_place_nearby'
       ELSE 'no_report' END AS reason
FROM per WHERE request_id NOT IN (SELECT request_id FROM answered)"""

FORECAST_VERIFICATION = f"""WITH {CHECKED_FEED_CTE}, {FORECASTS_CTE},
e AS (SELECT lat, lon, unnest(hourly[2:121]) AS h,
        unnest(generate_series(1, len(hourly[2:121]))) AS lead_hours FROM fcd),
pairs AS (
  SELECT e.lead_hours, o.temp AS otemp, e.h.temp AS ftemp, o.details, e.h.weather[1].main AS fmain
  FROM e JOIN dedup o ON o.lat = e.lat AND o.lon = e.lon
    AND o.dt >= e.h.dt AND o.dt < e.h.dt + 3600)
SELECT CAST(lead_hours AS INTEGER) AS lead_hours, count(*) AS pairs,
  avg(abs(otemp - ftemp)) AS mean_abs_temp_error,
  avg(CASE WHEN fmain = details THEN 1.0 ELSE 0.0 END) AS condition_hit
FROM pairs GROUP BY lead_hours"""

def scored_slots_cte(source: str, key: str) -> str:
    """Hourly entries 1..120 of each ``source`` response, scored with the laplace model.

    ``key`` names the response's identifying columns (comma-separated).
    """
    k = [c.strip() for c in key.split(",")]
    on = " AND ".join(f"{{a}}.{c} = {{b}}.{c}" for c in k)
    return f"""{FORECASTS_CTE}, {LABELLED_MODEL_CTE},
slots AS (
  SELECT {key}, lat, lon, timezone, unnest(hourly[2:121]) AS h,
    unnest(generate_series(1, len(hourly[2:121]))) AS slot FROM {source}),
raw AS (
  SELECT {key}, lat, lon, timezone, CAST(slot AS INTEGER) AS slot, h.dt AS dt,
    h.weather[1].main AS outlook, h.temp AS temp, h.humidity AS humidity,
    h.wind_speed AS wind_speed FROM slots),
b AS (
  SELECT *,
    CASE WHEN outlook IS NULL THEN NULL WHEN outlook = 'Clear' THEN 'Sunny'
         WHEN outlook IN ('Rain', 'Drizzle', 'Thunderstorm', 'Snow') THEN 'Rainy'
         ELSE 'Overcast' END AS f_outlook,
    CASE WHEN temp IS NULL THEN NULL WHEN temp < 15 THEN 'Cool' WHEN temp < 25 THEN 'Mild'
         ELSE 'Hot' END AS f_temp,
    CASE WHEN humidity IS NULL THEN NULL WHEN humidity >= 70 THEN 'High'
         ELSE 'Normal' END AS f_humidity,
    CASE WHEN wind_speed IS NULL THEN NULL WHEN wind_speed >= 8 THEN 't' ELSE 'f' END AS f_windy
  FROM raw),
ev AS (
  SELECT {key}, slot, 'Outlook' AS feature, f_outlook AS value FROM b
  UNION ALL SELECT {key}, slot, 'Temp', f_temp FROM b
  UNION ALL SELECT {key}, slot, 'Humidity', f_humidity FROM b
  UNION ALL SELECT {key}, slot, 'Windy', f_windy FROM b),
nlk AS (SELECT DISTINCT feature, label, n_label, k FROM model),
lik AS (
  SELECT {", ".join("e." + c for c in k)}, e.slot, nlk.label,
    ln((coalesce(m.n, 0) + 1) / (nlk.n_label + nlk.k)) AS ll
  FROM ev e JOIN nlk ON nlk.feature = e.feature
  LEFT JOIN model m ON m.feature = e.feature AND m.value = e.value AND m.label = nlk.label
  WHERE e.value IS NOT NULL),
sc AS (
  SELECT {", ".join("b." + c for c in k)}, b.slot, l.label,
    ln(l.n_c / (SELECT count(*) FROM labelled)) + coalesce(sum(lik.ll), 0) AS s
  FROM b CROSS JOIN labels l
  LEFT JOIN lik ON {on.format(a="lik", b="b")} AND lik.slot = b.slot AND lik.label = l.label
  GROUP BY {", ".join("b." + c for c in k)}, b.slot, l.label, l.n_c),
mx AS (SELECT *, max(s) OVER (PARTITION BY {key}, slot) AS m FROM sc),
post AS (SELECT *, exp(s - m) / sum(exp(s - m)) OVER (PARTITION BY {key}, slot) AS p,
           dense_rank() OVER (ORDER BY label) AS rank FROM mx),
pick AS (SELECT {key}, slot, arg_max(label, (p, -rank)) AS prediction,
           max(CASE WHEN label = 'yes' THEN p END) AS p_yes
         FROM post GROUP BY {key}, slot),
outlook AS (
  SELECT {", ".join("b." + c for c in k if c not in ("lat", "lon"))}{"," if [c for c in k if c not in ("lat", "lon")] else ""}
    b.lat, b.lon, b.slot, b.dt, b.outlook, b.temp, b.humidity, b.wind_speed,
    pick.p_yes, pick.prediction, b.timezone
  FROM b JOIN pick ON {on.format(a="pick", b="b")} AND pick.slot = b.slot)"""


# Hourly entries 1..120 of the current forecast per coordinate.
OUTLOOK_CTE = scored_slots_cte("latest_fc", "lat, lon")

HOURLY_OUTLOOK = f"""WITH {OUTLOOK_CTE}
SELECT lat, lon, slot, dt, outlook, temp, humidity, wind_speed, p_yes, prediction FROM outlook"""

DAILY_OUTLOOK = f"""WITH {OUTLOOK_CTE},
d AS (SELECT *, CASE WHEN timezone IN (SELECT name FROM zones)
                     THEN CAST(timezone(timezone, to_timestamp(dt)) AS DATE) END AS date
      FROM outlook)
SELECT lat, lon, date, count(*) AS hours, count(*) FILTER (WHERE prediction = 'yes') AS yes_hours,
  max(p_yes) AS max_p_yes, avg(p_yes) AS mean_p_yes
FROM d GROUP BY lat, lon, date"""

PLACE_DIRECTORY_CHECK = f"""WITH {CHECKED_FEED_CTE}, {FORECASTS_CTE},
names AS (SELECT lower(trim(name)) AS k, count(*) AS same FROM places GROUP BY 1)
SELECT p.location_id, p.name, p.country, p.timezone,
  coalesce(p.timezone IN (SELECT name FROM zones), false) AS zone_known,
  EXISTS (SELECT 1 FROM latest l WHERE l.lat = p.lat AND l.lon = p.lon) AS observed,
  EXISTS (SELECT 1 FROM provider_forecasts f WHERE f.lat = p.lat AND f.lon = p.lon)
    AS forecasted,
  coalesce(n.same, 1) > 1 AS name_shared
FROM places p LEFT JOIN names n ON n.k = lower(trim(p.name))"""

HOURLY_OUTLOOK_STREAM = f"""WITH {scored_slots_cte("fcd", "fetch_id")}
SELECT fetch_id, slot, lat, lon, dt, p_yes, prediction FROM outlook"""

# Streams drained over the whole feed equal these batch statements.
_MESSAGE = "topic, \"partition\", \"offset\", outlook, temp, humidity, windy"

OBSERVATION_FORECAST_STREAM = EVIDENCE_CTE + f""",
fmap AS (SELECT topic, "partition", "offset", map(list(label ORDER BY label),
                                                list(p ORDER BY label)) AS forecast
         FROM post GROUP BY topic, "partition", "offset"),
msg AS (SELECT b.topic, b."partition", b."offset", b.outlook, b.temp, b.humidity, b.windy,
          f.forecast, CAST(o.dt AS VARCHAR) AS date
        FROM bucketed b JOIN fmap f ON f.topic = b.topic AND f."partition" = b."partition"
          AND f."offset" = b."offset"
        JOIN obs o ON o.topic = b.topic AND o."partition" = b."partition"
          AND o."offset" = b."offset")
SELECT {_MESSAGE}, forecast, date FROM msg"""

REFIT_PER_BATCH_STREAM = OBSERVATION_FORECAST_STREAM

PRIOR_FORECAST_STREAM = f"""WITH {CHECKED_FEED_CTE}, {LABELLED_MODEL_CTE},
pmap AS (SELECT map(list(label ORDER BY label),
                    list(n_c / (SELECT count(*) FROM labelled) ORDER BY label)) AS forecast
         FROM labels)
SELECT topic, "partition", "offset", details AS outlook, temp, humidity, speed AS windy,
  (SELECT forecast FROM pmap) AS forecast, CAST(dt AS VARCHAR) AS date
FROM obs"""

_ARCHIVE = """topic, "partition", "offset", lat, lon, name, country, dt,
  CAST(to_timestamp(dt) AT TIME ZONE 'UTC' AS DATE) AS date, details AS outlook, icon, temp,
  feels_like, temp_min, temp_max, humidity, speed AS wind_speed, sunrise, sunset"""

OBSERVATION_ARCHIVE_STREAM = f"""WITH {CHECKED_FEED_CTE}
SELECT {_ARCHIVE} FROM obs"""

ARCHIVE_DATE_RANGE = f"""WITH {CHECKED_FEED_CTE},
a AS (SELECT {_ARCHIVE} FROM obs)
SELECT * FROM a WHERE date BETWEEN DATE '2026-03-08' AND DATE '2026-03-14'"""

_DEDUP = """topic, "partition", "offset", lat, lon, dt, name, temp, feels_like, temp_min,
  temp_max, humidity, details, icon, speed"""

OBSERVATION_DEDUP = f"""WITH {CHECKED_FEED_CTE}
SELECT {_DEDUP} FROM dedup"""

OBSERVATION_DEDUP_STREAM = OBSERVATION_DEDUP

LATEST_CONDITIONS_STREAM = LATEST_CONDITIONS

HOURLY_OBSERVATION_WINDOWS = f"""WITH {CHECKED_FEED_CTE},
w AS (SELECT *, to_timestamp(dt - dt % 3600) AS window_start FROM located)
SELECT lat, lon, window_start, window_start + INTERVAL 1 HOUR AS window_end,
  count(*) AS records, avg(temp) AS mean_temp, max(speed) AS max_speed
FROM w GROUP BY lat, lon, window_start"""

PUBLISH_OBSERVATIONS = f"""WITH {CHECKED_FEED_CTE},
v AS (SELECT r.value FROM raw r JOIN checked c ON c.topic = r.topic
        AND c."partition" = r."partition" AND c."offset" = r."offset" WHERE c.valid)
SELECT CAST(NULL AS BLOB) AS key, value FROM v"""

REQUEST_TIME_WEATHER = f"""WITH {CHECKED_FEED_CTE}, {RESOLVED_REQUESTS_CTE},
asked AS (SELECT s.request_id, s.location_id, s.plat, s.plon, floor(epoch(q.requested_at))::BIGINT AS at
          FROM resolved s JOIN location_requests q USING (request_id) WHERE s.location_id IS NOT NULL)
SELECT a.request_id, a.location_id, d.dt, a.at - d.dt AS age_seconds, d.temp, d.humidity, d.speed, d.details
FROM asked a ASOF LEFT JOIN dedup d ON a.plat = d.lat AND a.plon = d.lon AND a.at >= d.dt"""

PLACE_NAME_SUGGESTIONS = """WITH
asked AS (SELECT request_id, lower(trim(q, ' ')) AS typed FROM location_requests WHERE trim(q, ' ') <> ''),
known AS (SELECT location_id, name, lower(trim(name, ' ')) AS k FROM places)
SELECT a.request_id, p.location_id, p.name, levenshtein(a.typed, p.k) AS edits
FROM asked a JOIN known p ON levenshtein(a.typed, p.k) <= 2
WHERE a.typed NOT IN (SELECT k FROM known)"""

RAIN_HISTORY_UPDATE = f"""WITH {CHECKED_FEED_CTE},
labels AS (SELECT lat, lon, CAST(make_timestamp(dt * 1000000) AS DATE) AS date,
             CASE WHEN bool_or(coalesce(details IN ('Rain', 'Drizzle', 'Thunderstorm'), false)) THEN 'yes' ELSE 'no' END AS "Rain"
           FROM dedup GROUP BY ALL),
entries AS (SELECT lat, lon, fetched_at, fetch_id, unnest(hourly) AS h FROM provider_forecasts),
noons AS (SELECT *, CAST(make_timestamp(h.dt * 1000000) AS DATE) AS date FROM entries
          WHERE h.dt % 86400 = 43200 AND epoch(fetched_at) < h.dt - 43200),
best AS (SELECT lat, lon, date, arg_max(h, (fetched_at, fetch_id)) AS h FROM noons GROUP BY ALL)
SELECT * FROM rain_history
UNION ALL
SELECT p.location_id, l.date,
  CASE WHEN h.weather[1].main IS NULL THEN NULL WHEN h.weather[1].main = 'Clear' THEN 'Sunny'
       WHEN h.weather[1].main IN ('Rain', 'Drizzle', 'Thunderstorm', 'Snow') THEN 'Rainy' ELSE 'Overcast' END,
  CASE WHEN h.temp < 15 THEN 'Cool' WHEN h.temp < 25 THEN 'Mild' WHEN h.temp IS NOT NULL THEN 'Hot' END,
  CASE WHEN h.humidity >= 70 THEN 'High' WHEN h.humidity IS NOT NULL THEN 'Normal' END,
  CASE WHEN h.wind_speed >= 8 THEN 't' WHEN h.wind_speed IS NOT NULL THEN 'f' END, l."Rain"
FROM places p JOIN labels l USING (lat, lon) JOIN best b USING (lat, lon, date)
WHERE NOT EXISTS (SELECT 1 FROM rain_history r WHERE r.location_id = p.location_id AND r.date = l.date)"""
