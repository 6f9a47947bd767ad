"""Reference SQL, in DuckDB's dialect, stating what several jobs in :mod:`portolan.jobs`
return. Each statement reads the raw tables as views named ``arrivals``, ``temperatures``,
``demographics``, ``airports``, ``countries`` and ``label_lines``. The test suite runs both
and compares the results; nothing in the library executes this SQL.

The statements are assembled once, at import, from shared pieces (the staged arrivals and
the dimensions), so each constant below is one complete query.
"""

from __future__ import annotations

# Staged arrivals columns and their staging types, in source order (sparse columns dropped).
_STAGED = [
    ("cicid", "BIGINT"), ("i94yr", "INTEGER"), ("i94mon", "INTEGER"), ("i94cit", "INTEGER"), ("i94res", "INTEGER"),
    ("i94port", None), ("arrdate", "INTEGER"), ("i94mode", "INTEGER"), ("i94addr", None), ("depdate", "INTEGER"),
    ("i94bir", "INTEGER"), ("i94visa", "INTEGER"), ("count", "INTEGER"), ("dtadfile", None), ("visapost", None),
    ("entdepa", None), ("entdepd", None), ("matflag", None), ("biryear", "INTEGER"), ("dtaddto", None),
    ("gender", None), ("airline", None), ("admnum", "BIGINT"), ("fltno", None), ("visatype", None),
]
_ALL_RAW = [
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr", "depdate",
    "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag",
    "biryear", "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype",
]
_DOUBLE_RAW = {"i94yr", "i94mon", "i94cit", "i94res", "arrdate", "i94mode", "depdate", "i94bir", "i94visa", "count", "biryear", "admnum"}


def _q(name: str) -> str:
    return f'"{name}"'


def _typed(name: str, sql_type: str | None) -> str:
    if sql_type is None:
        return f"{_q(name)}"
    return f"TRY_CAST(trunc({_q(name)}) AS {sql_type}) AS {_q(name)}"


def _member_id(*cols: str) -> str:
    parts = ", ".join(
        f"CASE WHEN {c} IS NULL THEN '-' ELSE length(CAST({c} AS VARCHAR)) || ':' || CAST({c} AS VARCHAR) END" for c in cols
    )
    return f"CAST('0x' || substr(md5(concat_ws(',', {parts})), 1, 15) AS BIGINT)"


def _mean2(column: str) -> str:
    """Mean to 2 places, half up, in whole numbers of 1e-8."""
    total, unit = f"sum(CAST(round({column} * 100000000) AS HUGEINT))", f"(count({column}) * CAST(100000000 AS HUGEINT))"
    return f"sign({total}) * ((200 * abs({total}) + {unit}) // nullif(2 * {unit}, 0)) / 100.0"


_STAGED_COLS = ", ".join(_q(c) for c, _ in _STAGED)
_NOT_EMPTY = " OR ".join(f"{_q(c)} IS NOT NULL" for c, _ in _STAGED)

STAGED_ARRIVALS_SQL = f"""
SELECT {", ".join(_typed(c, t) for c, t in _STAGED)}
FROM (SELECT DISTINCT {_STAGED_COLS} FROM arrivals WHERE {_NOT_EMPTY}) AS cleaned
"""

CONFORMED_ARRIVALS_SQL = f"""
SELECT {", ".join(_typed(c, "BIGINT" if c in ("cicid", "admnum") else "INTEGER") if c in _DOUBLE_RAW or c == "cicid" else _q(c) for c in _ALL_RAW)}
FROM arrivals
"""

DISTINCT_ARRIVALS_SQL = "SELECT DISTINCT * FROM arrivals"

SPARSE_DROPPED_ARRIVALS_SQL = f"SELECT {_STAGED_COLS} FROM arrivals"

RECENT_TEMPERATURES_SQL = "SELECT * FROM temperatures WHERE dt BETWEEN '2010-01-01' AND '2020-01-01'"

STAGED_TEMPERATURES_SQL = """
SELECT TRY_CAST(dt AS DATE) AS dt,
       CASE WHEN NOT isnan("AverageTemperature") THEN "AverageTemperature" END AS "AverageTemperature",
       CASE WHEN NOT isnan("AverageTemperatureUncertainty") THEN "AverageTemperatureUncertainty" END
           AS "AverageTemperatureUncertainty",
       "City", "Country", "Latitude", "Longitude"
FROM (SELECT DISTINCT * FROM temperatures WHERE dt BETWEEN '2010-01-01' AND '2020-01-01') AS kept
"""

STAGED_DEMOGRAPHICS_SQL = """
SELECT city, state, median_age,
       TRY_CAST(trunc(male_population) AS BIGINT) AS male_population,
       TRY_CAST(trunc(female_population) AS BIGINT) AS female_population,
       CAST(total_population AS BIGINT) AS total_population,
       TRY_CAST(trunc(number_of_veterans) AS BIGINT) AS number_of_veterans,
       TRY_CAST(trunc(foreign_born) AS BIGINT) AS foreign_born,
       average_household_size, state_code, race, CAST("count" AS BIGINT) AS "count"
FROM (SELECT DISTINCT * FROM demographics) AS cleaned
"""

STAGED_AIRPORTS_SQL = "SELECT DISTINCT * FROM airports"

MIGRANT_DIMENSION_SQL = f"""
SELECT {_member_id("birth_year", "gender")} AS migrant_id, birth_year, gender
FROM (SELECT DISTINCT biryear AS birth_year, gender FROM ({STAGED_ARRIVALS_SQL}) AS s) AS m
"""

STATUS_DIMENSION_SQL = f"""
SELECT {_member_id("arrival_flag", "departure_flag", "match_flag")} AS status_flag_id,
       arrival_flag, departure_flag, match_flag
FROM (SELECT DISTINCT entdepa AS arrival_flag, entdepd AS departure_flag, matflag AS match_flag
      FROM ({STAGED_ARRIVALS_SQL}) AS s) AS m
"""

VISA_DIMENSION_SQL = f"""
SELECT {_member_id("i94visa", "visatype", "visapost")} AS visa_id, i94visa, visatype, visapost
FROM (SELECT DISTINCT i94visa, visatype, visapost FROM ({STAGED_ARRIVALS_SQL}) AS s) AS m
"""

TIME_DIMENSION_SQL = f"""
SELECT arrdate, d AS arrival_date, CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
       CAST(year(d) AS INTEGER) AS year, CAST(weekofyear(d) AS INTEGER) AS week,
       CAST(dayofweek(d) + 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT arrdate,
             CASE WHEN arrdate BETWEEN -715509 AND 2936549 THEN DATE '1960-01-01' + arrdate END AS d
      FROM ({STAGED_ARRIVALS_SQL}) AS s WHERE arrdate IS NOT NULL) AS days
"""


def _state_sql(rows: str) -> str:
    return f"""
SELECT * FROM (
  SELECT state_code, state, {_mean2("median_age")} AS median_age,
         CAST(sum(total_population) AS BIGINT) AS total_population,
         CAST(sum(male_population) AS BIGINT) AS male_population,
         CAST(sum(female_population) AS BIGINT) AS female_population,
         CAST(sum(foreign_born) AS BIGINT) AS foreign_born,
         {_mean2("average_household_size")} AS average_household_size
  FROM ({rows}) AS r GROUP BY state_code, state) AS g
WHERE state_code IS NOT NULL AND state IS NOT NULL AND median_age IS NOT NULL AND total_population IS NOT NULL
  AND male_population IS NOT NULL AND female_population IS NOT NULL AND foreign_born IS NOT NULL
  AND average_household_size IS NOT NULL
"""


STATE_DIMENSION_SQL = _state_sql(STAGED_DEMOGRAPHICS_SQL)
CITY_GRAIN_STATE_DIMENSION_SQL = _state_sql(
    f"""SELECT DISTINCT city, state, state_code, median_age, male_population, female_population, total_population,
               foreign_born, average_household_size FROM ({STAGED_DEMOGRAPHICS_SQL}) AS d"""
)

_AIRPORT_ORDER = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in ("type", "iata_code", "name", "iso_country", "iso_region", "municipality", "gps_code", "coordinates", "elevation_ft")
)
AIRPORT_DIMENSION_SQL = f"""
SELECT ident, type, iata_code, name, iso_country, iso_region, municipality, gps_code, coordinates, elevation_ft
FROM (SELECT *, row_number() OVER (PARTITION BY ident ORDER BY {_AIRPORT_ORDER}) AS rn
      FROM ({STAGED_AIRPORTS_SQL}) AS a) AS ranked
WHERE rn = 1
"""

TEMPERATURE_DIMENSION_SQL = f"""
SELECT {_member_id("country")} AS temperature_id, country, average_temperature, average_temperature_uncertainty
FROM (SELECT "Country" AS country, {_mean2('"AverageTemperature"')} AS average_temperature,
             {_mean2('"AverageTemperatureUncertainty"')} AS average_temperature_uncertainty
      FROM ({STAGED_TEMPERATURES_SQL}) AS t GROUP BY "Country") AS g
WHERE average_temperature IS NOT NULL AND average_temperature_uncertainty IS NOT NULL
"""

COUNTRY_DIMENSION_SQL = "SELECT CAST(country_code AS BIGINT) AS country_code, country FROM countries"


def _bridge_sql(fold: bool) -> str:
    cond = (
        "upper(trim(c.country, ' \t\n\r')) = upper(trim(t.country, ' \t\n\r'))"
        if fold
        else "c.country = upper(t.country)"
    )
    return f"""
SELECT c.country_code, c.country, t.temperature_id, t.average_temperature, t.average_temperature_uncertainty
FROM ({COUNTRY_DIMENSION_SQL}) AS c FULL OUTER JOIN ({TEMPERATURE_DIMENSION_SQL}) AS t ON {cond}
"""


COUNTRY_TEMPERATURE_BRIDGE_SQL = _bridge_sql(False)
FOLDED_COUNTRY_TEMPERATURE_BRIDGE_SQL = _bridge_sql(True)

ARRIVALS_FACT_SQL = f"""
SELECT s.cicid, s.i94res, s.depdate, s.i94mode, s.i94port, s.i94cit, s.i94addr, s.airline, s.fltno,
       a.ident, b.country_code, b.temperature_id, m.migrant_id, st.status_flag_id, v.visa_id,
       sd.state_code, tm.arrdate
FROM ({STAGED_ARRIVALS_SQL}) AS s
LEFT JOIN ({AIRPORT_DIMENSION_SQL}) AS a ON s.i94port = a.ident
LEFT JOIN (SELECT * FROM ({COUNTRY_TEMPERATURE_BRIDGE_SQL}) AS x WHERE country_code IS NOT NULL) AS b
       ON s.i94res = b.country_code
LEFT JOIN ({MIGRANT_DIMENSION_SQL}) AS m
       ON s.biryear IS NOT DISTINCT FROM m.birth_year AND s.gender IS NOT DISTINCT FROM m.gender
LEFT JOIN ({STATUS_DIMENSION_SQL}) AS st
       ON s.entdepa IS NOT DISTINCT FROM st.arrival_flag AND s.entdepd IS NOT DISTINCT FROM st.departure_flag
      AND s.matflag IS NOT DISTINCT FROM st.match_flag
LEFT JOIN ({VISA_DIMENSION_SQL}) AS v
       ON s.i94visa IS NOT DISTINCT FROM v.i94visa AND s.visatype IS NOT DISTINCT FROM v.visatype
      AND s.visapost IS NOT DISTINCT FROM v.visapost
LEFT JOIN ({STATE_DIMENSION_SQL}) AS sd ON s.i94addr = sd.state_code
LEFT JOIN ({TIME_DIMENSION_SQL}) AS tm ON s.arrdate = tm.arrdate
WHERE s.cicid IS NOT NULL
"""

CLIMATE_BY_DESTINATION_SQL = f"""
WITH fact AS ({ARRIVALS_FACT_SQL}),
     bridge AS ({COUNTRY_TEMPERATURE_BRIDGE_SQL}),
     counts AS (SELECT country_code, temperature_id, state_code, count(*) AS arrivals FROM fact
                WHERE country_code IS NOT NULL AND state_code IS NOT NULL
                GROUP BY country_code, temperature_id, state_code)
SELECT c.country_code, n.country, c.temperature_id, t.average_temperature, c.state_code, s.state,
       s.median_age, s.total_population, s.foreign_born, CAST(c.arrivals AS BIGINT) AS arrivals
FROM counts AS c
LEFT JOIN (SELECT DISTINCT country_code, country FROM bridge WHERE country_code IS NOT NULL) AS n
       ON c.country_code = n.country_code
LEFT JOIN (SELECT DISTINCT temperature_id, average_temperature FROM bridge WHERE temperature_id IS NOT NULL) AS t
       ON c.temperature_id = t.temperature_id
JOIN ({CITY_GRAIN_STATE_DIMENSION_SQL}) AS s ON c.state_code = s.state_code
"""

CLIMATE_CORRELATION_SQL = f"""
WITH fact AS ({ARRIVALS_FACT_SQL}),
     bridge AS ({COUNTRY_TEMPERATURE_BRIDGE_SQL}),
     rows AS (
       SELECT v.i94visa, b.average_temperature AS x, s.foreign_born / s.total_population AS y
       FROM fact AS f
       JOIN ({CITY_GRAIN_STATE_DIMENSION_SQL}) AS s ON f.state_code = s.state_code
       LEFT JOIN bridge AS b ON f.country_code = b.country_code AND f.temperature_id = b.temperature_id
       LEFT JOIN ({VISA_DIMENSION_SQL}) AS v ON f.visa_id = v.visa_id
       WHERE f.visa_id IS NOT NULL AND f.temperature_id IS NOT NULL AND f.state_code IS NOT NULL)
SELECT i94visa, CAST(count(*) AS BIGINT) AS arrivals,
       covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS correlation
FROM rows GROUP BY i94visa
"""

ARRIVAL_TRENDS_SQL = f"""
SELECT t.year, t.month, v.i94visa, CAST(count(*) AS BIGINT) AS arrivals
FROM ({ARRIVALS_FACT_SQL}) AS f
LEFT JOIN ({TIME_DIMENSION_SQL}) AS t ON f.arrdate = t.arrdate
LEFT JOIN ({VISA_DIMENSION_SQL}) AS v ON f.visa_id = v.visa_id
GROUP BY t.year, t.month, v.i94visa
"""

STAR_EXAMPLE_SQL = f"""
SELECT f.cicid, c.country_code, c.country, t.temperature_id, t.average_temperature, m.migrant_id, m.birth_year,
       m.gender, s.state_code, s.state, v.visa_id, v.i94visa, v.visatype
FROM ({ARRIVALS_FACT_SQL}) AS f
JOIN ({COUNTRY_DIMENSION_SQL}) AS c ON f.country_code = c.country_code
JOIN ({TEMPERATURE_DIMENSION_SQL}) AS t ON f.temperature_id = t.temperature_id
JOIN ({MIGRANT_DIMENSION_SQL}) AS m ON f.migrant_id = m.migrant_id
JOIN ({STATE_DIMENSION_SQL}) AS s ON f.state_code = s.state_code
JOIN ({VISA_DIMENSION_SQL}) AS v ON f.visa_id = v.visa_id
"""

STAY_LENGTH_BY_VISA_SQL = f"""
SELECT i94visa, CAST(count(*) AS BIGINT) AS arrivals, CAST(count(depdate) AS BIGINT) AS departed,
       CAST(count(*) FILTER (WHERE depdate < arrdate) AS BIGINT) AS negative_stays,
       avg(depdate - arrdate) FILTER (WHERE depdate >= arrdate) AS mean_stay_days
FROM ({STAGED_ARRIVALS_SQL}) AS s GROUP BY i94visa
"""

LATE_ROWS_BY_EXTRACT_SQL = f"""
SELECT i94yr, i94mon, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE DATE '1960-01-01' + arrdate < make_date(i94yr, i94mon, 1)) AS BIGINT) AS late_rows,
       CAST(max(make_date(i94yr, i94mon, 1) - (DATE '1960-01-01' + arrdate))
            FILTER (WHERE DATE '1960-01-01' + arrdate < make_date(i94yr, i94mon, 1)) AS INTEGER) AS max_days_late
FROM ({STAGED_ARRIVALS_SQL}) AS s GROUP BY i94yr, i94mon
"""

TEXT_DATES_SQL = f"""
SELECT cicid,
       CASE WHEN regexp_full_match(dtadfile, '[0-9]{{8}}') THEN TRY_STRPTIME(dtadfile, '%Y%m%d')::DATE END AS filed_date,
       CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN TRY_STRPTIME(dtaddto, '%m%d%Y')::DATE END AS admitted_until
FROM ({STAGED_ARRIVALS_SQL}) AS s
"""

_REST = [c for c, _ in _STAGED if c not in ("cicid", "i94yr", "i94mon")]
LATEST_RECORD_PER_CICID_SQL = f"""
SELECT {_STAGED_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY i94yr DESC NULLS LAST, i94mon DESC NULLS LAST,
         {", ".join(f"{_q(c)} ASC NULLS LAST" for c in _REST)}) AS rn
  FROM ({STAGED_ARRIVALS_SQL}) AS s) AS ranked
WHERE rn = 1
"""

STAY_LENGTH_BY_PORT_SQL = f"""
SELECT i94port, count(*) AS arrivals, count(depdate) AS departed,
       CAST(median(depdate - arrdate) FILTER (WHERE depdate >= arrdate) AS DOUBLE) AS median_stay_days
FROM ({STAGED_ARRIVALS_SQL}) AS s GROUP BY i94port
"""

OVERSTAYS_BY_COUNTRY_SQL = f"""
WITH today AS (SELECT last_day(max(make_date(i94yr::INT, i94mon::INT, 1))) AS day FROM arrivals),
records AS (
  SELECT i94res, i94visa,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN TRY_STRPTIME(dtaddto, '%m%d%Y')::DATE END AS until,
         CASE WHEN depdate < arrdate THEN NULL ELSE DATE '1960-01-01' + depdate END AS gone
  FROM ({LATEST_RECORD_PER_CICID_SQL}) AS l),
judged AS (
  SELECT i94res, i94visa,
         CASE WHEN until IS NULL THEN 'no_limit' WHEN gone <= until THEN 'in_time' WHEN gone > until THEN 'late'
              WHEN until < (SELECT day FROM today) THEN 'overdue' ELSE 'allowed' END AS state
  FROM records)
SELECT i94res, i94visa, (SELECT min(country) FROM countries WHERE country_code = i94res) AS country, count(*) AS arrivals,
       count(*) FILTER (WHERE state = 'no_limit') AS no_limit, count(*) FILTER (WHERE state = 'in_time') AS left_in_time,
       count(*) FILTER (WHERE state = 'late') AS left_late, count(*) FILTER (WHERE state = 'overdue') AS overdue,
       count(*) FILTER (WHERE state = 'allowed') AS still_allowed
FROM judged GROUP BY i94res, i94visa
"""

_TEMPERATURE_COLUMNS = ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country", "Latitude", "Longitude"]


def _present(c: str, is_double: bool) -> str:
    return f"{_q(c)} IS NOT NULL AND NOT isnan({_q(c)})" if is_double else f"{_q(c)} IS NOT NULL"


def _nullity_sql(table: str, band: str, band_name: str, columns: list[str], doubles: set[str]) -> str:
    parts = [
        f"""SELECT {band} AS {band_name}, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
                   CAST(count(*) FILTER (WHERE {_present(c, c in doubles)}) AS BIGINT) AS present,
                   count(*) FILTER (WHERE {_present(c, c in doubles)}) / count(*) AS present_share
            FROM {table} GROUP BY {band}"""
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


TEMPERATURE_NULLITY_BY_DECADE_SQL = _nullity_sql(
    "temperatures", "CAST(floor(TRY_CAST(substr(dt, 1, 4) AS INTEGER) / 10) * 10 AS INTEGER)", "decade",
    _TEMPERATURE_COLUMNS, {"AverageTemperature", "AverageTemperatureUncertainty"},
)
ARRIVALS_NULLITY_BY_MONTH_SQL = _nullity_sql(
    "arrivals", "TRY_CAST(trunc(i94mon) AS INTEGER)", "i94mon", _ALL_RAW, _DOUBLE_RAW
)

RECORD_CORRECTIONS_SQL = f"""
WITH versions AS (
  SELECT * FROM ({STAGED_ARRIVALS_SQL}) AS s
  QUALIFY row_number() OVER (PARTITION BY cicid, i94yr, i94mon ORDER BY {", ".join(f"{_q(c)} ASC NULLS LAST" for c in _REST)}) = 1),
cells AS (
{" UNION ALL ".join(f"SELECT cicid, i94yr, i94mon, '{c}' AS column_name, CAST({_q(c)} AS VARCHAR) AS v FROM versions" for c in _REST)}),
compared AS (
  SELECT *, lag(v) OVER w AS old_value, row_number() OVER w AS version
  FROM cells WINDOW w AS (PARTITION BY cicid, column_name ORDER BY i94yr, i94mon))
SELECT cicid, i94yr, i94mon, column_name, old_value, v AS new_value FROM compared WHERE version > 1 AND old_value IS DISTINCT FROM v
"""

_NUMBER = "[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?"
AIRPORT_CLIMATE_SQL = f"""
WITH cities AS (
  SELECT City, Country, Latitude, Longitude, avg(AverageTemperature) AS average_temperature,
         TRY_CAST(rtrim(Latitude, 'NS') AS DOUBLE) * CASE WHEN Latitude LIKE '%S' THEN -1 ELSE 1 END AS lat,
         TRY_CAST(rtrim(Longitude, 'EW') AS DOUBLE) * CASE WHEN Longitude LIKE '%W' THEN -1 ELSE 1 END AS lon
  FROM ({STAGED_TEMPERATURES_SQL}) AS t WHERE AverageTemperature IS NOT NULL GROUP BY ALL),
places AS (SELECT * FROM cities WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
listed AS (
  SELECT ident, CASE WHEN regexp_full_match(coordinates, '\\s*{_NUMBER}\\s*,\\s*{_NUMBER}\\s*')
                     THEN list_transform(string_split(coordinates, ','), lambda x: CAST(trim(x) AS DOUBLE)) END AS degrees
  FROM ({AIRPORT_DIMENSION_SQL}) AS a),
measured AS (
  SELECT ident, p.*, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - degrees[2]) / 2), 2)
         + cos(radians(lat)) * cos(radians(degrees[2])) * pow(sin(radians(lon - degrees[1]) / 2), 2)))) AS km
  FROM listed LEFT JOIN places AS p ON degrees[2] BETWEEN -90 AND 90 AND degrees[1] BETWEEN -180 AND 180)
SELECT ident, City AS city, Country AS country, average_temperature, km AS distance_km FROM measured
QUALIFY row_number() OVER (PARTITION BY ident ORDER BY round(km, 6), Country, City, Latitude, Longitude) = 1
"""

WARMTH_SOUGHT_BY_COUNTRY_SQL = f"""
WITH states AS (
  SELECT substr(iso_region, 4) AS code, avg(average_temperature) AS there
  FROM ({AIRPORT_DIMENSION_SQL}) AS a JOIN ({AIRPORT_CLIMATE_SQL}) AS c USING (ident)
  WHERE iso_region LIKE 'US-%' AND average_temperature IS NOT NULL GROUP BY 1)
SELECT country_code, (SELECT min(country) FROM countries AS n WHERE n.country_code = f.country_code) AS country, count(*) AS arrivals,
       avg(average_temperature) AS home_temperature, avg(there) AS destination_temperature,
       count(*) FILTER (WHERE round(there - average_temperature, 9) > 0) AS went_warmer
FROM ({ARRIVALS_FACT_SQL}) AS f JOIN ({TEMPERATURE_DIMENSION_SQL}) AS t USING (temperature_id) JOIN states ON i94addr = code
WHERE country_code IS NOT NULL GROUP BY country_code
"""

DESTINATION_MAKEUP_BY_COUNTRY_SQL = f"""
WITH people AS (
  SELECT state_code, sum(total_population) AS people FROM ({CITY_GRAIN_STATE_DIMENSION_SQL}) AS s GROUP BY 1 HAVING sum(total_population) > 0),
staged AS ({STAGED_DEMOGRAPHICS_SQL}),
shares AS (
  SELECT p.state_code, r.race, coalesce((SELECT sum("count") FROM staged AS d WHERE d.state_code = p.state_code AND d.race = r.race), 0) / people AS share
  FROM people AS p, (SELECT DISTINCT race FROM staged) AS r),
chosen AS (SELECT country_code, race, share FROM ({ARRIVALS_FACT_SQL}) AS f JOIN shares USING (state_code) WHERE country_code IS NOT NULL),
overall AS (SELECT race, avg(share) AS overall_share FROM chosen GROUP BY race)
SELECT country_code, (SELECT min(country) FROM countries AS n WHERE n.country_code = c.country_code) AS country, race,
       count(*) AS arrivals, avg(share) AS destination_share, any_value(overall_share) AS overall_share
FROM chosen AS c JOIN overall USING (race) GROUP BY country_code, race
"""
