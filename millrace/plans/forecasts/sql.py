"""DuckDB reference SQL for the forecast collection query."""

from millrace.plans.sql_parts import (
    json_integer,
    json_number,
    json_string,
    parse_timestamp,
)

FORECAST_COLLECTION = f"""
WITH latest AS (
    SELECT lookup_id, api_name, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM forecast_replies
    QUALIFY row_number() OVER (PARTITION BY lookup_id, api_name ORDER BY received_at DESC, reply_id DESC) = 1
), countries AS (
    SELECT lookup_id, {json_string("doc -> '$.country_name'")} AS country_name,
           {json_string("doc -> '$.country_code'")} AS country_code, {json_string("doc -> '$.capital'")} AS capital,
           {json_integer("doc -> '$.population'")} AS population, {json_number("doc -> '$.area_km2'")} AS area_km2
    FROM latest WHERE api_name = 'country'
), addresses AS (
    SELECT lookup_id, {json_string("doc -> '$.ip'")} AS ip, {json_string("doc -> '$.ip_country'")} AS ip_country,
           {json_string("doc -> '$.ip_city'")} AS ip_city, {json_string("doc -> '$.ip_timezone'")} AS ip_timezone
    FROM latest WHERE api_name = 'ip'
), padded AS (
    SELECT lookup_id, unnest(range(json_array_length(doc, '$.hourly.time')::BIGINT))::INT AS hour_index,
           unnest(doc -> '$.hourly.time[*]') AS t, unnest(doc -> '$.hourly.temperature_c[*]') AS c,
           unnest(doc -> '$.hourly.precipitation_probability[*]') AS p
    FROM latest WHERE api_name = 'weather'
), hours AS (
    SELECT lookup_id, hour_index, {parse_timestamp(json_string("t"))} AS forecast_time, {json_number("c")} AS temperature_c,
           try_cast({json_integer("p")} AS INT) AS precipitation_probability
    FROM padded
), combined AS (
    SELECT lookup_id, hour_index, countries.* EXCLUDE (lookup_id), addresses.* EXCLUDE (lookup_id),
           forecast_time, temperature_c, precipitation_probability
    FROM hours JOIN countries USING (lookup_id) JOIN addresses USING (lookup_id)
), faultless AS (
    SELECT * FROM combined WHERE COLUMNS(*) IS NOT NULL AND precipitation_probability BETWEEN 0 AND 100
)
SELECT * FROM combined WHERE lookup_id NOT IN (SELECT lookup_id FROM (FROM combined EXCEPT FROM faultless))"""
