"""DuckDB SQL equivalents of the user queries."""

from millrace.plans.sql_parts import (
    json_boolean,
    json_integer,
    json_number,
    json_string,
)

# ``verdicts`` has one row per record and schema field, used to check the field's presence, type and validation rule.
USER_CTES = rf"""
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM user_pages
), feed_pages AS (
    SELECT *, coalesce(json_type(doc -> '$.results') = 'ARRAY', false) AS readable FROM parsed
), elements AS (
    SELECT page_id, fetched_at, unnest(doc -> '$.results[*]') AS r,
           unnest(range(json_array_length(doc, '$.results')::BIGINT))::INT AS record_index
    FROM feed_pages WHERE readable
), typed AS (
    SELECT page_id, fetched_at, record_index, r,
           {json_integer("r -> '$.id'")} AS user_id, {json_string("r -> '$.username'")} AS username,
           {json_string("r -> '$.email'")} AS email, {json_integer("r -> '$.age'")} AS age,
           {json_boolean("r -> '$.is_active'")} AS is_active, {json_string("r -> '$.signup_date'")} AS signup_date,
           {json_string("r -> '$.profile.country'")} AS country, {json_string("r -> '$.profile.tier'")} AS tier,
           {json_number("r -> '$.profile.score'")} AS score,
           list_transform(json_extract(r, '$.tags[*]'), lambda tag: {json_string("tag")}) AS tags
    FROM elements
), verdicts AS (
    SELECT page_id, record_index, user_id, r, unnest([
        {{location: 'id', kind: 'an integer', typed: user_id IS NOT NULL, rule: if(user_id < 1, 'above 0', NULL)}},
        ('username', 'a string', username IS NOT NULL, NULL),
        ('email', 'a string', email IS NOT NULL,
            if(regexp_matches(email, '(?s)^[^@]+@.*\.'), NULL, 'an email address')),
        ('age', 'an integer', age IS NOT NULL, if(age BETWEEN 1 AND 120, NULL, 'from 1 to 120')),
        ('is_active', 'a boolean', is_active IS NOT NULL, NULL),
        ('signup_date', 'a string', signup_date IS NOT NULL, NULL),
        ('profile', 'an object', json_type(r, '$.profile') = 'OBJECT', NULL),
        ('profile.country', 'a string', country IS NOT NULL, NULL),
        ('profile.tier', NULL, true, if(tier IN ('free', 'pro', 'enterprise'), NULL, 'one of free, pro, enterprise')),
        ('profile.score', 'a number', score IS NOT NULL, if(score BETWEEN 0 AND 100, NULL, 'from 0 to 100')),
        ('tags', 'a list', json_type(r, '$.tags') = 'ARRAY', NULL)
    ], recursive := true)
    FROM typed WHERE json_type(r) = 'OBJECT'
), faults AS (
    SELECT page_id, record_index, location, user_id,
           CASE WHEN NOT json_exists(r, '$.' || location) THEN 'missing' WHEN NOT typed THEN 'type'
                WHEN rule IS NULL THEN NULL
                WHEN location = 'email' THEN 'email' WHEN location = 'profile.tier' THEN 'enum'
                ELSE 'range' END AS code,
           CASE code WHEN 'missing' THEN 'is required' ELSE 'must be ' || if(typed, rule, kind) END AS message
    FROM verdicts WHERE code IS NOT NULL AND (location NOT LIKE 'profile.%' OR json_type(r, '$.profile') = 'OBJECT')
    UNION ALL
    SELECT page_id, record_index, 'tags.' || unnest(list_filter(range(len(tags)), lambda i: tags[i + 1] IS NULL)),
           user_id, 'type', 'must be a string'
    FROM typed
    UNION ALL
    SELECT page_id, record_index, 'record', NULL, 'type', 'must be an object'
    FROM typed WHERE json_type(r) IS DISTINCT FROM 'OBJECT'
), records AS (
    SELECT typed.*, coalesce(error_count, 0)::INT AS error_count
    FROM typed LEFT JOIN (SELECT page_id, record_index, count(*) AS error_count FROM faults GROUP BY ALL)
    USING (page_id, record_index)
)"""

USER_FEED_VALIDATION = f"""{USER_CTES}
SELECT page_id, readable, CASE WHEN readable THEN {json_integer("doc -> '$.count'")} END AS declared_count,
       count(record_index) AS records, count(*) FILTER (error_count = 0) AS valid_records,
       count(*) FILTER (error_count > 0) AS invalid_records
FROM feed_pages LEFT JOIN records USING (page_id) GROUP BY ALL"""

USER_VALID_RECORDS = f"""{USER_CTES}
SELECT page_id, record_index, user_id, username, email, try_cast(age AS INT) AS age, is_active, signup_date, country,
       tier, score, tags
FROM records WHERE error_count = 0"""

USER_VALIDATION_ERRORS = f"{USER_CTES} SELECT * FROM faults"

USER_ERROR_SUMMARY = f"""{USER_CTES}
SELECT if(location LIKE 'tags.%', 'tags.*', location) AS field_path, code, count(*) AS errors,
       count(DISTINCT (page_id, record_index)) AS records, count(DISTINCT page_id) AS pages,
       100 * count(DISTINCT (page_id, record_index)) / (SELECT count(*) FROM elements) AS record_pct
FROM faults GROUP BY field_path, code"""

USER_DIRECTORY_UPSERT = f"""{USER_CTES}
SELECT user_id, page_id, fetched_at, username, email, try_cast(age AS INT) AS age, is_active, country, tier, score
FROM records WHERE error_count = 0
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, page_id DESC, record_index DESC) = 1"""
