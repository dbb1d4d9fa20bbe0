-- Feed normalization keeping non-ASCII text.
WITH f AS (
  SELECT seq, received_at, event, body, try_cast(body AS JSON) AS j FROM feed_events WHERE length(body) > 0),
k AS (
  SELECT *, json_type(j) = 'OBJECT' AS is_obj,
    json_type(j, '$.data') AS kd, json_type(j, '$.published_at') AS kp,
    json_type(j, '$.ttl') AS kt, json_type(j, '$.coreid') AS kc
  FROM f),
t AS (
  SELECT *,
    CASE WHEN kd = 'VARCHAR' THEN j->>'$.data' END AS data_text,
    CASE WHEN kc = 'VARCHAR' THEN j->>'$.coreid'
         WHEN kc IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract(j, '$.coreid')::VARCHAR
         WHEN kc = 'DOUBLE' THEN CAST(trunc(CAST(json_extract(j, '$.coreid') AS DOUBLE)) AS HUGEINT)::VARCHAR
         WHEN kc IN ('NULL') THEN NULL ELSE json_extract(j, '$.coreid')::VARCHAR END AS coreid_text,
    CASE WHEN kp = 'VARCHAR' THEN upper(j->>'$.published_at') END AS pu,
    CASE WHEN kt IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN try_cast(json_extract(j, '$.ttl')::VARCHAR AS BIGINT)
         WHEN kt = 'DOUBLE' THEN try_cast(trunc(CAST(json_extract(j, '$.ttl') AS DOUBLE)) AS BIGINT)
         WHEN kt = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.ttl') AS BOOLEAN) THEN 1 ELSE 0 END
         WHEN kt = 'VARCHAR' AND regexp_full_match(j->>'$.ttl', '[+-]?[0-9]+') THEN try_cast(j->>'$.ttl' AS BIGINT)
    END AS ttl_value
  FROM k),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(pu, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}Z')
         THEN string_split_regex(pu, '[-T:.Z]') END AS parts
  FROM t),
n AS (
  SELECT *,
    CASE WHEN parts IS NOT NULL AND CAST(parts[1] AS INTEGER) >= 1900
          AND try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', CAST(parts[1] AS INTEGER), CAST(parts[2] AS INTEGER),
                CAST(parts[3] AS INTEGER), CAST(parts[4] AS INTEGER), CAST(parts[5] AS INTEGER), CAST(parts[6] AS INTEGER)),
                '%Y-%m-%d %H:%M:%S') IS NOT NULL
         THEN printf('%04d-%02d-%02d %02d:%02d:%02d.%s', CAST(parts[1] AS INTEGER), CAST(parts[2] AS INTEGER),
                CAST(parts[3] AS INTEGER), CAST(parts[4] AS INTEGER), CAST(parts[5] AS INTEGER), CAST(parts[6] AS INTEGER),
                rpad(parts[7], 6, '0')) END AS published_norm
  FROM p),
v AS (
  SELECT seq, received_at, event, body, coreid_text AS coreid, published_norm AS published_at,
    replace(data_text, ',', '') AS data, ttl_value AS ttl,
    CASE WHEN NOT coalesce(is_obj, false) THEN 'bad_json'
         WHEN kd IS NULL OR kd = 'NULL' OR kp IS NULL OR kp = 'NULL' OR kt IS NULL OR kt = 'NULL'
              OR kc IS NULL OR kc = 'NULL' THEN 'missing_field'
         WHEN kd <> 'VARCHAR' THEN 'data_not_string'
         WHEN false AND regexp_matches(event || data_text || coreid_text, '[^\x00-\x7F]') THEN 'non_ascii'
         WHEN published_norm IS NULL THEN 'bad_timestamp'
         WHEN ttl_value IS NULL THEN 'bad_ttl'
    END AS reject_reason
  FROM n)
SELECT seq, coreid, published_at, data, event, ttl FROM v WHERE reject_reason IS NULL
