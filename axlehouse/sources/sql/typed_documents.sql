-- The typed values of each well-formed row of "documents", which the including statement defines.
-- is_reading tells whether the seven processed columns convert, and bad_column names the first of
-- all eleven that does not.
WITH texts AS (
    SELECT load_ts, doc ->> '$.vehicle_id' AS id,
           coalesce(doc ->> '$.event_ts', doc ->> '$.timestamp') AS clock,
           json_extract_string(doc, ['$.speed_kmph', '$.engine_temp_c', '$.rpm', '$.fuel_pct',
                                     '$.gps.lat', '$.gps.lon']) AS number_texts,
           json_extract_string(doc, ['$.harsh_braking', '$.coolant_ok']) AS flag_texts,
           nullif((doc -> '$.dtc_codes')::VARCHAR, 'null') AS codes
    FROM (SELECT load_ts, try_cast(data AS JSON) AS doc FROM documents WHERE json_valid(data))
), typed AS (
    SELECT *,
           try_cast(regexp_extract(clock, '^(\d{4}-\d\d-\d\d([T ][\d:.]+)?)(Z|[+-][\d:]+)?$', 1)
                    AS TIMESTAMP) AS moment,
           [if(regexp_full_match(x, '[\d.eE+-]+'), try_cast(x AS DOUBLE), NULL)
            FOR x IN number_texts] AS numbers,
           [CASE WHEN lower(x) IN ('true', 'yes', '1') THEN true
                 WHEN lower(x) IN ('false', 'no', '0') THEN false END FOR x IN flag_texts] AS flags
    FROM texts
)
SELECT id AS vehicle_id, moment AS event_ts, numbers[5] AS gps_lat, numbers[6] AS gps_lon,
       numbers[1] AS speed_kmph, numbers[2] AS engine_temp_c, round(numbers[3])::BIGINT AS rpm,
       numbers[4] AS fuel_pct, flags[2] AS coolant_ok, codes AS dtc_codes,
       flags[1] AS harsh_braking,
       (clock IS NULL) = (moment IS NULL) AND (flag_texts[1] IS NULL) = (flags[1] IS NULL)
           AND list_count(number_texts[:4]) = list_count(numbers[:4]) AS is_reading,
       CASE WHEN clock IS NOT NULL AND moment IS NULL THEN 'event_ts'
            WHEN number_texts[5] IS NOT NULL AND gps_lat IS NULL THEN 'gps_lat'
            WHEN number_texts[6] IS NOT NULL AND gps_lon IS NULL THEN 'gps_lon'
            WHEN number_texts[1] IS NOT NULL AND speed_kmph IS NULL THEN 'speed_kmph'
            WHEN number_texts[2] IS NOT NULL AND engine_temp_c IS NULL THEN 'engine_temp_c'
            WHEN number_texts[3] IS NOT NULL AND rpm IS NULL THEN 'rpm'
            WHEN number_texts[4] IS NOT NULL AND fuel_pct IS NULL THEN 'fuel_pct'
            WHEN flag_texts[2] IS NOT NULL AND coolant_ok IS NULL THEN 'coolant_ok'
            WHEN flag_texts[1] IS NOT NULL AND harsh_braking IS NULL THEN 'harsh_braking'
       END AS bad_column,
       load_ts
FROM typed
