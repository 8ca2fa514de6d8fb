-- Chicago is five or six hours behind UTC, so a reading means none, one or both of two instants.
WITH
parsed AS (
    SELECT
        *,
        regexp_extract(
            time_stamp,
            '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                || '(Z|[+-]\d\d:\d\d)?$',
            ['wall', 'suffix']
        ) AS parts,
        CASE
            WHEN parts['wall'] NOT LIKE '0000%' THEN try_cast(parts['wall'] AS TIMESTAMP)
        END AS reading,
        CASE WHEN parts['suffix'] = '' THEN reading END AS broker_time,
        timezone('UTC', broker_time + INTERVAL 5 HOUR) AS in_summer,
        timezone('UTC', broker_time + INTERVAL 6 HOUR) AS in_winter,
        timezone('America/Chicago', in_summer) = broker_time AS is_summer,
        timezone('America/Chicago', in_winter) = broker_time AS is_winter
    FROM raw_fills
)
SELECT
    *,
    CASE
        WHEN coalesce(time_stamp, '') = '' THEN 'missing'
        WHEN reading IS NULL THEN 'malformed'
        WHEN broker_time IS NULL THEN 'zoned'
        WHEN is_summer AND is_winter THEN 'ambiguous'
        WHEN is_summer OR is_winter THEN 'ok'
        ELSE 'gap'
    END AS verdict,
    CASE WHEN verdict = 'ok' THEN
        timezone('America/New_York', if(is_summer, in_summer, in_winter))
    END AS filled_at
FROM parsed
