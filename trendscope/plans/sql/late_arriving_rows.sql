-- Rows landing one or more whole days after their trending date ended (UTC).
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), lat AS (
    SELECT dataset, video_id, trending_date, ingested_at,
           CAST(floor((epoch(ingested_at) - epoch(CAST(trending_date + 1 AS TIMESTAMP))) / 86400) AS BIGINT) AS lateness_days
    FROM usable
)
SELECT * FROM lat WHERE lateness_days >= 1
