-- First and last date of each video within each Monday-Sunday week.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
)
SELECT dataset, CAST(date_trunc('week', trending_date) AS DATE) AS week_start, video_id,
       min(trending_date) AS first_date, max(trending_date) AS last_date, count(*) AS rows,
       min(trending_date) <> max(trending_date) AS eligible
FROM usable GROUP BY ALL
