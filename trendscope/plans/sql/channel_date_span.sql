-- First and last date of every channel title.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
)
SELECT dataset, channel_title, min(trending_date) AS start_date, max(trending_date) AS end_date
FROM usable WHERE channel_title IS NOT NULL GROUP BY ALL
