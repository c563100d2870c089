-- Channel titles that differ only by surrounding spaces.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
)
SELECT dataset, trim(channel_title) AS trimmed, count(DISTINCT channel_title) AS variants, count(*) AS rows
FROM usable WHERE channel_title IS NOT NULL GROUP BY ALL HAVING count(DISTINCT channel_title) >= 2
