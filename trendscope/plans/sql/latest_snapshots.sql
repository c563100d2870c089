-- All rows on each video's latest trending date.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
)
SELECT dataset, video_id, trending_date, title, channel_title, category_id, tags, views, likes, dislikes, description
FROM usable
QUALIFY trending_date = max(trending_date) OVER (PARTITION BY dataset, video_id)
