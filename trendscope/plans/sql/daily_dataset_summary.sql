-- Per dataset and date: rows, videos, new videos and channels.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), firsts AS (
    SELECT dataset, min(trending_date) AS trending_date, video_id FROM usable GROUP BY dataset, video_id
), news AS (
    SELECT dataset, trending_date, count(*) AS new_videos FROM firsts GROUP BY ALL
)
SELECT u.dataset, u.trending_date, count(*) AS rows, count(DISTINCT u.video_id) AS videos,
       coalesce(any_value(n.new_videos), 0) AS new_videos, count(DISTINCT u.channel_title) AS channels
FROM usable u LEFT JOIN news n USING (dataset, trending_date)
GROUP BY u.dataset, u.trending_date
