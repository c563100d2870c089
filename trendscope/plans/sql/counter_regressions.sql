-- Dates on which a video's daily views fell below the previous date with views.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), days AS (
    SELECT dataset, video_id, trending_date, max(views) AS day_views FROM usable GROUP BY ALL HAVING max(views) IS NOT NULL
), lagged AS (
    SELECT *, lag(trending_date) OVER w AS previous_date, lag(day_views) OVER w AS previous_views
    FROM days WINDOW w AS (PARTITION BY dataset, video_id ORDER BY trending_date)
)
SELECT dataset, video_id, trending_date, day_views AS views, previous_date, previous_views,
       previous_views - day_views AS drop
FROM lagged WHERE day_views < previous_views
