-- Summed weekly gains per category.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), wk AS (
    SELECT *, CAST(date_trunc('week', trending_date) AS DATE) AS week_start FROM usable
), bounds AS (
    SELECT dataset, week_start, video_id, min(trending_date) AS first_date, max(trending_date) AS last_date
    FROM wk GROUP BY ALL HAVING min(trending_date) <> max(trending_date)
), firsts AS (
    SELECT wk.dataset, wk.week_start, wk.video_id, wk.views AS first_views
    FROM wk JOIN bounds b ON wk.dataset = b.dataset AND wk.week_start = b.week_start
     AND wk.video_id = b.video_id AND wk.trending_date = b.first_date
), lasts AS (
    SELECT wk.dataset, wk.week_start, wk.video_id, wk.category_id, wk.views AS last_views
    FROM wk JOIN bounds b ON wk.dataset = b.dataset AND wk.week_start = b.week_start
     AND wk.video_id = b.video_id AND wk.trending_date = b.last_date
), pairs AS (
    SELECT f.dataset, f.week_start, f.video_id, l.category_id, l.last_views - f.first_views AS gain
    FROM firsts f JOIN lasts l USING (dataset, week_start, video_id)
)
SELECT dataset, week_start, category_id, CAST(coalesce(sum(gain), 0) AS BIGINT) AS total_views,
       count(*) AS pairs, count(DISTINCT video_id) AS videos
FROM pairs WHERE category_id IS NOT NULL GROUP BY ALL
