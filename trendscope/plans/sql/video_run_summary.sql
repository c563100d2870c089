-- Each video's whole run: ends, views at both ends, gain, dates and rows.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), per AS (
    SELECT dataset, video_id, min(trending_date) AS first_date, max(trending_date) AS last_date,
           count(DISTINCT trending_date) AS dates, count(*) AS rows
    FROM usable GROUP BY ALL
), ends AS (
    SELECT p.*, 
           (SELECT min(u.views) FROM usable u WHERE u.dataset = p.dataset AND u.video_id = p.video_id AND u.trending_date = p.first_date) AS first_views,
           (SELECT max(u.views) FROM usable u WHERE u.dataset = p.dataset AND u.video_id = p.video_id AND u.trending_date = p.last_date) AS last_views
    FROM per p
)
SELECT dataset, video_id, first_date, last_date, first_views, last_views, last_views - first_views AS gain, dates, rows
FROM ends
