-- Videos flagged removed or in error.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), per AS (
    SELECT dataset, video_id, min(trending_date) FILTER (WHERE video_error_or_removed) AS flagged_date,
           max(trending_date) AS last_date
    FROM usable GROUP BY ALL
)
SELECT p.dataset, p.video_id, p.flagged_date, p.last_date, max(u.views) AS last_views
FROM per p JOIN usable u ON u.dataset = p.dataset AND u.video_id = p.video_id AND u.trending_date = p.last_date
WHERE p.flagged_date IS NOT NULL
GROUP BY p.dataset, p.video_id, p.flagged_date, p.last_date
