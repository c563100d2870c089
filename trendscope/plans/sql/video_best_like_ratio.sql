-- Best like/dislike ratio per category and video above 100,000 views.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), cand AS (
    SELECT *, CASE WHEN dislikes <> 0 THEN CAST(likes AS DOUBLE) / CAST(dislikes AS DOUBLE) END AS ratio
    FROM usable WHERE views > 100000 AND category_id IS NOT NULL
), best AS (
    SELECT * FROM cand WHERE ratio IS NOT NULL
    QUALIFY ratio = max(ratio) OVER (PARTITION BY dataset, category_id, video_id)
)
SELECT dataset, category_id, video_id, max(ratio) AS max_ratio, count(*) AS best_rows, max(views) AS best_views
FROM best GROUP BY ALL
