-- Video-days captured with two or more different value combinations.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), versions AS (
    SELECT DISTINCT dataset, video_id, trending_date, title, channel_title, category_id, tags, views, likes, dislikes, description
    FROM usable
), counted AS (
    SELECT dataset, video_id, trending_date, count(*) AS versions FROM versions GROUP BY ALL HAVING count(*) >= 2
)
SELECT c.dataset, c.video_id, c.trending_date, any_value(c.versions) AS versions, min(u.views) AS min_views,
       max(u.views) AS max_views, min(u.ingested_at) AS first_ingested, max(u.ingested_at) AS last_ingested
FROM counted c JOIN usable u USING (dataset, video_id, trending_date)
GROUP BY c.dataset, c.video_id, c.trending_date
