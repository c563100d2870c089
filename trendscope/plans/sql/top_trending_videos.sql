-- Ten videos with most rows per dataset, with their full history.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), days AS (
    SELECT dataset, video_id, count(*) AS days FROM usable GROUP BY ALL
), top AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY days DESC, video_id) AS rank FROM days
    QUALIFY rank <= 10
), hist AS (
    SELECT t.rank, t.days, u.*,
           row_number() OVER (PARTITION BY u.dataset, u.video_id ORDER BY u.trending_date DESC, u.views DESC NULLS LAST,
               u.likes DESC NULLS LAST, u.dislikes DESC NULLS LAST, u.title ASC NULLS LAST,
               u.description ASC NULLS LAST) AS position
    FROM usable u JOIN top t USING (dataset, video_id)
)
SELECT h.dataset, h.rank, h.video_id, h.days, p.title, p.description, p.views AS latest_views,
       p.likes AS latest_likes, p.dislikes AS latest_dislikes, h.position, h.trending_date, h.views, h.likes, h.dislikes
FROM hist h JOIN hist p ON p.dataset = h.dataset AND p.video_id = h.video_id AND p.position = 1
