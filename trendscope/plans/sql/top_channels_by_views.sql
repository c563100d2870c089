-- Twenty channels with the highest sum of latest views, with span and latest rows.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), latest AS (
    SELECT * FROM usable QUALIFY trending_date = max(trending_date) OVER (PARTITION BY dataset, video_id)
), totals AS (
    SELECT dataset, channel_title, CAST(sum(views) AS BIGINT) AS total_views
    FROM latest WHERE channel_title IS NOT NULL GROUP BY ALL
), top AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY total_views DESC NULLS LAST, channel_title) AS rank
    FROM totals QUALIFY rank <= 20
), span AS (
    SELECT dataset, channel_title, min(trending_date) AS start_date, max(trending_date) AS end_date
    FROM usable GROUP BY ALL
)
SELECT t.dataset, t.rank, t.channel_title AS channel_name, s.start_date, s.end_date, t.total_views, l.video_id, l.views
FROM top t JOIN span s USING (dataset, channel_title) JOIN latest l USING (dataset, channel_title)
