-- Ten channels with the most video trending days, by video and title.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), vt AS (
    SELECT dataset, video_id, title, channel_title, count(*) AS days FROM usable
    WHERE channel_title IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT dataset, channel_title, CAST(sum(days) AS BIGINT) AS total_trending_days FROM vt GROUP BY ALL
), top AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY total_trending_days DESC, channel_title) AS rank
    FROM totals QUALIFY rank <= 10
)
SELECT t.dataset, t.rank, t.channel_title AS channel_name, t.total_trending_days, v.video_id, v.title AS video_title,
       v.days AS trending_days
FROM top t JOIN vt v USING (dataset, channel_title)
