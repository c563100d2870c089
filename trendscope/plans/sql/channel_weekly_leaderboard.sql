-- Per week, the ten channels whose videos gained the most views within the week.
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
), pairs AS (
    SELECT b.dataset, b.week_start, l.channel_title, l.views - f.views AS gain
    FROM bounds b
    JOIN wk f ON f.dataset = b.dataset AND f.week_start = b.week_start AND f.video_id = b.video_id AND f.trending_date = b.first_date
    JOIN wk l ON l.dataset = b.dataset AND l.week_start = b.week_start AND l.video_id = b.video_id AND l.trending_date = b.last_date
), totals AS (
    SELECT dataset, week_start, channel_title, CAST(coalesce(sum(gain), 0) AS BIGINT) AS total_gain
    FROM pairs WHERE channel_title IS NOT NULL GROUP BY ALL
)
SELECT dataset, week_start, row_number() OVER (PARTITION BY dataset, week_start ORDER BY total_gain DESC, channel_title) AS rank,
       channel_title, total_gain
FROM totals QUALIFY rank <= 10
