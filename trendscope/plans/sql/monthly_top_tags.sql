-- Per month, the ten most used tags and their videos.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), pairs AS (
    SELECT DISTINCT dataset, CAST(date_trunc('month', trending_date) AS DATE) AS month_start, video_id, tags
    FROM usable WHERE tags IS NOT NULL AND tags <> '[none]'
), occ AS (
    SELECT dataset, month_start, video_id, unnest(string_split(replace(tags, '"', ''), '|')) AS tag FROM pairs
), b AS (
    SELECT dataset, min(trending_date) AS first_date, max(trending_date) AS last_date FROM usable GROUP BY dataset
), months AS (
    SELECT dataset, first_date, last_date,
           CAST(unnest(generate_series(CAST(date_trunc('month', first_date) AS TIMESTAMP),
                CAST(date_trunc('month', last_date) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM b
), counts AS (
    SELECT dataset, month_start, tag, count(*) AS number_of_videos,
           string_agg(video_id, ',' ORDER BY video_id) AS video_ids
    FROM occ GROUP BY ALL
), top AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, month_start ORDER BY number_of_videos DESC, tag) AS rank
    FROM counts QUALIFY rank <= 10
)
SELECT m.dataset, greatest(m.month_start, m.first_date) AS start_date, least(last_day(m.month_start), m.last_date) AS end_date,
       t.rank, t.tag, t.number_of_videos, t.video_ids
FROM months m LEFT JOIN top t USING (dataset, month_start)
