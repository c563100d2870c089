-- Every Monday-Sunday week of each dataset, clipped to its data.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), b AS (
    SELECT dataset, min(trending_date) AS first_date, max(trending_date) AS last_date FROM usable GROUP BY dataset
), weeks AS (
    SELECT dataset, first_date, last_date,
           CAST(unnest(generate_series(CAST(date_trunc('week', first_date) AS TIMESTAMP),
                CAST(date_trunc('week', last_date) AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM b
), counts AS (
    SELECT dataset, CAST(date_trunc('week', trending_date) AS DATE) AS week_start, count(*) AS rows FROM usable GROUP BY ALL
)
SELECT w.dataset, w.week_start, greatest(w.week_start, w.first_date) AS start_date,
       least(CAST(w.week_start + INTERVAL 6 DAY AS DATE), w.last_date) AS end_date, coalesce(c.rows, 0) AS rows
FROM weeks w LEFT JOIN counts c USING (dataset, week_start)
