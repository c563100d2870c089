-- Every calendar month of each dataset, clipped to its data.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), b AS (
    SELECT dataset, min(trending_date) AS first_date, max(trending_date) AS last_date FROM usable GROUP BY dataset
), months AS (
    SELECT dataset, first_date, last_date,
           CAST(unnest(generate_series(CAST(date_trunc('month', first_date) AS TIMESTAMP),
                CAST(date_trunc('month', last_date) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM b
), counts AS (
    SELECT dataset, CAST(date_trunc('month', trending_date) AS DATE) AS month_start, count(*) AS rows FROM usable GROUP BY ALL
)
SELECT m.dataset, m.month_start, greatest(m.month_start, m.first_date) AS start_date,
       least(last_day(m.month_start), m.last_date) AS end_date, coalesce(c.rows, 0) AS rows
FROM months m LEFT JOIN counts c USING (dataset, month_start)
