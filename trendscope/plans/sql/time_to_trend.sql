-- Hours from upload to the first trending date.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), per AS (
    SELECT dataset, video_id, min(try_strptime(publish_time, '%Y-%m-%dT%H:%M:%S.%gZ')) AS published,
           min(trending_date) AS first_date
    FROM usable GROUP BY ALL
)
SELECT dataset, video_id, published, first_date,
       (epoch(CAST(first_date AS TIMESTAMP)) - epoch(published)) / 3600.0 AS hours_to_trend
FROM per
