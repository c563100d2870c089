-- Videos with two or more distinct non-NULL values of category_id: dates and rows of each.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), per AS (
    SELECT dataset, video_id, category_id, min(trending_date) AS first_date, max(trending_date) AS last_date, count(*) AS rows
    FROM usable WHERE category_id IS NOT NULL GROUP BY ALL
)
SELECT * FROM per QUALIFY count(*) OVER (PARTITION BY dataset, video_id) >= 2
