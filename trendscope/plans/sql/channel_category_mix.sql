-- Share of each channel's rows per category.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), per AS (
    SELECT dataset, channel_title, category_id, count(*) AS rows
    FROM usable WHERE channel_title IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL
)
SELECT *, rows / sum(rows) OVER (PARTITION BY dataset, channel_title) AS share,
       count(*) OVER (PARTITION BY dataset, channel_title) AS categories
FROM per
