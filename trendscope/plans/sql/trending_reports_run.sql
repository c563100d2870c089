-- Top-level entries of each report document per dataset.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), b AS (
    SELECT dataset, min(trending_date) AS first_date, max(trending_date) AS last_date,
           count(DISTINCT video_id) AS videos,
           count(DISTINCT channel_title) AS channels,
           count(DISTINCT category_id) AS categories
    FROM usable GROUP BY dataset
), latest AS (
    SELECT * FROM usable QUALIFY trending_date = max(trending_date) OVER (PARTITION BY dataset, video_id)
), latest_channels AS (
    SELECT dataset, count(DISTINCT channel_title) AS n FROM latest WHERE channel_title IS NOT NULL GROUP BY dataset
), counts AS (
    SELECT b.dataset,
           least(videos, 10) AS r1,
           CAST((date_trunc('week', last_date)::DATE - date_trunc('week', first_date)::DATE) / 7 + 1 AS BIGINT) AS r2,
           CAST(date_diff('month', date_trunc('month', first_date), date_trunc('month', last_date)) + 1 AS BIGINT) AS r3,
           least(coalesce(l.n, 0), 20) AS r4,
           least(channels, 10) AS r5,
           categories AS r6
    FROM b LEFT JOIN latest_channels l USING (dataset)
)
SELECT dataset, report, entries FROM (
    SELECT dataset, 1 AS report, r1 AS entries FROM counts UNION ALL
    SELECT dataset, 2, r2 FROM counts UNION ALL
    SELECT dataset, 3, r3 FROM counts UNION ALL
    SELECT dataset, 4, r4 FROM counts UNION ALL
    SELECT dataset, 5, r5 FROM counts UNION ALL
    SELECT dataset, 6, r6 FROM counts
)
