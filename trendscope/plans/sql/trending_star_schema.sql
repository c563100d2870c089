-- One fact per video and date from the day's winning capture.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), days AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY dataset, video_id, trending_date ORDER BY ingested_at DESC NULLS LAST,
        views DESC NULLS LAST, likes DESC NULLS LAST, dislikes DESC NULLS LAST, title ASC NULLS FIRST,
        channel_title ASC NULLS FIRST, tags ASC NULLS FIRST, description ASC NULLS FIRST, category_id ASC NULLS FIRST) = 1
), items AS (
    SELECT region, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM category_documents
), names AS (
    SELECT region, item.id AS id, item.snippet.title AS category_name
    FROM items QUALIFY row_number() OVER (PARTITION BY region, item.id ORDER BY pos) = 1
)
SELECT dataset, video_id, trending_date, channel_title, category_id, category_name, views, likes,
       row_number() OVER (PARTITION BY dataset, video_id ORDER BY trending_date) AS chart_day,
       views - lag(views) OVER (PARTITION BY dataset, video_id ORDER BY trending_date) AS views_gained
FROM days LEFT JOIN names ON region = substr(dataset, 1, 2) AND id = CAST(category_id AS VARCHAR)
