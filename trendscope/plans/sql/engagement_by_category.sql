-- Like, dislike and comment rates per category over the latest rows.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), items AS (
    SELECT region, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM category_documents
), cat AS (
    SELECT region, item.id AS category_id, item.snippet.title AS category_name
    FROM items
    QUALIFY row_number() OVER (PARTITION BY region, item.id ORDER BY pos) = 1
), latest AS (
    SELECT * FROM usable QUALIFY trending_date = max(trending_date) OVER (PARTITION BY dataset, video_id)
), agg AS (
    SELECT dataset, category_id, count(DISTINCT video_id) AS videos,
           sum(likes) FILTER (WHERE likes IS NOT NULL AND views > 0) / sum(views) FILTER (WHERE likes IS NOT NULL AND views > 0) AS like_rate,
           sum(dislikes) FILTER (WHERE dislikes IS NOT NULL AND views > 0) / sum(views) FILTER (WHERE dislikes IS NOT NULL AND views > 0) AS dislike_rate,
           sum(comment_count) FILTER (WHERE comment_count IS NOT NULL AND views > 0) / sum(views) FILTER (WHERE comment_count IS NOT NULL AND views > 0) AS comment_rate
    FROM latest WHERE category_id IS NOT NULL GROUP BY ALL
)
SELECT a.dataset, a.category_id, c.category_name, a.videos, a.like_rate, a.dislike_rate, a.comment_rate
FROM agg a LEFT JOIN cat c ON c.region = substr(a.dataset, 1, 2) AND c.category_id = CAST(a.category_id AS VARCHAR)
