-- Per category, the ten best like/dislike ratios above 100,000 views.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), cand AS (
    SELECT *, CASE WHEN dislikes <> 0 THEN CAST(likes AS DOUBLE) / CAST(dislikes AS DOUBLE) END AS ratio
    FROM usable WHERE views > 100000 AND category_id IS NOT NULL
), best AS (
    SELECT * FROM cand WHERE ratio IS NOT NULL
    QUALIFY ratio = max(ratio) OVER (PARTITION BY dataset, category_id, video_id)
), items AS (
    SELECT region, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM category_documents
), cat AS (
    SELECT region, item.id AS category_id, item.snippet.title AS category_name
    FROM items
    QUALIFY row_number() OVER (PARTITION BY region, item.id ORDER BY pos) = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, category_id ORDER BY ratio DESC, video_id, views, title NULLS LAST) AS rank
    FROM best QUALIFY rank <= 10
), listed AS (
    SELECT DISTINCT dataset, category_id FROM usable WHERE category_id IS NOT NULL
)
SELECT l.dataset, l.category_id, c.category_name, r.rank, r.video_id, r.title AS video_title,
       r.ratio AS ratio_likes_dislikes, r.views
FROM listed l
LEFT JOIN ranked r USING (dataset, category_id)
LEFT JOIN cat c ON c.region = substr(l.dataset, 1, 2) AND c.category_id = CAST(l.category_id AS VARCHAR)
