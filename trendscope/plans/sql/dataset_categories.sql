-- Categories used per dataset with their regional names.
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
), used AS (
    SELECT dataset, category_id, count(*) AS rows FROM usable WHERE category_id IS NOT NULL GROUP BY ALL
)
SELECT u.dataset, u.category_id, c.category_name, u.rows, c.category_name IS NOT NULL AS has_name
FROM used u LEFT JOIN cat c ON c.region = substr(u.dataset, 1, 2) AND c.category_id = CAST(u.category_id AS VARCHAR)
