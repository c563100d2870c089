-- Each category's share of its month's rows.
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
), per AS (
    SELECT dataset, CAST(date_trunc('month', trending_date) AS DATE) AS month_start, category_id, count(*) AS rows
    FROM usable WHERE category_id IS NOT NULL GROUP BY ALL
)
SELECT p.dataset, p.month_start, p.category_id, c.category_name, p.rows,
       p.rows / sum(p.rows) OVER (PARTITION BY p.dataset, p.month_start) AS share
FROM per p LEFT JOIN cat c ON c.region = substr(p.dataset, 1, 2) AND c.category_id = CAST(p.category_id AS VARCHAR)
