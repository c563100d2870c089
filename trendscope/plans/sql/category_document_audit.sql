-- Document category ids next to the category ids used by each region's rows.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), listed AS (
    SELECT region, item.id AS category_id, count(*) AS items, count(DISTINCT item.snippet.title) AS titles
    FROM (SELECT region, unnest(items) AS item FROM category_documents) GROUP BY ALL
), used AS (
    SELECT substr(dataset, 1, 2) AS region, CAST(category_id AS VARCHAR) AS category_id, count(*) AS snapshot_rows
    FROM usable WHERE category_id IS NOT NULL GROUP BY ALL
), keys AS (
    SELECT region, category_id FROM listed UNION SELECT region, category_id FROM used
)
SELECT k.region, k.category_id, k.region IN (SELECT region FROM category_documents) AS has_document,
       coalesce(l.items, 0) AS items, coalesce(l.titles, 0) AS titles, coalesce(u.snapshot_rows, 0) AS snapshot_rows
FROM keys k LEFT JOIN listed l USING (region, category_id) LEFT JOIN used u USING (region, category_id)
