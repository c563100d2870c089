-- Per week, the category with the largest summed view gain.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), wk AS (
    SELECT *, CAST(date_trunc('week', trending_date) AS DATE) AS week_start FROM usable
), bounds AS (
    SELECT dataset, week_start, video_id, min(trending_date) AS first_date, max(trending_date) AS last_date
    FROM wk GROUP BY ALL HAVING min(trending_date) <> max(trending_date)
), firsts AS (
    SELECT wk.dataset, wk.week_start, wk.video_id, wk.views AS first_views
    FROM wk JOIN bounds b ON wk.dataset = b.dataset AND wk.week_start = b.week_start
     AND wk.video_id = b.video_id AND wk.trending_date = b.first_date
), lasts AS (
    SELECT wk.dataset, wk.week_start, wk.video_id, wk.category_id, wk.views AS last_views
    FROM wk JOIN bounds b ON wk.dataset = b.dataset AND wk.week_start = b.week_start
     AND wk.video_id = b.video_id AND wk.trending_date = b.last_date
), pairs AS (
    SELECT f.dataset, f.week_start, f.video_id, l.category_id, l.last_views - f.first_views AS gain
    FROM firsts f JOIN lasts l USING (dataset, week_start, video_id)
), items AS (
    SELECT region, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM category_documents
), cat AS (
    SELECT region, item.id AS category_id, item.snippet.title AS category_name
    FROM items
    QUALIFY row_number() OVER (PARTITION BY region, item.id ORDER BY pos) = 1
), b AS (
    SELECT dataset, min(trending_date) AS first_date, max(trending_date) AS last_date FROM usable GROUP BY dataset
), weeks AS (
    SELECT dataset, first_date, last_date,
           CAST(unnest(generate_series(CAST(date_trunc('week', first_date) AS TIMESTAMP),
                CAST(date_trunc('week', last_date) AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM b
), per_cat AS (
    SELECT dataset, week_start, category_id, CAST(coalesce(sum(gain), 0) AS BIGINT) AS total_views,
           count(*) AS number_of_videos, string_agg(video_id, ',' ORDER BY video_id) AS video_ids
    FROM pairs WHERE category_id IS NOT NULL GROUP BY ALL
), win AS (
    SELECT * FROM per_cat
    QUALIFY row_number() OVER (PARTITION BY dataset, week_start ORDER BY total_views DESC, category_id) = 1
)
SELECT w.dataset, greatest(w.week_start, w.first_date) AS start_date,
       least(CAST(w.week_start + INTERVAL 6 DAY AS DATE), w.last_date) AS end_date,
       x.category_id, c.category_name, coalesce(x.number_of_videos, 0) AS number_of_videos,
       coalesce(x.total_views, 0) AS total_views, coalesce(x.video_ids, '') AS video_ids
FROM weeks w
LEFT JOIN win x USING (dataset, week_start)
LEFT JOIN cat c ON c.region = substr(w.dataset, 1, 2) AND c.category_id = CAST(x.category_id AS VARCHAR)
