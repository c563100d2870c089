-- Each week's top category from the rows landed by the week's end, and from all rows.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), wk AS (
    SELECT *, CAST(date_trunc('week', trending_date) AS DATE) AS week_start,
           epoch(ingested_at) >= epoch(CAST(CAST(date_trunc('week', trending_date) AS DATE) + 7 AS TIMESTAMP)) AS late
    FROM usable
), known AS (
    SELECT 'final' AS state, * FROM wk
    UNION ALL
    SELECT 'first' AS state, * FROM wk WHERE NOT late
), edges AS (
    SELECT *, min(trending_date) OVER w AS first_date, max(trending_date) OVER w AS last_date
    FROM known WINDOW w AS (PARTITION BY state, dataset, week_start, video_id)
), pairs AS (
    SELECT l.state, l.dataset, l.week_start, l.category_id, l.views - f.views AS gain
    FROM edges f JOIN edges l USING (state, dataset, week_start, video_id)
    WHERE f.trending_date = f.first_date AND l.trending_date = l.last_date AND l.first_date <> l.last_date
), totals AS (
    SELECT state, dataset, week_start, category_id, CAST(coalesce(sum(gain), 0) AS BIGINT) AS total
    FROM pairs WHERE category_id IS NOT NULL GROUP BY ALL
), winners AS (
    SELECT * FROM totals
    QUALIFY row_number() OVER (PARTITION BY state, dataset, week_start ORDER BY total DESC, category_id) = 1
), late AS (
    SELECT dataset, week_start, count(*) FILTER (WHERE late) AS late_rows FROM wk GROUP BY ALL
)
SELECT dataset, week_start, a.category_id AS first_category_id, a.total AS first_total,
       b.category_id AS final_category_id, b.total AS final_total, late_rows,
       a.category_id IS DISTINCT FROM b.category_id AS restated
FROM (SELECT * FROM winners WHERE state = 'first') a
FULL JOIN (SELECT * FROM winners WHERE state = 'final') b USING (dataset, week_start)
JOIN late USING (dataset, week_start)
