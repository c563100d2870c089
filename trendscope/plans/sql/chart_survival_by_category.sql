-- Kaplan-Meier estimate of how long videos stay on the chart.
WITH usable AS (
    SELECT dataset, video_id, category_id, CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS d
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), ends AS (
    SELECT dataset, max(d) AS end_of_data FROM usable GROUP BY dataset
), runs AS (
    SELECT dataset, video_id, min(d) AS first_date, max(d) AS last_date
    FROM usable WHERE video_id <> '#NAME?' GROUP BY ALL
), stays AS (
    SELECT r.dataset, r.last_date - r.first_date + 1 AS stay, r.last_date = e.end_of_data AS still_there,
           (SELECT min(u.category_id) FROM usable u
            WHERE u.dataset = r.dataset AND u.video_id = r.video_id AND u.d = r.first_date) AS category_id
    FROM runs r JOIN ends e USING (dataset)
), days AS (
    SELECT dataset, category_id, unnest(range(1, longest + 1)) AS day
    FROM (SELECT dataset, category_id, max(stay) AS longest FROM stays WHERE category_id IS NOT NULL GROUP BY ALL)
), counts AS (
    SELECT d.dataset, d.category_id, d.day, count(*) FILTER (s.stay >= d.day) AS at_risk,
           count(*) FILTER (s.stay = d.day AND NOT s.still_there) AS ended
    FROM days d JOIN stays s USING (dataset, category_id) GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY dataset, category_id ORDER BY day) AS survival
FROM counts
