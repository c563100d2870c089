-- Per dataset, counts of each kind of defect in the raw rows.
WITH flagged AS (
    SELECT *,
           video_id IS NOT NULL AND (NOT coalesce(regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}'), false)
               OR try_strptime('20' || trending_date, '%Y.%d.%m') IS NULL) AS bad_date_flag
    FROM trending_snapshots
), distinct_rows AS (
    SELECT dataset, count(*) AS n FROM (SELECT DISTINCT * FROM trending_snapshots) GROUP BY dataset
)
SELECT f.dataset, count(*) AS rows,
       count(*) FILTER (WHERE video_id IS NULL) AS null_video_id,
       count(*) FILTER (WHERE video_id = '#NAME?') AS placeholder_id,
       count(*) FILTER (WHERE bad_date_flag) AS bad_date,
       count(*) FILTER (WHERE views IS NULL OR likes IS NULL OR dislikes IS NULL) AS null_counters,
       count(*) - any_value(d.n) AS repeat_rows,
       count(*) FILTER (WHERE title <> trim(title) OR channel_title <> trim(channel_title)) AS padded_text
FROM flagged f JOIN distinct_rows d USING (dataset)
GROUP BY f.dataset
