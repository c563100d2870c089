-- Runs of consecutive trending dates per video.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), d AS (
    SELECT DISTINCT dataset, video_id, trending_date FROM usable
), isl AS (
    SELECT *, trending_date - CAST(row_number() OVER (PARTITION BY dataset, video_id ORDER BY trending_date) AS INTEGER) AS island FROM d
), s AS (
    SELECT dataset, video_id, min(trending_date) AS streak_start, max(trending_date) AS streak_end, count(*) AS days
    FROM isl GROUP BY dataset, video_id, island
)
SELECT dataset, video_id, row_number() OVER (PARTITION BY dataset, video_id ORDER BY streak_start) AS streak_no,
       streak_start, streak_end, days
FROM s
