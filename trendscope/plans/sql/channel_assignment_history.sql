-- Versions of the channel each video trended under, with validity dates.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), days AS (
    SELECT dataset, video_id, trending_date, channel_title FROM usable
    QUALIFY row_number() OVER (PARTITION BY dataset, video_id, trending_date
                               ORDER BY ingested_at DESC, channel_title ASC NULLS FIRST) = 1
), marked AS (
    SELECT *, CASE WHEN lag(channel_title) OVER w IS NOT DISTINCT FROM channel_title
                    AND lag(trending_date) OVER w IS NOT NULL THEN 0 ELSE 1 END AS new_version
    FROM days WINDOW w AS (PARTITION BY dataset, video_id ORDER BY trending_date)
), numbered AS (
    SELECT *, sum(new_version) OVER (PARTITION BY dataset, video_id ORDER BY trending_date) AS version FROM marked
), versions AS (
    SELECT dataset, video_id, version, min(trending_date) AS valid_from, any_value(channel_title) AS channel_title
    FROM numbered GROUP BY ALL
)
SELECT dataset, video_id, valid_from,
       CAST(lead(valid_from) OVER w - 1 AS DATE) AS valid_to, channel_title,
       lead(valid_from) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY dataset, video_id ORDER BY valid_from)
