-- Every row of every video numbered newest first.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
)
SELECT dataset, video_id,
       row_number() OVER (PARTITION BY dataset, video_id ORDER BY trending_date DESC, views DESC NULLS LAST,
           likes DESC NULLS LAST, dislikes DESC NULLS LAST, title ASC NULLS LAST, description ASC NULLS LAST) AS position,
       trending_date, views, likes, dislikes
FROM usable
