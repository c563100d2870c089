-- One row per tag piece with its 1-based position.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), split AS (
    SELECT dataset, video_id, trending_date, string_split(replace(tags, '"', ''), '|') AS pieces
    FROM usable WHERE tags IS NOT NULL AND tags <> '[none]'
)
SELECT dataset, video_id, trending_date, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS position,
       unnest(pieces) AS tag
FROM split
