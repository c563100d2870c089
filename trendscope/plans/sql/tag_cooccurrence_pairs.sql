-- Tag pairs carried together by two or more videos.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), vt AS (
    SELECT DISTINCT dataset, video_id, unnest(string_split(replace(tags, '"', ''), '|')) AS tag
    FROM usable WHERE tags IS NOT NULL AND tags <> '[none]'
), sets AS (
    SELECT * FROM vt WHERE tag <> ''
)
SELECT a.dataset, a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos
FROM sets a JOIN sets b ON a.dataset = b.dataset AND a.video_id = b.video_id AND a.tag < b.tag
GROUP BY ALL HAVING count(*) >= 2
