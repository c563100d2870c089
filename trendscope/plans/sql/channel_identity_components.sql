-- Channel titles linked transitively through shared videos.
WITH RECURSIVE usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), titles AS (
    SELECT DISTINCT dataset, video_id, channel_title FROM usable WHERE channel_title IS NOT NULL
), nodes AS (
    SELECT DISTINCT dataset, channel_title FROM titles
), links AS (
    SELECT DISTINCT a.dataset, a.channel_title AS a, b.channel_title AS b
    FROM titles a JOIN titles b ON a.dataset = b.dataset AND a.video_id = b.video_id
    WHERE a.video_id <> '#NAME?'
), reach(dataset, a, b) AS (
    SELECT dataset, channel_title, channel_title FROM nodes
    UNION
    SELECT r.dataset, r.a, l.b FROM reach r JOIN links l ON l.dataset = r.dataset AND l.a = r.b
), comp AS (
    SELECT dataset, a AS channel_title, min(b) AS component FROM reach GROUP BY ALL
)
SELECT dataset, channel_title, component, count(*) OVER (PARTITION BY dataset, component) AS size FROM comp
