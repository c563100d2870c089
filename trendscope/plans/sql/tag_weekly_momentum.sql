-- Tags that grew the most against the week before.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), pairs AS (
    SELECT DISTINCT dataset, CAST(date_trunc('week', trending_date) AS DATE) AS week_start, video_id, tags
    FROM usable WHERE tags IS NOT NULL AND tags <> '[none]'
), pieces AS (
    SELECT dataset, week_start, unnest(string_split(replace(tags, '"', ''), '|')) AS tag FROM pairs
), counts AS (
    SELECT dataset, week_start, tag, count(*) AS occurrences FROM pieces GROUP BY ALL
), grown AS (
    SELECT c.dataset, c.week_start, c.tag, c.occurrences, coalesce(p.occurrences, 0) AS previous,
           c.occurrences - coalesce(p.occurrences, 0) AS growth
    FROM counts c LEFT JOIN counts p ON p.dataset = c.dataset AND p.tag = c.tag AND p.week_start = c.week_start - 7
)
SELECT dataset, week_start, row_number() OVER (PARTITION BY dataset, week_start ORDER BY growth DESC, tag) AS rank,
       tag, occurrences, previous, growth
FROM grown
WHERE growth > 0
  AND week_start > (SELECT date_trunc('week', min(trending_date)) FROM usable u WHERE u.dataset = grown.dataset)
QUALIFY rank <= 10
