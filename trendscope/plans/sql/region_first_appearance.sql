-- Days from a video's first region to each other region.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), starts AS (
    SELECT video_id, substr(dataset, 1, 2) AS region, min(trending_date) AS region_date
    FROM usable WHERE video_id <> '#NAME?' GROUP BY ALL
), firsts AS (
    SELECT video_id, region AS first_region, region_date AS first_date
    FROM starts QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY region_date, region) = 1
)
SELECT video_id, region, first_region, first_date, region_date, CAST(region_date - first_date AS BIGINT) AS lag_days
FROM starts JOIN firsts USING (video_id) WHERE region <> first_region
