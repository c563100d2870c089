-- Videos in two or more datasets, and where they trended first.
WITH usable AS (
    SELECT * REPLACE (CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS trending_date)
    FROM trending_snapshots
    WHERE video_id IS NOT NULL
      AND regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
      AND try_strptime('20' || trending_date, '%Y.%d.%m') IS NOT NULL
), per AS (
    SELECT video_id, dataset, min(trending_date) AS first_date FROM usable WHERE video_id <> '#NAME?' GROUP BY ALL
)
SELECT video_id, count(*) AS datasets, string_agg(dataset, ',' ORDER BY dataset) AS dataset_list,
       min(first_date) AS first_date, arg_min(dataset, (first_date, dataset)) AS first_dataset
FROM per GROUP BY video_id HAVING count(*) >= 2
