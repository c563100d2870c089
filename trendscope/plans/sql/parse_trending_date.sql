-- Each distinct trending date text with its parsed date and row count.
SELECT trending_date AS raw,
       CASE WHEN regexp_full_match(trending_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{2}')
            THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS parsed,
       count(*) AS rows
FROM trending_snapshots
WHERE trending_date IS NOT NULL
GROUP BY trending_date
