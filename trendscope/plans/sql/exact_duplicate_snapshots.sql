-- Groups of two or more identical raw rows.
SELECT dataset, video_id, trending_date, ingested_at, count(*) AS copies
FROM trending_snapshots
GROUP BY dataset, video_id, trending_date, title, channel_title, category_id, publish_time, tags, views, likes, dislikes, comment_count, comments_disabled, ratings_disabled, video_error_or_removed, description, ingested_at
HAVING count(*) >= 2
