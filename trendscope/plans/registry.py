"""Every batch query by name, each a function of (spark, data_dir)."""

from __future__ import annotations

from trendscope.plans import analytics, audits, blocks, folder_ingest, graphs, ingest, reports_queries, sketch_queries, star_schema

BATCH_QUERIES = {
    "chart_survival_by_category": analytics.chart_survival_by_category,
    "snapshot_folder_ingest": folder_ingest.snapshot_folder_ingest,
    "trending_star_schema": star_schema.trending_star_schema,
    "weekly_category_restatements": analytics.weekly_category_restatements,
    "normalize_snapshots": blocks.normalize_snapshots,
    "quarantine_bad_snapshots": blocks.quarantine_bad_snapshots,
    "parse_trending_date": blocks.parse_trending_date_audit,
    "category_dimension_load": blocks.category_dimension_load,
    "video_trending_days": blocks.video_trending_days,
    "dataset_date_bounds": blocks.dataset_date_bounds,
    "video_week_bounds": blocks.video_week_bounds,
    "weekly_video_view_gain": blocks.weekly_video_view_gain,
    "weekly_category_gain": blocks.weekly_category_gain,
    "monthly_tag_index": blocks.monthly_tag_index,
    "latest_snapshots": blocks.latest_snapshots,
    "channel_total_views": blocks.channel_total_views,
    "channel_date_span": blocks.channel_date_span,
    "video_title_days": blocks.video_title_days,
    "channel_trending_days": blocks.channel_trending_days,
    "dataset_categories": blocks.dataset_categories,
    "video_best_like_ratio": blocks.video_best_like_ratio,
    "latest_video_attributes": blocks.latest_video_attributes,
    "video_history": blocks.video_history,
    "week_calendar": blocks.week_calendar,
    "month_calendar": blocks.month_calendar,
    "explode_tags": blocks.explode_tags,
    "top_trending_videos": reports_queries.top_trending_videos,
    "weekly_top_category": reports_queries.weekly_top_category,
    "monthly_top_tags": reports_queries.monthly_top_tags,
    "top_channels_by_views": reports_queries.top_channels_by_views,
    "top_channels_by_trending_days": reports_queries.top_channels_by_trending_days,
    "top_videos_by_like_ratio": reports_queries.top_videos_by_like_ratio,
    "snapshot_quality_report": audits.snapshot_quality_report,
    "exact_duplicate_snapshots": audits.exact_duplicate_snapshots,
    "conflicting_snapshot_versions": audits.conflicting_snapshot_versions,
    "counter_regressions": audits.counter_regressions,
    "channel_title_changes": audits.channel_title_changes,
    "video_title_changes": audits.video_title_changes,
    "category_reassignments": audits.category_reassignments,
    "category_document_audit": audits.category_document_audit,
    "late_arriving_rows": audits.late_arriving_rows,
    "padded_channel_titles": audits.padded_channel_titles,
    "cross_dataset_video_overlap": analytics.cross_dataset_video_overlap,
    "video_trending_streaks": analytics.video_trending_streaks,
    "daily_dataset_summary": analytics.daily_dataset_summary,
    "channel_weekly_leaderboard": analytics.channel_weekly_leaderboard,
    "tag_weekly_momentum": analytics.tag_weekly_momentum,
    "channel_category_mix": analytics.channel_category_mix,
    "region_first_appearance": analytics.region_first_appearance,
    "category_monthly_share": analytics.category_monthly_share,
    "time_to_trend": analytics.time_to_trend,
    "engagement_by_category": analytics.engagement_by_category,
    "removed_videos": analytics.removed_videos,
    "video_run_summary": analytics.video_run_summary,
    "tag_cooccurrence_pairs": graphs.tag_cooccurrence_pairs,
    "tag_graph_pagerank": graphs.tag_graph_pagerank,
    "channel_identity_components": graphs.channel_identity_components,
    "approx_distinct_videos_per_channel": sketch_queries.approx_distinct_videos_per_channel,
    "approx_distinct_tags_per_month": sketch_queries.approx_distinct_tags_per_month,
    "approx_view_quantiles_by_category": sketch_queries.approx_view_quantiles_by_category,
    "approx_top_tags_per_month": sketch_queries.approx_top_tags_per_month,
    "snapshot_csv_scan": ingest.snapshot_csv_scan,
    "csv_file_inventory": ingest.csv_file_inventory,
    "channel_assignment_history": audits.channel_assignment_history,
    "next_day_views_forecast": analytics.next_day_views_forecast,
    "view_anomaly_scores": analytics.view_anomaly_scores,
    "trending_days_prediction": analytics.trending_days_prediction,
    "tag_embeddings": analytics.tag_embeddings,
    "similar_video_clusters": analytics.similar_video_clusters,
}
