"""Declared schemas of the input tables.

Reading with a declared schema keeps types stable whatever the files hold,
and lets Spark prune columns at the scan.
"""

from pyspark.sql import types as T

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("trending_date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("publish_time", T.StringType()),
        T.StructField("tags", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("dislikes", T.LongType()),
        T.StructField("comment_count", T.LongType()),
        T.StructField("comments_disabled", T.BooleanType()),
        T.StructField("ratings_disabled", T.BooleanType()),
        T.StructField("video_error_or_removed", T.BooleanType()),
        T.StructField("description", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CATEGORY_ITEM = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField(
            "snippet",
            T.StructType(
                [
                    T.StructField("channelId", T.StringType()),
                    T.StructField("title", T.StringType()),
                    T.StructField("assignable", T.BooleanType()),
                ]
            ),
        ),
    ]
)

CATEGORY_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("items", T.ArrayType(CATEGORY_ITEM)),
    ]
)

# A category list file on disk has no region column: the region is in its name.
CATEGORY_FILE_SCHEMA = T.StructType([f for f in CATEGORY_DOCUMENT_SCHEMA.fields if f.name != "region"])

CSV_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

SCHEMAS = {
    "trending_snapshots": SNAPSHOT_SCHEMA,
    "category_documents": CATEGORY_DOCUMENT_SCHEMA,
    "snapshot_csv_files": CSV_FILE_SCHEMA,
}

# The ten columns every report needs, in the order reports carry them.
REPORT_COLUMNS = [
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "tags",
    "views",
    "likes",
    "dislikes",
    "description",
]

# Typed report input: the dataset plus the ten report columns.
NORMALIZED_COLUMNS = ["dataset", *REPORT_COLUMNS]
