"""Each job matches its plain-SQL statement in DuckDB over the same tables."""

import os

import pytest

from chanalytics import jobs
from chanalytics.plans import duckdb_sql
from tests.frames import diff, duckdb_over

PAIRS = [
    ("stage_messages", duckdb_sql.STAGE_MESSAGES_SQL),
    ("dim_dates", duckdb_sql.DIM_DATES_SQL),
    ("fct_messages", duckdb_sql.FCT_MESSAGES_SQL),
    ("fct_image_detections", duckdb_sql.FCT_IMAGE_DETECTIONS_SQL),
    ("top_terms", duckdb_sql.TOP_TERMS_SQL),
    ("top_terms_per_channel", duckdb_sql.TOP_TERMS_PER_CHANNEL_SQL),
    ("monthly_top_terms", duckdb_sql.MONTHLY_TOP_TERMS_SQL),
    ("channel_daily_activity", duckdb_sql.CHANNEL_DAILY_ACTIVITY_SQL),
    ("all_channels_daily_activity", duckdb_sql.ALL_CHANNELS_DAILY_ACTIVITY_SQL),
    ("channel_profile", duckdb_sql.CHANNEL_PROFILE_SQL),
    ("weekly_channel_activity", duckdb_sql.WEEKLY_CHANNEL_ACTIVITY_SQL),
    ("monthly_channel_summary", duckdb_sql.MONTHLY_CHANNEL_SUMMARY_SQL),
    ("channel_type_summary", duckdb_sql.CHANNEL_TYPE_SUMMARY_SQL),
    ("media_type_engagement", duckdb_sql.MEDIA_TYPE_ENGAGEMENT_SQL),
    ("weekday_engagement", duckdb_sql.WEEKDAY_ENGAGEMENT_SQL),
    ("search_messages", duckdb_sql.SEARCH_MESSAGES_SQL),
    ("search_total", duckdb_sql.SEARCH_TOTAL_SQL),
    ("visual_content", duckdb_sql.VISUAL_CONTENT_SQL),
    ("visual_content_by_image", duckdb_sql.VISUAL_CONTENT_BY_IMAGE_SQL),
    ("visual_totals", duckdb_sql.VISUAL_TOTALS_SQL),
    ("detection_summary", duckdb_sql.DETECTION_SUMMARY_SQL),
    ("class_counts_by_channel", duckdb_sql.CLASS_COUNTS_BY_CHANNEL_SQL),
    ("daily_image_category_mix", duckdb_sql.DAILY_IMAGE_CATEGORY_MIX_SQL),
    ("not_null_violations", duckdb_sql.NOT_NULL_VIOLATIONS_SQL),
    ("unique_violations", duckdb_sql.UNIQUE_VIOLATIONS_SQL),
    ("accepted_values_violations", duckdb_sql.ACCEPTED_VALUES_VIOLATIONS_SQL),
    ("relationship_violations", duckdb_sql.RELATIONSHIP_VIOLATIONS_SQL),
    ("future_messages", duckdb_sql.FUTURE_MESSAGES_SQL),
    ("negative_views", duckdb_sql.NEGATIVE_VIEWS_SQL),
    ("orphan_channel_facts", duckdb_sql.ORPHAN_CHANNEL_FACTS_SQL),
    ("invalid_confidence", duckdb_sql.INVALID_CONFIDENCE_SQL),
    ("duplicate_staged_messages", duckdb_sql.DUPLICATE_STAGED_MESSAGES_SQL),
    ("detection_fact_checks", duckdb_sql.DETECTION_FACT_CHECKS_SQL),
    ("orphan_detections", duckdb_sql.ORPHAN_DETECTIONS_SQL),
    ("flatten_messages", duckdb_sql.FLATTEN_MESSAGES_SQL),
    ("partition_day", duckdb_sql.PARTITION_DAY_SQL),
    ("late_posts", duckdb_sql.LATE_POSTS_SQL),
    ("latest_posts_per_channel", duckdb_sql.LATEST_POSTS_PER_CHANNEL_SQL),
    ("repeated_post_keys", duckdb_sql.REPEATED_POST_KEYS_SQL),
    ("normalize_channel_handles", duckdb_sql.NORMALIZE_CHANNEL_HANDLES_SQL),
    ("scrape_failures", duckdb_sql.SCRAPE_FAILURES_SQL),
    ("ingest_summary", duckdb_sql.INGEST_SUMMARY_SQL),
    ("ingest_totals", duckdb_sql.INGEST_TOTALS_SQL),
    ("ingest_load_stats", duckdb_sql.INGEST_LOAD_STATS_SQL),
    ("read_images", duckdb_sql.READ_IMAGES_SQL),
    ("image_keys", duckdb_sql.IMAGE_KEYS_SQL),
    ("missing_images", duckdb_sql.MISSING_IMAGES_SQL),
    ("images_pending_detection", duckdb_sql.IMAGES_PENDING_DETECTION_SQL),
    ("classify_images", duckdb_sql.CLASSIFY_IMAGES_SQL),
    ("detection_rows", duckdb_sql.DETECTION_ROWS_SQL),
    ("detection_run_stats", duckdb_sql.DETECTION_RUN_STATS_SQL),
    ("rejected_lake_files", duckdb_sql.REJECTED_LAKE_FILES_SQL),
    ("read_lake_drops", duckdb_sql.READ_LAKE_DROPS_SQL),
    ("land_message_batch", duckdb_sql.LAND_MESSAGE_BATCH_SQL),
    ("refresh_marts", duckdb_sql.REFRESH_MARTS_SQL),
    ("refresh_detection_fact", duckdb_sql.REFRESH_DETECTION_FACT_SQL),
    ("to_lake_records", duckdb_sql.TO_LAKE_RECORDS_SQL),
    ("reply_engagement", duckdb_sql.REPLY_ENGAGEMENT_SQL),
    ("posting_hour_profile", duckdb_sql.POSTING_HOUR_PROFILE_SQL),
    ("daily_activity_stream", duckdb_sql.DAILY_ACTIVITY_STREAM_SQL),
    ("image_category_drift", duckdb_sql.IMAGE_CATEGORY_DRIFT_SQL),
    ("reply_threads", duckdb_sql.REPLY_THREADS_SQL),
    ("rising_terms", duckdb_sql.RISING_TERMS_SQL),
    ("standout_posts", duckdb_sql.STANDOUT_POSTS_SQL),
    ("copied_posts", duckdb_sql.COPIED_POSTS_SQL),
    ("product_prices", duckdb_sql.PRODUCT_PRICES_SQL),
    ("reconcile_raw_messages", duckdb_sql.RECONCILE_RAW_MESSAGES_SQL),
    ("detector_drift", duckdb_sql.DETECTOR_DRIFT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables are absent")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, folder, con, name, sql):
    df = getattr(jobs, name)(spark, folder)
    cur = con.execute(sql)
    assert df.columns == [d[0] for d in cur.description]
    problem = diff([tuple(r) for r in df.collect()], cur.fetchall())
    assert not problem, problem
