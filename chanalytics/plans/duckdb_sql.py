"""The staging model, marts and reports written as plain SQL for DuckDB.

They state what each Spark plan returns in the most literal form - staged
rows joined to the dimensions, detections fanned out per post - and are used
to cross-check the Spark plans, which compute the same results with fewer
joins. Tables are expected as views named after the warehouse tables
(``raw_messages``, ``stored_detections``). Default parameters throughout:
as-of time 2024-07-01 00:00 UTC.
"""

from __future__ import annotations

from chanalytics.functions.text import STOP_WORDS


def half_up_units(num: str, den: str, places: int) -> str:
    """SQL for round(num / den, places) half away from zero, in 10^-places units."""
    return (
        f"(sign({num}) * sign({den}) * ((2 * abs(CAST({num} AS HUGEINT)) * {10 ** places}"
        f" + abs({den})) // (2 * abs(NULLIF({den}, 0)))))"
    )


def half_up_double(num: str, den: str, places: int) -> str:
    """SQL for round(num / den, places) half away from zero, as a double."""
    return f"({half_up_units(num, den, places)} / {float(10 ** places)})"


def half_up_decimal(num: str, den: str, places: int, precision: int = 12) -> str:
    """SQL for round(num / den, places) half away from zero, as a decimal."""
    unit = f"CAST({10 ** -places} AS DECIMAL({places + 1},{places}))" if places else "1"
    return f"CAST(CAST({half_up_units(num, den, places)} AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{places}))"


def pct(part: str, whole: str) -> str:
    """SQL for part / whole * 100 rounded half-up to one place, 0 when whole is 0."""
    return f"COALESCE({half_up_double(f'({part}) * 100', whole, 1)}, 0.0)"


AS_OF = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"
SPINE_LAST_DAY = "DATE '2025-06-30'"

_CLEAN_NAME = "lower(trim(channel_name, ' '))"
STAGED_CTE = f"""
stg AS (
  SELECT
    message_id,
    {_CLEAN_NAME} AS channel_name,
    message_date,
    CAST(message_date AT TIME ZONE 'UTC' AS DATE) AS message_date_day,
    trim(message_text, ' ') AS message_text,
    CAST(COALESCE(length(trim(message_text, ' ')), 0) AS INTEGER) AS message_length,
    COALESCE(views, 0) AS view_count,
    COALESCE(forwards, 0) AS forward_count,
    COALESCE(has_photo, false) AS has_image,
    COALESCE(media_type, 'none') AS media_type,
    image_local_path,
    reply_to_msg_id,
    CASE WHEN {_CLEAN_NAME} IN ('dailypharma', 'pharma_hub', 'pharmaline') THEN 'Pharmaceutical'
         WHEN {_CLEAN_NAME} IN ('dermahub') THEN 'Cosmetics'
         ELSE 'Medical' END AS channel_type,
    COALESCE(length(trim(message_text, ' ')), 0) > 0 AS has_text,
    scraped_at,
    loaded_at
  FROM raw_messages
  WHERE message_id IS NOT NULL
    AND message_date IS NOT NULL
    AND message_date <= {AS_OF}
    AND channel_name IS NOT NULL
    AND trim(channel_name, ' ') <> ''
    AND (views IS NULL OR views >= 0)
)"""

DIMS_CTE = f"""{STAGED_CTE},
dc AS (
  SELECT md5(channel_name) AS channel_key, channel_name, channel_type,
         count(*) AS total_posts, count(*) FILTER (WHERE has_image) AS total_images,
         sum(view_count) AS views, sum(forward_count) AS forwards,
         CAST(min(message_date) AT TIME ZONE 'UTC' AS DATE) AS first_post_date,
         CAST(max(message_date) AT TIME ZONE 'UTC' AS DATE) AS last_post_date
  FROM stg GROUP BY channel_name, channel_type
),
bounds AS (SELECT min(message_date_day) AS f, max(message_date_day) AS l FROM stg),
dd AS (
  SELECT CAST(strftime(CAST(d AS DATE), '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date
  FROM bounds, generate_series(DATE '2020-01-01', {SPINE_LAST_DAY}, INTERVAL 1 DAY) AS t(d)
  WHERE CAST(d AS DATE) BETWEEN f - 1 AND l + 30
),
fct AS (
  SELECT md5(CAST(stg.message_id AS VARCHAR) || '-' || stg.channel_name) AS message_key,
         stg.message_id, dc.channel_key, dd.date_key, stg.message_text, stg.message_length,
         stg.view_count, stg.forward_count, stg.has_image, stg.has_text, stg.media_type,
         stg.reply_to_msg_id, stg.message_date, stg.scraped_at, stg.loaded_at
  FROM stg
  LEFT JOIN dc ON stg.channel_name = dc.channel_name
  LEFT JOIN dd ON stg.message_date_day = dd.full_date
)"""

_PRODUCT = ("'bottle', 'cup', 'bowl', 'vase', 'book', 'scissors', 'toothbrush', 'hair drier', "
            "'handbag', 'backpack', 'suitcase', 'umbrella', 'laptop', 'cell phone'")

DETECTIONS_CTE = f"""{DIMS_CTE},
det AS (
  SELECT image_path, lower(trim(channel_name, ' ')) AS channel_name, message_id,
         lower(trim(detected_class, ' ')) AS detected_class, confidence,
         lower(trim(image_category, ' ')) AS image_category, model_name, detected_at
  FROM stored_detections
  WHERE detected_class IS NOT NULL AND image_path IS NOT NULL
    AND confidence IS NOT NULL AND confidence >= 0
),
fid AS (
  SELECT md5(det.image_path || '-' || det.detected_class) AS detection_key,
         det.message_id, dc.channel_key, fct.date_key, det.image_path, det.channel_name,
         det.detected_class, CAST(round(CAST(det.confidence AS DECIMAL(38,18)), 4) AS DECIMAL(10,4)) AS confidence_score,
         det.image_category, det.detected_class <> 'no_detection' AS has_detection,
         CASE WHEN det.detected_class = 'person' THEN 'person'
              WHEN det.detected_class IN ({_PRODUCT}) THEN 'product_related'
              WHEN det.detected_class = 'no_detection' THEN 'no_detection'
              ELSE 'other_object' END AS object_group,
         fct.view_count, fct.forward_count, det.model_name, det.detected_at, dc.channel_type
  FROM det
  LEFT JOIN dc ON det.channel_name = dc.channel_name
  LEFT JOIN fct ON det.message_id = fct.message_id AND dc.channel_key = fct.channel_key
)"""

STAGE_MESSAGES_SQL = f"WITH {STAGED_CTE} SELECT * FROM stg"

DIM_DATES_SQL = f"""WITH {DIMS_CTE}
SELECT date_key, full_date,
  CAST(dayofmonth(full_date) AS INTEGER) AS day_of_month,
  CAST(dayofweek(full_date) AS INTEGER) AS day_of_week,
  rpad(strftime(full_date, '%A'), 9, ' ') AS day_name,
  strftime(full_date, '%a') AS day_name_short,
  CAST(weekofyear(full_date) AS INTEGER) AS week_of_year,
  CAST(date_trunc('week', full_date) AS DATE) AS week_start_date,
  CAST(month(full_date) AS INTEGER) AS month_number,
  rpad(strftime(full_date, '%B'), 9, ' ') AS month_name,
  strftime(full_date, '%b') AS month_name_short,
  CAST(date_trunc('month', full_date) AS DATE) AS month_start_date,
  CAST(quarter(full_date) AS INTEGER) AS quarter_number,
  'Q' || CAST(quarter(full_date) AS VARCHAR) AS quarter_name,
  CAST(date_trunc('quarter', full_date) AS DATE) AS quarter_start_date,
  CAST(year(full_date) AS INTEGER) AS year_number,
  dayofweek(full_date) IN (0, 6) AS is_weekend,
  dayofweek(full_date) NOT IN (0, 6) AS is_weekday,
  full_date = DATE '2024-07-01' AS is_today
FROM dd"""

FCT_MESSAGES_SQL = f"WITH {DIMS_CTE} SELECT * FROM fct"

FCT_IMAGE_DETECTIONS_SQL = f"WITH {DETECTIONS_CTE} SELECT * FROM fid"

_TERMS_CTE = f"""{STAGED_CTE},
occ AS (
  SELECT channel_name, message_date_day, view_count, lower(t) AS term
  FROM (SELECT channel_name, message_date_day, view_count,
               unnest(regexp_extract_all(message_text, '[A-Za-z0-9]{{4,}}')) AS t
        FROM stg WHERE has_text) x
  WHERE lower(t) NOT IN ('that', 'this', 'with', 'from', 'have', 'will', 'been', 'they',
    'were', 'your', 'also', 'more', 'when', 'what', 'then', 'than', 'some', 'into', 'over',
    'http', 'https', 'each', 'which', 'their', 'about', 'these', 'would', 'there', 'where',
    'hello', 'please', 'thank', 'thanks', 'dear', 'good', 'very', 'just', 'like', 'time',
    'here', 'know', 'need', 'make', 'take', 'come', 'back', 'much', 'such', 'many', 'well',
    'only', 'even', 'most', 'after', 'before', 'first', 'those', 'other', 'being', 'both')
)"""

TOP_TERMS_SQL = f"""WITH {_TERMS_CTE}
SELECT term, count(*) AS mention_count, count(DISTINCT channel_name) AS channel_count,
       {half_up_decimal('sum(view_count)', 'count(*)', 1)} AS avg_views
FROM occ GROUP BY term
ORDER BY mention_count DESC, term ASC LIMIT 10"""

TOP_TERMS_PER_CHANNEL_SQL = f"""WITH {_TERMS_CTE},
per AS (SELECT channel_name, term, count(*) AS mention_count, sum(view_count) AS v FROM occ GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY channel_name ORDER BY mention_count DESC, term) AS rk FROM per)
SELECT channel_name, CAST(rk AS INTEGER) AS rank, term, mention_count,
       {half_up_decimal('v', 'mention_count', 1)} AS avg_views
FROM ranked WHERE rk <= 10"""

MONTHLY_TOP_TERMS_SQL = f"""WITH {_TERMS_CTE},
per AS (SELECT CAST(date_trunc('month', message_date_day) AS DATE) AS month_start_date, term,
               count(*) AS mention_count, count(DISTINCT channel_name) AS channel_count
        FROM occ GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month_start_date ORDER BY mention_count DESC, term) AS rk FROM per)
SELECT month_start_date, CAST(rk AS INTEGER) AS rank, term, mention_count, channel_count
FROM ranked WHERE rk <= 10"""

CHANNEL_DAILY_ACTIVITY_SQL = f"""WITH {DIMS_CTE}
SELECT CAST(fct.message_date AT TIME ZONE 'UTC' AS DATE) AS activity_date, count(*) AS message_count,
       sum(fct.view_count) AS total_views, count(*) FILTER (WHERE fct.has_image) AS image_count
FROM fct JOIN dc ON fct.channel_key = dc.channel_key
WHERE dc.channel_name = 'dailypharma'
  AND CAST(fct.message_date AT TIME ZONE 'UTC' AS DATE)
      >= (SELECT CAST(max(message_date) AT TIME ZONE 'UTC' AS DATE) - 30 FROM fct)
GROUP BY 1 ORDER BY 1 DESC"""

ALL_CHANNELS_DAILY_ACTIVITY_SQL = f"""WITH {DIMS_CTE}
SELECT dc.channel_name, CAST(fct.message_date AT TIME ZONE 'UTC' AS DATE) AS activity_date,
       count(*) AS message_count, sum(fct.view_count) AS total_views,
       count(*) FILTER (WHERE fct.has_image) AS image_count,
       count(*) FILTER (WHERE fct.has_text) AS text_count
FROM fct JOIN dc ON fct.channel_key = dc.channel_key
GROUP BY 1, 2"""

CHANNEL_PROFILE_SQL = f"""WITH {DIMS_CTE},
agg AS (SELECT channel_key, count(*) AS total_posts, sum(view_count) AS total_views,
               count(*) FILTER (WHERE has_image) AS images FROM fct GROUP BY channel_key)
SELECT dc.channel_name, dc.channel_type, agg.total_posts, agg.total_views,
       CAST(round({half_up_decimal('dc.views', 'dc.total_posts', 2)}, 1) AS DOUBLE) AS avg_views_per_post,
       CAST(round({half_up_decimal('dc.forwards', 'dc.total_posts', 2)}, 1) AS DOUBLE) AS avg_forwards_per_post,
       dc.first_post_date, dc.last_post_date,
       {pct('agg.images', 'agg.total_posts')} AS image_rate_pct
FROM dc JOIN agg ON dc.channel_key = agg.channel_key
WHERE dc.channel_name = 'dailypharma'"""

WEEKLY_CHANNEL_ACTIVITY_SQL = f"""WITH {DIMS_CTE}
SELECT dc.channel_name, CAST(date_trunc('week', dd.full_date) AS DATE) AS week_start_date,
       count(*) AS posts, sum(fct.view_count) AS total_views,
       {half_up_double('sum(fct.view_count)', 'count(*)', 1)} AS avg_views,
       {pct('count(*) FILTER (WHERE fct.has_image)', 'count(*)')} AS image_rate_pct
FROM fct JOIN dc ON fct.channel_key = dc.channel_key JOIN dd ON fct.date_key = dd.date_key
GROUP BY 1, 2"""

MONTHLY_CHANNEL_SUMMARY_SQL = f"""WITH {DIMS_CTE}
SELECT dc.channel_name, CAST(date_trunc('month', dd.full_date) AS DATE) AS month_start_date,
       count(*) AS posts, count(*) FILTER (WHERE fct.has_text) AS text_posts,
       count(*) FILTER (WHERE fct.has_image) AS image_posts,
       {half_up_decimal('sum(fct.view_count)', 'count(*)', 2)} AS avg_views,
       {half_up_decimal('sum(fct.forward_count)', 'count(*)', 2)} AS avg_forwards
FROM fct JOIN dc ON fct.channel_key = dc.channel_key JOIN dd ON fct.date_key = dd.date_key
GROUP BY 1, 2"""

CHANNEL_TYPE_SUMMARY_SQL = f"""WITH {DIMS_CTE},
per AS (SELECT dc.channel_type, dc.channel_key, count(fct.message_key) AS posts,
               sum(fct.view_count) AS v, count(*) FILTER (WHERE fct.has_image) AS i
        FROM dc LEFT JOIN fct ON fct.channel_key = dc.channel_key GROUP BY 1, 2)
SELECT channel_type, count(*) AS channels, sum(posts) AS posts, sum(v) AS total_views,
       sum(i) AS images, COALESCE({half_up_double('sum(v)', 'sum(posts)', 1)}, 0.0) AS avg_views
FROM per GROUP BY channel_type"""

MEDIA_TYPE_ENGAGEMENT_SQL = f"""WITH {STAGED_CTE}
SELECT media_type, count(*) AS posts,
       {half_up_double('sum(view_count)', 'count(*)', 1)} AS avg_views,
       {half_up_double('sum(forward_count)', 'count(*)', 1)} AS avg_forwards,
       {pct('count(*)', '(SELECT count(*) FROM stg)')} AS share_pct
FROM stg GROUP BY media_type"""

WEEKDAY_ENGAGEMENT_SQL = f"""WITH {DIMS_CTE}
SELECT CAST(dayofweek(dd.full_date) AS INTEGER) AS day_of_week, strftime(min(dd.full_date), '%a') AS day_name_short,
       count(*) AS posts, {half_up_double('sum(fct.view_count)', 'count(*)', 1)} AS avg_views,
       {pct('count(*) FILTER (WHERE fct.has_image)', 'count(*)')} AS image_rate_pct
FROM fct JOIN dd ON fct.date_key = dd.date_key
GROUP BY 1"""

_SEARCH_WHERE = "fct.has_text AND fct.message_text ILIKE '%discount%' ESCAPE '\\'"

SEARCH_MESSAGES_SQL = f"""WITH {DIMS_CTE}
SELECT fct.message_id, dc.channel_name, fct.message_date, substr(fct.message_text, 1, 500) AS message_text,
       fct.view_count, fct.forward_count, fct.has_image, dc.channel_type
FROM fct JOIN dc ON fct.channel_key = dc.channel_key
WHERE {_SEARCH_WHERE}
ORDER BY fct.view_count DESC, dc.channel_name, fct.message_id LIMIT 20"""

SEARCH_TOTAL_SQL = f"""WITH {DIMS_CTE}
SELECT count(*) AS total_results
FROM fct JOIN dc ON fct.channel_key = dc.channel_key
WHERE {_SEARCH_WHERE}"""


def _visual_select(source: str) -> str:
    w = half_up_double("sum(view_count) FILTER (WHERE has_image)", "count(*) FILTER (WHERE has_image)", 1)
    wo = half_up_double("sum(view_count) FILTER (WHERE NOT has_image)", "count(*) FILTER (WHERE NOT has_image)", 1)
    return f"""
v AS (SELECT channel_key,
             sum(CASE WHEN image_category = 'promotional' THEN 1 ELSE 0 END) AS promotional_count,
             sum(CASE WHEN image_category = 'product_display' THEN 1 ELSE 0 END) AS product_display_count,
             sum(CASE WHEN image_category = 'lifestyle' THEN 1 ELSE 0 END) AS lifestyle_count,
             sum(CASE WHEN image_category = 'other' THEN 1 ELSE 0 END) AS other_count,
             {w} AS w, {wo} AS wo
      FROM {source} GROUP BY channel_key)
SELECT dc.channel_name, dc.channel_type, dc.total_posts AS total_messages, dc.total_images,
       {pct('dc.total_images', 'dc.total_posts')} AS image_rate_pct,
       COALESCE(v.promotional_count, 0) AS promotional_count,
       COALESCE(v.product_display_count, 0) AS product_display_count,
       COALESCE(v.lifestyle_count, 0) AS lifestyle_count,
       COALESCE(v.other_count, 0) AS other_count,
       v.w AS avg_views_with_image, v.wo AS avg_views_without_image,
       CASE WHEN COALESCE(v.wo, 0) > 0
            THEN {half_up_double('(round(COALESCE(v.w, 0) * 10) - round(v.wo * 10)) * 100', 'CAST(round(v.wo * 10) AS BIGINT)', 1)}
            ELSE 0.0 END AS image_views_lift_pct
FROM dc LEFT JOIN v ON dc.channel_key = v.channel_key
ORDER BY total_messages DESC, dc.channel_name"""


VISUAL_CONTENT_SQL = f"""WITH {DETECTIONS_CTE},
fan AS (SELECT fct.channel_key, fct.view_count, fct.has_image, fid.image_category
        FROM fct LEFT JOIN fid ON fid.has_detection AND fid.channel_key = fct.channel_key
                             AND fid.message_id = fct.message_id),
{_visual_select('fan')}"""

VISUAL_CONTENT_BY_IMAGE_SQL = f"""WITH {DETECTIONS_CTE},
m AS (SELECT channel_key,
             {half_up_double("sum(view_count) FILTER (WHERE has_image)", "count(*) FILTER (WHERE has_image)", 1)} AS w,
             {half_up_double("sum(view_count) FILTER (WHERE NOT has_image)", "count(*) FILTER (WHERE NOT has_image)", 1)} AS wo
      FROM fct GROUP BY channel_key),
c AS (SELECT channel_key,
             count(DISTINCT image_path) FILTER (WHERE image_category = 'promotional') AS promotional_count,
             count(DISTINCT image_path) FILTER (WHERE image_category = 'product_display') AS product_display_count,
             count(DISTINCT image_path) FILTER (WHERE image_category = 'lifestyle') AS lifestyle_count,
             count(DISTINCT image_path) FILTER (WHERE image_category = 'other') AS other_count
      FROM fid GROUP BY channel_key)
SELECT dc.channel_name, dc.channel_type, dc.total_posts AS total_messages, dc.total_images,
       {pct('dc.total_images', 'dc.total_posts')} AS image_rate_pct,
       COALESCE(c.promotional_count, 0) AS promotional_count,
       COALESCE(c.product_display_count, 0) AS product_display_count,
       COALESCE(c.lifestyle_count, 0) AS lifestyle_count,
       COALESCE(c.other_count, 0) AS other_count,
       m.w AS avg_views_with_image, m.wo AS avg_views_without_image,
       CASE WHEN COALESCE(m.wo, 0) > 0
            THEN {half_up_double('(round(COALESCE(m.w, 0) * 10) - round(m.wo * 10)) * 100', 'CAST(round(m.wo * 10) AS BIGINT)', 1)}
            ELSE 0.0 END AS image_views_lift_pct
FROM dc LEFT JOIN m ON dc.channel_key = m.channel_key LEFT JOIN c ON dc.channel_key = c.channel_key
ORDER BY total_messages DESC, dc.channel_name"""

VISUAL_TOTALS_SQL = f"""WITH {DIMS_CTE}
SELECT CAST(COALESCE(sum(total_images), 0) AS BIGINT) AS total_images_analyzed,
       {pct('COALESCE(sum(total_images), 0)', 'sum(total_posts)')} AS overall_image_rate_pct
FROM dc"""

DETECTION_SUMMARY_SQL = f"""WITH {DETECTIONS_CTE},
agg AS (SELECT image_category, count(DISTINCT image_path) AS count,
               sum(confidence_score) * 10000 AS conf, count(confidence_score) AS conf_n,
               sum(view_count) AS views, count(view_count) AS views_n
        FROM fid GROUP BY image_category)
SELECT image_category, count,
       {pct('count', '(SELECT sum(count) FROM agg)')} AS percentage,
       COALESCE({half_up_units('conf', 'conf_n * 10000', 3)} / 1000.0, 0.0) AS avg_confidence,
       COALESCE({half_up_double('views', 'views_n', 1)}, 0.0) AS avg_views,
       CAST((SELECT sum(count) FROM agg) AS BIGINT) AS total_images_processed,
       COALESCE((SELECT min(model_name) FROM fid), 'yolov8n.pt') AS model_used
FROM agg ORDER BY count DESC, image_category"""

CLASS_COUNTS_BY_CHANNEL_SQL = f"""WITH {DETECTIONS_CTE}
SELECT channel_name, detected_class, count(*) AS detections, count(DISTINCT image_path) AS images,
       CAST(CAST({half_up_units('sum(confidence_score) * 10000', 'count(confidence_score) * 10000', 3)} AS DECIMAL(38,0))
            * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(8,3)) AS avg_confidence
FROM fid WHERE has_detection GROUP BY 1, 2"""

DAILY_IMAGE_CATEGORY_MIX_SQL = f"""WITH {DETECTIONS_CTE},
r AS (SELECT dd.full_date, fid.image_category, fid.image_path FROM fid JOIN dd ON fid.date_key = dd.date_key),
c AS (SELECT full_date, image_category, count(DISTINCT image_path) AS images FROM r GROUP BY 1, 2),
t AS (SELECT full_date, count(DISTINCT image_path) AS n FROM r GROUP BY 1)
SELECT c.full_date, c.image_category, c.images, {pct('c.images', 't.n')} AS share_pct
FROM c JOIN t ON c.full_date = t.full_date"""

_DATES_FULL_CTE = DIMS_CTE

NOT_NULL_VIOLATIONS_SQL = f"""WITH {DIMS_CTE},
dcx AS (SELECT md5(channel_name) AS channel_key, channel_name, channel_type, first_post_date, last_post_date, total_posts FROM dc),
counts AS (
  SELECT 'stg_messages' AS model, 'message_id' AS column_name, count(*) FILTER (WHERE message_id IS NULL) AS null_rows FROM stg
  UNION ALL SELECT 'stg_messages', 'channel_name', count(*) FILTER (WHERE channel_name IS NULL) FROM stg
  UNION ALL SELECT 'stg_messages', 'message_date', count(*) FILTER (WHERE message_date IS NULL) FROM stg
  UNION ALL SELECT 'stg_messages', 'message_date_day', count(*) FILTER (WHERE message_date_day IS NULL) FROM stg
  UNION ALL SELECT 'stg_messages', 'message_length', count(*) FILTER (WHERE message_length IS NULL) FROM stg
  UNION ALL SELECT 'stg_messages', 'view_count', count(*) FILTER (WHERE view_count IS NULL) FROM stg
  UNION ALL SELECT 'stg_messages', 'forward_count', count(*) FILTER (WHERE forward_count IS NULL) FROM stg
  UNION ALL SELECT 'stg_messages', 'has_image', count(*) FILTER (WHERE has_image IS NULL) FROM stg
  UNION ALL SELECT 'stg_messages', 'channel_type', count(*) FILTER (WHERE channel_type IS NULL) FROM stg
  UNION ALL SELECT 'dim_channels', 'channel_key', count(*) FILTER (WHERE channel_key IS NULL) FROM dcx
  UNION ALL SELECT 'dim_channels', 'channel_name', count(*) FILTER (WHERE channel_name IS NULL) FROM dcx
  UNION ALL SELECT 'dim_channels', 'channel_type', count(*) FILTER (WHERE channel_type IS NULL) FROM dcx
  UNION ALL SELECT 'dim_channels', 'first_post_date', count(*) FILTER (WHERE first_post_date IS NULL) FROM dcx
  UNION ALL SELECT 'dim_channels', 'last_post_date', count(*) FILTER (WHERE last_post_date IS NULL) FROM dcx
  UNION ALL SELECT 'dim_channels', 'total_posts', count(*) FILTER (WHERE total_posts IS NULL) FROM dcx
  UNION ALL SELECT 'dim_dates', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM dd
  UNION ALL SELECT 'dim_dates', 'full_date', count(*) FILTER (WHERE full_date IS NULL) FROM dd
  UNION ALL SELECT 'dim_dates', 'is_weekend', 0 FROM dd
  UNION ALL SELECT 'fct_messages', 'message_key', count(*) FILTER (WHERE message_key IS NULL) FROM fct
  UNION ALL SELECT 'fct_messages', 'message_id', count(*) FILTER (WHERE message_id IS NULL) FROM fct
  UNION ALL SELECT 'fct_messages', 'channel_key', count(*) FILTER (WHERE channel_key IS NULL) FROM fct
  UNION ALL SELECT 'fct_messages', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fct
  UNION ALL SELECT 'fct_messages', 'view_count', count(*) FILTER (WHERE view_count IS NULL) FROM fct
  UNION ALL SELECT 'fct_messages', 'has_image', count(*) FILTER (WHERE has_image IS NULL) FROM fct
  UNION ALL SELECT 'fct_messages', 'message_date', count(*) FILTER (WHERE message_date IS NULL) FROM fct
)
SELECT model, column_name, null_rows FROM counts WHERE null_rows > 0"""

UNIQUE_VIOLATIONS_SQL = f"""WITH {DIMS_CTE}
SELECT 'dim_channels' AS model, 'channel_key' AS column_name, channel_key AS value, count(*) AS copies
  FROM dc GROUP BY channel_key HAVING count(*) > 1
UNION ALL SELECT 'dim_channels', 'channel_name', channel_name, count(*) FROM dc GROUP BY channel_name HAVING count(*) > 1
UNION ALL SELECT 'dim_dates', 'date_key', CAST(date_key AS VARCHAR), count(*) FROM dd GROUP BY date_key HAVING count(*) > 1
UNION ALL SELECT 'dim_dates', 'full_date', strftime(full_date, '%Y-%m-%d'), count(*) FROM dd GROUP BY full_date HAVING count(*) > 1
UNION ALL SELECT 'fct_messages', 'message_key', message_key, count(*) FROM fct
  WHERE message_key IS NOT NULL GROUP BY message_key HAVING count(*) > 1"""

ACCEPTED_VALUES_VIOLATIONS_SQL = f"""WITH {DIMS_CTE}
SELECT 'stg_messages' AS model, 'channel_type' AS column_name, channel_type AS value, count(*) AS rows
  FROM stg WHERE channel_type NOT IN ('Pharmaceutical', 'Cosmetics', 'Medical') GROUP BY channel_type
UNION ALL SELECT 'dim_channels', 'channel_type', channel_type, count(*)
  FROM dc WHERE channel_type NOT IN ('Pharmaceutical', 'Cosmetics', 'Medical') GROUP BY channel_type"""

RELATIONSHIP_VIOLATIONS_SQL = f"""WITH {DIMS_CTE}
SELECT 'channel_key' AS column_name, fct.channel_key AS value, count(*) AS rows
  FROM fct WHERE fct.channel_key IS NOT NULL
   AND fct.channel_key NOT IN (SELECT channel_key FROM dc) GROUP BY fct.channel_key
UNION ALL
SELECT 'date_key', CAST(fct.date_key AS VARCHAR), count(*)
  FROM fct WHERE fct.date_key IS NOT NULL
   AND fct.date_key NOT IN (SELECT date_key FROM dd) GROUP BY fct.date_key"""

FUTURE_MESSAGES_SQL = f"""SELECT message_id, channel_name, message_date,
  CAST(floor(epoch_us(message_date) / 1000000.0 - epoch_us({AS_OF}) / 1000000.0) AS BIGINT) AS ahead_seconds
FROM raw_messages WHERE message_date > {AS_OF}"""

NEGATIVE_VIEWS_SQL = "SELECT message_id, channel_name, views FROM raw_messages WHERE views < 0"

ORPHAN_CHANNEL_FACTS_SQL = f"""WITH {DIMS_CTE}
SELECT message_key, message_id, channel_key FROM fct
WHERE channel_key IS NULL OR channel_key NOT IN (SELECT channel_key FROM dc)"""

INVALID_CONFIDENCE_SQL = f"""WITH {DETECTIONS_CTE}
SELECT detection_key, image_path, detected_class, confidence_score FROM fid
WHERE has_detection AND (confidence_score < 0 OR confidence_score > 1)"""

DUPLICATE_STAGED_MESSAGES_SQL = f"""SELECT message_id, lower(trim(channel_name, ' ')) AS channel_name,
  count(*) AS copies, count(DISTINCT channel_name) AS raw_names
FROM raw_messages
WHERE message_id IS NOT NULL AND message_date IS NOT NULL AND message_date <= {AS_OF}
  AND channel_name IS NOT NULL AND trim(channel_name, ' ') <> '' AND (views IS NULL OR views >= 0)
GROUP BY 1, 2 HAVING count(*) > 1"""

DETECTION_FACT_CHECKS_SQL = f"""WITH {DETECTIONS_CTE}
SELECT 'detection_key_not_null' AS "check", CAST(NULL AS VARCHAR) AS value, count(*) AS count
  FROM fid WHERE detection_key IS NULL HAVING count(*) > 0
UNION ALL SELECT 'detection_key_unique', detection_key, count(*) FROM fid
  WHERE detection_key IS NOT NULL GROUP BY detection_key HAVING count(*) > 1
UNION ALL SELECT 'channel_key_exists', channel_key, count(*) FROM fid
  WHERE channel_key IS NOT NULL AND channel_key NOT IN (SELECT channel_key FROM dc) GROUP BY channel_key
UNION ALL SELECT 'date_key_exists', CAST(date_key AS VARCHAR), count(*) FROM fid
  WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dd) GROUP BY date_key
UNION ALL SELECT 'image_category_accepted', image_category, count(*) FROM fid
  WHERE image_category IS NOT NULL
    AND image_category NOT IN ('promotional', 'product_display', 'lifestyle', 'other')
  GROUP BY image_category"""

ORPHAN_DETECTIONS_SQL = f"""WITH {DETECTIONS_CTE}
SELECT detection_key, image_path, channel_name, message_id, detected_class,
  CASE WHEN channel_key IS NULL THEN 'no_channel'
       WHEN NOT EXISTS (SELECT 1 FROM fct WHERE fct.message_id = fid.message_id
                                          AND fct.channel_key = fid.channel_key) THEN 'no_message'
       ELSE 'no_date' END AS reason
FROM fid WHERE date_key IS NULL"""

# ----------------------------------------------------------------- lake, images, loads

_STEM = "regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.json$', '')"
_DAY_FOLDER = "regexp_extract(source_file, '([^/]*)/[^/]*$', 1)"
# Unicode white space: ASCII white space, vertical tab, next line and separators.
_WS = "[\\s\\x{0B}\\x{85}\\p{Z}]"
_NORM_HANDLE = f"lower(regexp_replace(regexp_replace(handle, '^{_WS}+|{_WS}+$', '', 'g'), '^@+', ''))"

FLATTEN_MESSAGES_SQL = f"""SELECT source_file, file_pos, message_id, {_STEM} AS channel_name,
  TRY_CAST(date AS TIMESTAMPTZ) AS message_date, COALESCE(text, '') AS message_text,
  views, forwards, reply_to_msg_id, from_id, COALESCE(media.has_photo, false) AS has_photo,
  media.type AS media_type, media.local_path AS image_local_path, raw_channel,
  TRY_CAST(scraped_at AS TIMESTAMPTZ) AS scraped_at
FROM lake_posts"""

PARTITION_DAY_SQL = f"""WITH d AS (
  SELECT source_file, file_pos,
         strftime(CAST(TRY_CAST(date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS day
  FROM lake_posts)
SELECT source_file, file_pos, day, COALESCE(day IS NOT NULL AND day <> {_DAY_FOLDER}, false) AS moved FROM d"""

LATE_POSTS_SQL = f"""WITH t AS (
  SELECT source_file, file_pos, {_STEM} AS channel, {_DAY_FOLDER} AS day, message_id,
         CAST(floor((epoch_us(TRY_CAST(scraped_at AS TIMESTAMPTZ)) - epoch_us(TRY_CAST(date AS TIMESTAMPTZ)))
                    / 86400000000.0) AS INTEGER) AS lag_days
  FROM lake_posts)
SELECT * FROM t WHERE lag_days >= 3"""

LATEST_POSTS_PER_CHANNEL_SQL = f"""WITH p AS (SELECT DISTINCT {_STEM} AS channel, message_id FROM lake_posts WHERE message_id IS NOT NULL),
r AS (SELECT channel, message_id, row_number() OVER (PARTITION BY channel ORDER BY message_id DESC) AS rk FROM p)
SELECT channel, message_id, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 500"""

REPEATED_POST_KEYS_SQL = f"""WITH p AS (
  SELECT {_STEM} AS channel, message_id, views, source_file, file_pos,
         row_number() OVER (PARTITION BY {_STEM}, message_id ORDER BY source_file, file_pos) AS rn
  FROM lake_posts WHERE message_id IS NOT NULL)
SELECT channel, message_id, count(*) AS copies, count(DISTINCT views) AS distinct_views,
       max(CASE WHEN rn = 1 THEN source_file END) AS first_file,
       max(CASE WHEN rn = 1 THEN file_pos END) AS first_pos,
       count(DISTINCT source_file) AS files
FROM p GROUP BY channel, message_id HAVING count(*) > 1"""

NORMALIZE_CHANNEL_HANDLES_SQL = f"SELECT DISTINCT handle, {_NORM_HANDLE} AS channel_name FROM scrape_log"

SCRAPE_FAILURES_SQL = f"""SELECT {_NORM_HANDLE} AS channel,
  count(*) FILTER (WHERE status = 'error') AS failed_runs, count(*) AS runs,
  max(started_at) FILTER (WHERE status = 'error') AS last_failure,
  COALESCE(list_sort(list_distinct(list(reason) FILTER (WHERE status = 'error' AND reason IS NOT NULL))), []) AS reasons
FROM scrape_log GROUP BY 1 HAVING count(*) FILTER (WHERE status = 'error') > 0"""

_SUMMARY_CTE = f"""
lg AS (SELECT {_NORM_HANDLE} AS channel, status, reason,
              row_number() OVER (PARTITION BY {_NORM_HANDLE} ORDER BY run_id DESC, started_at DESC) AS rn,
              count(*) FILTER (WHERE status = 'error') OVER (PARTITION BY {_NORM_HANDLE}) AS errors
       FROM scrape_log),
la AS (SELECT {_STEM} AS channel, count(*) AS total_messages, count(media.local_path) AS total_images,
              list_sort(list_distinct(list({_DAY_FOLDER}))) AS days
       FROM lake_posts GROUP BY 1),
summary AS (
  SELECT COALESCE(lg.channel, la.channel) AS channel, COALESCE(lg.status, 'success') AS status,
         lg.reason, COALESCE(la.total_messages, 0) AS total_messages,
         COALESCE(la.total_images, 0) AS total_images, COALESCE(lg.errors, 0) AS errors,
         COALESCE(la.days, []) AS dates_scraped
  FROM (SELECT * FROM lg WHERE rn = 1) lg FULL OUTER JOIN la ON lg.channel = la.channel)"""

INGEST_SUMMARY_SQL = f"WITH {_SUMMARY_CTE} SELECT * FROM summary"

INGEST_TOTALS_SQL = f"""WITH {_SUMMARY_CTE}
SELECT CAST(COALESCE(sum(total_messages), 0) AS BIGINT) AS total_messages,
       CAST(COALESCE(sum(total_images), 0) AS BIGINT) AS total_images,
       count(*) FILTER (WHERE status = 'success') AS channels_succeeded,
       count(*) FILTER (WHERE status = 'error') AS channels_failed
FROM summary"""

READ_IMAGES_SQL = """SELECT path, length, modified_at FROM image_files
WHERE regexp_matches(lower(path), '\\.(jpg|jpeg|png|webp)$')"""

_KEYS_CTE = f"""
imgs AS ({READ_IMAGES_SQL}),
st AS (SELECT path, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS channel_name,
              regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\\.[^.]*$', '') AS stem FROM imgs),
keys AS (SELECT path, channel_name,
                CASE WHEN regexp_matches(stem, '^[0-9]+$') THEN TRY_CAST(stem AS BIGINT) END AS message_id
         FROM st),
ik AS (SELECT path, channel_name, message_id,
              CASE WHEN message_id IS NULL THEN 'bad_name' END AS skip_reason FROM keys)"""

IMAGE_KEYS_SQL = f"WITH {_KEYS_CTE} SELECT * FROM ik"

MISSING_IMAGES_SQL = f"""WITH {_KEYS_CTE},
ph AS (SELECT {_STEM} AS channel, message_id, media.local_path AS local_path,
              row_number() OVER (PARTITION BY {_STEM}, message_id ORDER BY source_file, file_pos) AS rn
       FROM lake_posts WHERE media.has_photo AND message_id IS NOT NULL)
SELECT channel, message_id, local_path FROM ph
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM ik WHERE ik.skip_reason IS NULL
                             AND ik.channel_name = ph.channel AND ik.message_id = ph.message_id)"""

IMAGES_PENDING_DETECTION_SQL = f"""WITH {_KEYS_CTE}
SELECT path, channel_name, message_id FROM ik
WHERE skip_reason IS NULL AND path NOT IN (SELECT image_path FROM stored_detections)"""

_PRODUCT_20 = ("'bottle', 'cup', 'bowl', 'vase', 'book', 'scissors', 'toothbrush', 'hair drier', "
               "'handbag', 'backpack', 'suitcase', 'umbrella', 'tie', 'laptop', 'cell phone', "
               "'remote', 'keyboard', 'mouse', 'clock', 'potted plant'")

_CLASSIFY_CTE = f"""{_KEYS_CTE},
kept AS (SELECT * FROM box_outputs WHERE confidence > 0.25),
cls AS (SELECT ik.path, ik.channel_name, ik.message_id,
               COALESCE(list_sort(list_distinct(list(kept.class_name) FILTER (WHERE kept.class_name IS NOT NULL))), []) AS classes
        FROM ik LEFT JOIN kept ON kept.image_path = ik.path
        WHERE ik.skip_reason IS NULL GROUP BY 1, 2, 3),
cat AS (SELECT *, CASE WHEN list_contains(classes, 'person') AND list_has_any(classes, [{_PRODUCT_20}]) THEN 'promotional'
                       WHEN list_has_any(classes, [{_PRODUCT_20}]) THEN 'product_display'
                       WHEN list_contains(classes, 'person') THEN 'lifestyle'
                       ELSE 'other' END AS image_category
        FROM cls)"""

CLASSIFY_IMAGES_SQL = f"WITH {_CLASSIFY_CTE} SELECT path AS image_path, classes, image_category FROM cat"

_ROWS_CTE = f"""{_CLASSIFY_CTE},
drows AS (
  SELECT cat.path AS image_path, kept.box_index, cat.channel_name, cat.message_id,
         kept.class_name AS detected_class,
         CAST(round(CAST(kept.confidence AS DECIMAL(38,18)), 4) AS DOUBLE) AS confidence,
         cat.image_category, 'yolov8n.pt' AS model_name
  FROM cat JOIN kept ON kept.image_path = cat.path
  UNION ALL
  SELECT cat.path, NULL, cat.channel_name, cat.message_id, 'no_detection', 0.0, cat.image_category, 'yolov8n.pt'
  FROM cat WHERE len(cat.classes) = 0)"""

DETECTION_ROWS_SQL = f"WITH {_ROWS_CTE} SELECT * FROM drows"

DETECTION_RUN_STATS_SQL = f"""WITH {_ROWS_CTE},
tot AS (SELECT (SELECT count(*) FROM ik WHERE skip_reason IS NULL) AS processed,
               (SELECT count(*) FROM ik WHERE skip_reason IS NOT NULL) AS skipped,
               (SELECT count(*) FROM drows) AS emitted)
SELECT image_category, count(*) AS images,
       {pct('count(*)', 'max(tot.processed)')} AS share_pct,
       max(tot.processed) AS images_processed, max(tot.skipped) AS images_skipped,
       max(tot.emitted) AS rows_emitted
FROM cat, tot GROUP BY image_category"""

INGEST_LOAD_STATS_SQL = f"""WITH flat AS (SELECT source_file, message_id, {_STEM} AS channel_name FROM lake_posts),
fresh AS (SELECT DISTINCT message_id, channel_name FROM flat WHERE message_id IS NOT NULL
          EXCEPT SELECT DISTINCT message_id, channel_name FROM raw_messages WHERE message_id IS NOT NULL),
s AS (SELECT count(DISTINCT source_file) AS files_read, count(*) AS rows_read,
             count(*) FILTER (WHERE message_id IS NULL) + (SELECT count(*) FROM fresh) AS rows_inserted
      FROM flat)
SELECT files_read, rows_read, rows_inserted, rows_read - rows_inserted AS rows_skipped,
       CAST(0 AS BIGINT) AS files_failed FROM s"""

# ----------------------------------------------------------------- landed lake files

_INT_KINDS = "('BIGINT', 'UBIGINT', 'NULL')"
_STR_KINDS = "('VARCHAR', 'NULL')"

_LANDED_CTE = f"""
lf AS (SELECT source_file, body, json_valid(body) AS ok FROM lake_drops),
le AS (SELECT source_file, unnest(json_extract(body, '$[*]')) AS el
       FROM lf WHERE ok AND json_type(body) = 'ARRAY'),
lbad AS (
  SELECT DISTINCT source_file FROM le
  WHERE json_type(el) <> 'OBJECT'
     OR COALESCE(json_type(el, '$.message_id'), 'NULL') NOT IN {_INT_KINDS}
     OR COALESCE(json_type(el, '$.views'), 'NULL') NOT IN {_INT_KINDS}
     OR COALESCE(json_type(el, '$.forwards'), 'NULL') NOT IN {_INT_KINDS}
     OR COALESCE(json_type(el, '$.reply_to_msg_id'), 'NULL') NOT IN {_INT_KINDS}
     OR COALESCE(json_type(el, '$.date'), 'NULL') NOT IN {_STR_KINDS}
     OR COALESCE(json_type(el, '$.text'), 'NULL') NOT IN {_STR_KINDS}
     OR COALESCE(json_type(el, '$.from_id'), 'NULL') NOT IN {_STR_KINDS}
     OR COALESCE(json_type(el, '$._raw_channel'), 'NULL') NOT IN {_STR_KINDS}
     OR COALESCE(json_type(el, '$._scraped_at'), 'NULL') NOT IN {_STR_KINDS}
     OR COALESCE(json_type(el, '$.media'), 'NULL') NOT IN ('OBJECT', 'NULL')
     OR COALESCE(json_type(el, '$.entities'), 'NULL') NOT IN ('ARRAY', 'NULL')),
rejected AS (
  SELECT source_file, 'parse' AS reason FROM lf WHERE NOT ok
  UNION ALL SELECT source_file, 'schema' FROM lf WHERE ok AND json_type(body) <> 'ARRAY'
  UNION ALL SELECT source_file, 'schema' FROM lbad),
accepted AS (
  SELECT source_file, json_extract(body, '$[*]') AS els FROM lake_drops
  WHERE source_file NOT IN (SELECT source_file FROM rejected)),
lx AS (SELECT source_file, unnest(els) AS el, unnest(range(len(els))) AS pos FROM accepted),
drops AS (
  SELECT source_file, CAST(pos AS INTEGER) AS file_pos,
    regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.json$', '') AS channel_name,
    TRY_CAST(el->>'message_id' AS BIGINT) AS message_id, el->>'date' AS date, el->>'text' AS text,
    TRY_CAST(el->>'views' AS INTEGER) AS views, TRY_CAST(el->>'forwards' AS INTEGER) AS forwards,
    TRY_CAST(el->>'reply_to_msg_id' AS BIGINT) AS reply_to_msg_id, el->>'from_id' AS from_id,
    TRY_CAST(el->'media'->>'has_photo' AS BOOLEAN) AS has_photo, el->'media'->>'local_path' AS local_path,
    el->'media'->>'type' AS media_type,
    CAST(COALESCE(json_array_length(el->'entities'), 0) AS INTEGER) AS entity_count,
    el->>'_raw_channel' AS raw_channel, el->>'_scraped_at' AS scraped_at
  FROM lx)"""

REJECTED_LAKE_FILES_SQL = f"WITH {_LANDED_CTE} SELECT source_file, reason FROM rejected"

READ_LAKE_DROPS_SQL = f"WITH {_LANDED_CTE} SELECT * FROM drops"

LAND_MESSAGE_BATCH_SQL = f"""WITH {_LANDED_CTE},
existing AS (SELECT {_DAY_FOLDER} AS day, {_STEM} AS channel, message_id, date, text, views, false AS is_new
             FROM lake_posts),
fresh AS (
  SELECT strftime(CAST(TRY_CAST(date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS day,
         channel_name AS channel, message_id, date, text, views, source_file, file_pos
  FROM drops),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day, channel, message_id ORDER BY source_file, file_pos) AS rn
  FROM fresh WHERE day IS NOT NULL AND message_id IS NOT NULL)
SELECT * FROM existing
UNION ALL
SELECT day, channel, message_id, date, text, views, true FROM ranked r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM existing x WHERE x.day = r.day AND x.channel = r.channel
                                                        AND x.message_id = r.message_id)"""

# ----------------------------------------------------------------- refresh jobs

REFRESH_MARTS_SQL = f"""WITH {DETECTIONS_CTE},
counts AS (
  SELECT 'stg_messages' AS model, count(*) AS row_count, 1 AS ord FROM stg
  UNION ALL SELECT 'dim_channels', count(*), 2 FROM dc
  UNION ALL SELECT 'dim_dates', count(*), 3 FROM dd
  UNION ALL SELECT 'fct_messages', count(*), 4 FROM fct
  UNION ALL SELECT 'fct_image_detections', count(*), 5 FROM fid),
failed AS (
  SELECT model, count(DISTINCT check_name) AS n FROM (
    SELECT model, 'not_null:' || column_name AS check_name FROM ({NOT_NULL_VIOLATIONS_SQL})
    UNION ALL SELECT model, 'unique:' || column_name FROM ({UNIQUE_VIOLATIONS_SQL})
    UNION ALL SELECT model, 'accepted:' || column_name FROM ({ACCEPTED_VALUES_VIOLATIONS_SQL})
    UNION ALL SELECT 'fct_messages', 'relationship:' || column_name FROM ({RELATIONSHIP_VIOLATIONS_SQL})
  ) GROUP BY model)
SELECT c.model, c.row_count, CAST(COALESCE(f.n, 0) AS BIGINT) AS failed_checks
FROM counts c LEFT JOIN failed f ON c.model = f.model ORDER BY c.ord"""

REFRESH_DETECTION_FACT_SQL = FCT_IMAGE_DETECTIONS_SQL

_ISO = "strftime(({c}) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00'"

TO_LAKE_RECORDS_SQL = f"""SELECT
  strftime(CAST(message_date AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS day,
  channel_name AS channel, message_id,
  {_ISO.format(c='message_date')} AS date,
  COALESCE(message_text, '') AS text, views, forwards, reply_to_msg_id, from_id,
  {{'has_photo': COALESCE(has_photo, false), 'local_path': image_local_path, 'type': media_type}} AS media,
  [] AS entities,
  raw_channel AS _raw_channel,
  {_ISO.format(c='scraped_at')} AS _scraped_at
FROM raw_messages"""

REPLY_ENGAGEMENT_SQL = f"""WITH {STAGED_CTE}
SELECT channel_name, count(*) AS posts, count(*) FILTER (WHERE reply_to_msg_id IS NOT NULL) AS replies,
  {pct('count(*) FILTER (WHERE reply_to_msg_id IS NOT NULL)', 'count(*)')} AS reply_share_pct,
  {half_up_double('sum(view_count) FILTER (WHERE reply_to_msg_id IS NOT NULL)', 'count(*) FILTER (WHERE reply_to_msg_id IS NOT NULL)', 1)} AS avg_views_replies,
  {half_up_double('sum(view_count) FILTER (WHERE reply_to_msg_id IS NULL)', 'count(*) FILTER (WHERE reply_to_msg_id IS NULL)', 1)} AS avg_views_other
FROM stg GROUP BY channel_name"""

POSTING_HOUR_PROFILE_SQL = f"""WITH {STAGED_CTE}
SELECT channel_type, CAST(hour(message_date AT TIME ZONE 'UTC') AS INTEGER) AS hour_utc, count(*) AS posts,
  {half_up_double('sum(view_count)', 'count(*)', 1)} AS avg_views,
  {pct('count(*) FILTER (WHERE has_image)', 'count(*)')} AS image_rate_pct
FROM stg GROUP BY 1, 2"""

DAILY_ACTIVITY_STREAM_SQL = f"""WITH {STAGED_CTE}
SELECT channel_name, message_date_day AS activity_date, count(*) AS message_count,
       sum(view_count) AS total_views, count(*) FILTER (WHERE has_image) AS image_count
FROM stg GROUP BY 1, 2"""

IMAGE_CATEGORY_DRIFT_SQL = f"""WITH {DETECTIONS_CTE},
r AS (SELECT fid.channel_name, CAST(date_trunc('month', dd.full_date) AS DATE) AS month_start_date,
             fid.image_category, fid.image_path
      FROM fid JOIN dd ON fid.date_key = dd.date_key WHERE fid.channel_name IS NOT NULL),
c AS (SELECT channel_name, month_start_date, image_category, count(DISTINCT image_path) AS images
      FROM r GROUP BY 1, 2, 3),
t AS (SELECT channel_name, month_start_date, count(DISTINCT image_path) AS n FROM r GROUP BY 1, 2)
SELECT c.channel_name, c.month_start_date, c.image_category, c.images, {pct('c.images', 't.n')} AS share_pct
FROM c JOIN t ON c.channel_name = t.channel_name AND c.month_start_date = t.month_start_date"""

REPLY_THREADS_SQL = f"""WITH RECURSIVE {STAGED_CTE},
nodes AS (SELECT channel_name AS channel, message_id AS id, max(reply_to_msg_id) AS parent FROM stg GROUP BY 1, 2),
links AS (SELECT n.channel, n.id, p.id AS anc FROM nodes n
          LEFT JOIN nodes p ON p.channel = n.channel AND p.id = n.parent),
walk(channel, id, cur, depth) AS (
  SELECT channel, id, id, 0 FROM links
  UNION ALL
  SELECT w.channel, w.id, l.anc, w.depth + 1 FROM walk w
  JOIN links l ON l.channel = w.channel AND l.id = w.cur
  WHERE l.anc IS NOT NULL AND w.depth < 100000),
rooted AS (SELECT w.channel, w.id, w.cur AS root, w.depth FROM walk w
           JOIN links l ON l.channel = w.channel AND l.id = w.cur WHERE l.anc IS NULL),
sizes AS (SELECT channel, root, count(*) AS size, max(depth) AS d FROM rooted GROUP BY 1, 2),
marked AS (SELECT s.channel_name AS channel, s.view_count, COALESCE(z.size > 1, false) AS threaded
           FROM stg s LEFT JOIN rooted r ON r.channel = s.channel_name AND r.id = s.message_id
           LEFT JOIN sizes z ON z.channel = r.channel AND z.root = r.root),
views AS (SELECT channel, count(*) FILTER (WHERE threaded) AS t_posts,
                 sum(view_count) FILTER (WHERE threaded) AS t_views,
                 count(*) FILTER (WHERE NOT threaded) AS s_posts,
                 sum(view_count) FILTER (WHERE NOT threaded) AS s_views
          FROM marked GROUP BY 1),
shape AS (SELECT channel, count(*) FILTER (WHERE size > 1) AS threads,
                 sum(size) FILTER (WHERE size > 1) AS thread_posts, max(d) AS max_depth
          FROM sizes GROUP BY 1)
SELECT v.channel AS channel_name, CAST(COALESCE(shape.threads, 0) AS BIGINT) AS threads,
       {half_up_double('shape.thread_posts', 'shape.threads', 1)} AS avg_thread_size,
       CAST(COALESCE(shape.max_depth, 0) AS INTEGER) AS max_depth,
       {half_up_double('v.t_views', 'v.t_posts', 1)} AS avg_views_thread_posts,
       {half_up_double('v.s_views', 'v.s_posts', 1)} AS avg_views_single_posts
FROM views v LEFT JOIN shape ON v.channel = shape.channel"""

_DISTINCT_TERMS = (
    "list_distinct(list_filter(list_transform(regexp_extract_all(message_text, '[A-Za-z0-9]{4,}'), lambda t: lower(t)),"
    f" lambda t: t NOT IN ({', '.join(repr(word) for word in STOP_WORDS)})))")

RISING_TERMS_SQL = f"""WITH {STAGED_CTE},
p AS (SELECT CAST(date_trunc('week', message_date_day) AS DATE) AS w, {_DISTINCT_TERMS} AS terms FROM stg WHERE has_text),
tot AS (SELECT w, count(*) AS n FROM p GROUP BY w),
per AS (SELECT w, term, count(*) AS posts FROM (SELECT w, unnest(terms) AS term FROM p) GROUP BY w, term),
r AS (
  SELECT per.w, per.term, per.posts, COALESCE(old.posts, 0) AS before,
         CAST(per.posts AS HUGEINT) * b.n - CAST(COALESCE(old.posts, 0) AS HUGEINT) * a.n AS rise, a.n * b.n AS den
  FROM per JOIN tot a ON a.w = per.w JOIN tot b ON b.w = per.w - 7
  LEFT JOIN per old ON old.w = per.w - 7 AND old.term = per.term),
k AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY rise DESC, term) AS rk FROM r WHERE rise > 0)
SELECT w AS week_start_date, CAST(rk AS INTEGER) AS rank, term, posts, before AS posts_before,
       {half_up_decimal('(rise * 100)', 'den', 2, 5)} AS rise_points
FROM k WHERE rk <= 10"""

STANDOUT_POSTS_SQL = f"""WITH {STAGED_CTE},
days AS (SELECT DISTINCT channel_name, message_date_day AS d FROM stg),
usual AS (
  SELECT days.channel_name, days.d, median(stg.view_count) AS usual_views
  FROM days JOIN stg ON stg.channel_name = days.channel_name AND stg.message_date_day BETWEEN days.d - 30 AND days.d - 1
  GROUP BY 1, 2)
SELECT message_id, channel_name, message_date, view_count, usual_views,
       {half_up_double('(2 * view_count)', 'CAST(2 * usual_views AS BIGINT)', 1)} AS ratio
FROM stg JOIN usual USING (channel_name)
WHERE usual.d = stg.message_date_day AND usual_views > 0 AND view_count >= 5 * usual_views"""

COPIED_POSTS_SQL = f"""WITH {STAGED_CTE},
f AS (
  SELECT regexp_replace(lower(message_text), '[ \\t\\r\\n]', '', 'g') AS txt, channel_name, min(message_date) AS first_at
  FROM stg WHERE has_text GROUP BY 1, 2 HAVING txt <> ''),
s AS (SELECT txt, arg_min(channel_name, (first_at, channel_name)) AS source, min(first_at) AS source_at FROM f GROUP BY txt),
n AS (SELECT channel_name, count(*) AS texts FROM f GROUP BY 1)
SELECT source AS source_channel, channel_name AS copying_channel, count(*) AS copied_texts,
       {pct('count(*)', 'any_value(texts)')} AS copied_pct,
       avg((epoch_us(first_at) - epoch_us(source_at)) / 3600000000.0) AS mean_delay_hours
FROM f JOIN s USING (txt) JOIN n USING (channel_name) WHERE channel_name <> source GROUP BY 1, 2"""

# The pattern has no look-around, so characters that may stand between two prices are doubled first.
PRODUCT_PRICES_SQL = f"""WITH {STAGED_CTE},
p AS (
  SELECT channel_name, {_DISTINCT_TERMS} AS terms, list_distinct(list_transform(regexp_extract_all(
    regexp_replace(message_text, '([^A-Za-z0-9,.])', '\\1\\1', 'g'),
    '(?:^|[^A-Za-z0-9,.])([0-9]+(?:,[0-9]+)*(?:\\.[0-9]+)?)[ \\t\\n\\v\\f\\r]*(?i:birr|etb)(?:$|[^A-Za-z0-9])', 1),
    lambda x: CAST(replace(x, ',', '') AS DOUBLE))) AS prices
  FROM stg WHERE has_text),
o AS (SELECT channel_name, prices[1] AS price, unnest(terms) AS term FROM p WHERE len(prices) = 1)
SELECT term, channel_name, count(*) AS posts, min(price) AS min_price, median(price) AS median_price, max(price) AS max_price
FROM o WHERE term <> 'birr' AND NOT regexp_matches(term, '[0-9]') GROUP BY 1, 2"""

_COPIED_FIELDS = "from_id has_photo image_local_path media_type message_date message_text reply_to_msg_id".split()


def _field_values(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT channel_name, message_id, '{name}' AS field, CAST({name} AS VARCHAR) AS value FROM {table}"
        for name in _COPIED_FIELDS)


RECONCILE_RAW_MESSAGES_SQL = f"""WITH flat AS ({FLATTEN_MESSAGES_SQL}),
r AS (SELECT * REPLACE ({_CLEAN_NAME} AS channel_name) FROM raw_messages
      WHERE message_id IS NOT NULL AND trim(channel_name, ' ') <> ''),
l AS (SELECT * REPLACE ({_CLEAN_NAME} AS channel_name) FROM flat
      WHERE message_id IS NOT NULL AND trim(channel_name, ' ') <> ''),
d AS (({_field_values('r')}) EXCEPT ({_field_values('l')})),
df AS (SELECT channel_name, message_id, list_sort(list(DISTINCT field)) AS fields FROM d GROUP BY 1, 2),
rn AS (SELECT channel_name, message_id, count(*) AS n FROM r GROUP BY 1, 2),
ln AS (SELECT channel_name, message_id, count(*) AS n FROM l GROUP BY 1, 2),
a AS (SELECT channel_name, message_id, COALESCE(rn.n, 0) AS raw_rows, COALESCE(ln.n, 0) AS lake_records
      FROM rn FULL JOIN ln USING (channel_name, message_id))
SELECT channel_name, message_id,
       CASE WHEN raw_rows = 0 THEN 'not_loaded' WHEN lake_records = 0 THEN 'not_in_lake' ELSE 'differs' END AS status,
       CASE WHEN raw_rows > 0 AND lake_records > 0 THEN fields ELSE [] END AS fields, raw_rows, lake_records
FROM a LEFT JOIN df USING (channel_name, message_id)
WHERE raw_rows = 0 OR lake_records = 0 OR fields IS NOT NULL"""

DETECTOR_DRIFT_SQL = """WITH h AS (
  SELECT image_path, CAST(date_trunc('month', run_at AT TIME ZONE 'UTC') AS DATE) AS month, run_id,
         model_name = 'yolov8n.pt' AS a, lower(trim(detected_class, ' ')) AS c, confidence
  FROM detector_history WHERE model_name IN ('yolov8n.pt', 'yolov8s.pt') AND threshold = 0.25),
ran AS (SELECT image_path, month FROM h GROUP BY 1, 2 HAVING count(DISTINCT a) = 2),
best AS (SELECT image_path, month, a, c, run_id, max(confidence) AS s FROM h WHERE c <> 'no_detection' GROUP BY ALL),
sa AS (SELECT image_path, month, c, avg(s) AS s FROM best WHERE a GROUP BY ALL),
sb AS (SELECT image_path, month, c, avg(s) AS s FROM best WHERE NOT a GROUP BY ALL),
pairs AS (SELECT image_path, month, sa.s AS x, sb.s AS y FROM sa FULL JOIN sb USING (image_path, month, c)),
m AS (
  SELECT image_path, month, count(x + y) AS common_classes, count(x) - count(x + y) AS only_a,
         count(y) - count(x + y) AS only_b, avg(y - x) AS shift
  FROM ran LEFT JOIN pairs USING (image_path, month) GROUP BY 1, 2)
SELECT image_path, month, common_classes, only_a, only_b, round(shift, 6) AS mean_shift,
       round(shift - (SELECT arg_max(o.shift, o.month) FROM m o
                      WHERE o.image_path = m.image_path AND o.month < m.month AND o.shift IS NOT NULL), 6) AS drift
FROM m"""
