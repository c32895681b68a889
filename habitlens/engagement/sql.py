"""DuckDB reference queries that the tests use to validate the Spark engagement results."""

FLAT_POSTS = r"""
WITH listed AS (
    SELECT page_id, json_extract(if(json_valid(body), body, NULL), '$.response.items[*]') AS items
    FROM post_pages
), entries AS (
    SELECT page_id, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM listed
)
SELECT page_id, item_no, (item ->> '$.id')::BIGINT AS post_id,
       make_timestamp((item ->> '$.date')::BIGINT * 1000000) AS posted_at,
       item ->> '$.text' AS text, length(text)::INT AS text_length,
       regexp_extract_all(coalesce(text, ''), '#[\p{L}\p{N}_]+') AS tags,
       (item ->> '$.views.count')::BIGINT AS views, (item ->> '$.likes.count')::BIGINT AS likes,
       (item ->> '$.comments.count')::BIGINT AS comments
FROM entries
"""

_TAGS = f"SELECT lower(unnest(tags)) AS tag, views, likes, comments FROM ({FLAT_POSTS})"

TOP_TAGS = f"""
WITH used AS ({_TAGS}), segmented AS (
    SELECT 'all' AS segment, tag FROM used
    UNION ALL SELECT 'liked', tag FROM used WHERE likes > 100
    UNION ALL SELECT 'commented', tag FROM used WHERE comments > 3
)
SELECT segment, row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, tag)::INT AS rank,
       tag, count(*) AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY segment) AS share
FROM segmented GROUP BY segment, tag QUALIFY rank <= 10
"""

POST_TAGS_BY_VIEWS = f"""
SELECT row_number() OVER (ORDER BY avg(views) DESC, tag)::INT AS rank, tag,
       count(*) AS occurrences, avg(views) AS mean_views
FROM ({_TAGS}) WHERE views IS NOT NULL GROUP BY tag QUALIFY rank <= 10
"""

POST_MONTHLY_VIEWS = f"""
SELECT date_trunc('month', posted_at)::DATE AS month, strftime(posted_at, '%Y-%b') AS month_label,
       count(*) AS post_count, avg(views) AS mean_views
FROM ({FLAT_POSTS}) WHERE posted_at IS NOT NULL GROUP BY ALL
"""

POST_VIEWS_BY_DAYPART = f"""
WITH parts(daypart, first_hour, last_hour) AS (
    VALUES ('night', 0, 6), ('morning', 7, 12), ('afternoon', 13, 18), ('evening', 19, 23)
)
SELECT daypart, count(posted_at) AS post_count, coalesce(avg(views), 0) AS mean_views,
       100 * mean_views / nullif(sum(mean_views) OVER (), 0) AS share_pct
FROM parts LEFT JOIN ({FLAT_POSTS}) ON hour(posted_at) BETWEEN first_hour AND last_hour
GROUP BY daypart
"""

POST_VIEWS_BY_LENGTH = f"""
SELECT text_length // 100 * 100 AS min_length, count(*) AS post_count, avg(views) AS mean_views
FROM ({FLAT_POSTS}) WHERE text IS NOT NULL GROUP BY ALL
"""

LATEST_POSTS = f"""
SELECT post_id, fetched_at, posted_at, views, likes, comments,
       count(*) OVER (PARTITION BY post_id) AS times_seen
FROM ({FLAT_POSTS}) JOIN post_pages USING (page_id)
WHERE post_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id
                           ORDER BY fetched_at DESC, page_id DESC, item_no DESC) = 1
"""
