"""Required schemas for the input tables. All timestamps are UTC, stored without a time zone."""

POSTS_SCHEMA = (
    "post_id bigint, user_id bigint, content string, created_at timestamp_ntz"
)

INTERACTIONS_SCHEMA = (
    "interaction_id bigint, post_id bigint, user_id bigint, kind string, ts timestamp_ntz, "
    "collected_at timestamp_ntz"
)

COUNTER_READINGS_SCHEMA = "reading_id bigint, post_id bigint, likes bigint, comments bigint, read_at timestamp_ntz"

POST_REVISIONS_SCHEMA = (
    "revision_id bigint, post_id bigint, user_id bigint, content string, "
    "created_at timestamp_ntz, deleted boolean, revised_at timestamp_ntz"
)

FEED_LINES_SCHEMA = "line_id bigint, file_name string, payload string"

SCHEMAS_BY_TABLE = {
    "posts": POSTS_SCHEMA,
    "new_posts": POSTS_SCHEMA,
    "interactions": INTERACTIONS_SCHEMA,
    "counter_readings": COUNTER_READINGS_SCHEMA,
    "post_revisions": POST_REVISIONS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
}
