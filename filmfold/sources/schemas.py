"""The declared schema of every input table."""

LINES_SCHEMA = "raw_line STRING"

INPUT_SCHEMAS = {
    "movie_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "vote_feed": (
        "vote_id BIGINT, user_id BIGINT, movie_id STRING, rating INT, "
        "rated_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
    ),
    "movie_edits": "edit_id BIGINT, edited_at TIMESTAMP_NTZ, edit_kind STRING, raw_line STRING",
    "search_log": "search_id BIGINT, searched_at TIMESTAMP_NTZ, user_id BIGINT, search_text STRING",
    "search_requests": "request_id BIGINT, requested_at TIMESTAMP_NTZ, search_text STRING",
    "recommend_requests": (
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, year_text STRING, rating_text STRING, "
        "genre STRING, words STRING, k_text STRING"
    ),
    "predict_requests": (
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, title STRING, genres STRING"
    ),
}
