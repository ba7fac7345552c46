SELECT md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [
           review_id, order_id, review_score::TEXT, review_creation_date::TEXT, review_answer_timestamp::TEXT
       ]], '-')) AS order_review_sk,
       * EXCLUDE (review_comment_title, review_comment_message)
FROM raw_order_reviews
