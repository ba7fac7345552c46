-- uses: current_lines, current_reviews
SELECT DISTINCT seller_id, review_id, order_id, review_score, review_answer_timestamp
FROM (SELECT DISTINCT order_id, seller_id FROM current_lines) JOIN current_reviews USING (order_id)
WHERE review_score BETWEEN 1 AND 5
