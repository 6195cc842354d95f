SELECT reviewer_name, count(*) AS review_count, count(DISTINCT asset_id) AS asset_count,
       count(*) FILTER (model_predicted_class IN (0, 1) AND reviewer_override_class IN (0, 1))
           AS decided,
       count(*) FILTER (model_predicted_class = 0 AND reviewer_override_class = 1) AS raised,
       count(*) FILTER (model_predicted_class = 1 AND reviewer_override_class = 0) AS lowered,
       (raised + lowered) / nullif(decided, 0) AS override_rate
FROM human_review_feedback
GROUP BY reviewer_name
