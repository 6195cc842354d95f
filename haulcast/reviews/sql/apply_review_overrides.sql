SELECT DISTINCT ON (history.asset_id, snapshot_date)
       history.asset_id, snapshot_date, failure_within_30d, review_id,
       coalesce(reviewer_override_class, failure_within_30d) AS training_label,
       training_label IS DISTINCT FROM failure_within_30d AS label_changed
FROM fleet_health AS history
LEFT JOIN human_review_feedback AS review
  ON review.asset_id = history.asset_id AND reviewer_override_class IN (0, 1)
 AND make_timestamp(epoch_us(reviewed_at))::DATE - snapshot_date BETWEEN 0 AND 29
ORDER BY history.asset_id, snapshot_date, reviewed_at DESC, review_id DESC
