SELECT *, coalesce(bool_or(drift_flag) OVER (), false) AS retrain
FROM (
    SELECT DISTINCT ON (feature_name) feature_name, check_id, checked_at, pct_change, drift_flag
    FROM feature_drift_log
    ORDER BY feature_name, checked_at DESC NULLS LAST, check_id DESC
)
