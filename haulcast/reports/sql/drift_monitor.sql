SELECT * EXCLUDE (check_id) FROM feature_drift_log
