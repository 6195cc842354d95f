SELECT (row_number() OVER (
           ORDER BY checked_at DESC NULLS LAST, feature_name NULLS LAST, check_id DESC
       ))::INT AS list_position,
       * EXCLUDE (check_id)
FROM feature_drift_log
QUALIFY list_position <= 10
