SELECT asset_id, predicted_probability, risk_tier AS old_tier,
       CASE WHEN predicted_probability >= 0.50 THEN 'Critical'
            WHEN predicted_probability >= 0.25 THEN 'High'
            WHEN predicted_probability >= 0.10 THEN 'Medium' ELSE 'Low' END AS new_tier,
       old_tier IS DISTINCT FROM new_tier AS changed
FROM fleet_failure_scores
