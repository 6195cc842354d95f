SELECT risk_tier, count(*) AS asset_count,
       round(((sum(predicted_probability) * 1000000)::HUGEINT
              // count(predicted_probability))::DECIMAL(30, 0) * 0.000001, 5)::DECIMAL(6, 5)
           AS avg_probability,
       TIMESTAMPTZ '2026-09-01 12:00:00+00' AS logged_at
FROM fleet_failure_scores
GROUP BY ALL
