SELECT rule_violated, count(*) AS violation_count, max(quarantined_at) AS last_seen
FROM dq_quarantine
GROUP BY ALL
