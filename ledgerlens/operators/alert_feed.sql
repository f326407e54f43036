-- uses: alert_overdue, alert_upcoming, alert_missing_receipts, alert_approval_backlog, alert_budget_pace, alert_chronic_late, alert_concentration, alert_diversity_strength, alert_diversity_gap
WITH fired AS (
    SELECT * FROM alert_overdue
    UNION ALL SELECT * FROM alert_upcoming
    UNION ALL SELECT * FROM alert_missing_receipts
    UNION ALL SELECT * FROM alert_approval_backlog
    UNION ALL SELECT * FROM alert_budget_pace
    UNION ALL SELECT * FROM alert_chronic_late
    UNION ALL SELECT * FROM alert_concentration
    UNION ALL SELECT * FROM alert_diversity_strength
    UNION ALL SELECT * FROM alert_diversity_gap
), ranked AS (
    SELECT f.rule_id, f.rule_order, f.tier,
           CAST(coalesce(t.tier_rank, f.tier_rank) AS INTEGER) AS tier_rank,
           f.title, f.detail, f.n, f.amount, f.value, f.value2, f.subjects
    FROM fired f LEFT JOIN alert_tiers t ON t.tier = f.tier
)
SELECT *, CAST(row_number() OVER (ORDER BY tier_rank, rule_order) AS INTEGER) AS position
FROM ranked
