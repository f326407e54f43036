-- uses: alert_feed
SELECT t.tier, CAST(t.tier_rank AS INTEGER) AS tier_rank,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM alert_tiers t
LEFT JOIN (SELECT tier, count(*) AS n FROM alert_feed GROUP BY tier) c ON c.tier = t.tier
