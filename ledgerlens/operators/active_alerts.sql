-- uses: alert_feed
SELECT * FROM alert_feed WHERE tier IN ('critical', 'warning')
