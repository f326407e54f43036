-- uses: alert_feed
SELECT * FROM alert_feed
