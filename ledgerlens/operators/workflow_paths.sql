-- uses: L
SELECT automation_status, CAST(count(*) AS BIGINT) AS n FROM L
WHERE categorization_status IS DISTINCT FROM 'Not Applicable' AND automation_status IS NOT NULL
GROUP BY automation_status
ORDER BY n DESC, automation_status
