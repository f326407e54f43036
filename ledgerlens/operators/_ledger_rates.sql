-- uses: L
SELECT
    CAST(sum(CASE WHEN vendor_name IS DISTINCT FROM 'Not Applicable'
                   AND ownership IS DISTINCT FROM 'Not Applicable'
                   AND ownership IS DISTINCT FROM 'Not Disclosed'
                  THEN coalesce(amount_spent, 0) ELSE 0 END) AS DOUBLE)
    / NULLIF(CAST(sum(CASE WHEN vendor_name IS DISTINCT FROM 'Not Applicable'
                           THEN coalesce(amount_spent, 0) ELSE 0 END) AS DOUBLE), 0)
    * 100.0 AS diverse_pct,
    CAST(count(*) FILTER (WHERE vendor_name IS DISTINCT FROM 'Not Applicable' AND local_vendor = 'Yes') AS DOUBLE)
    / NULLIF(CAST(count(*) FILTER (WHERE vendor_name IS DISTINCT FROM 'Not Applicable') AS DOUBLE), 0)
    * 100.0 AS local_pct,
    CAST(count(*) FILTER (WHERE payment_status IS DISTINCT FROM 'Not Applicable' AND on_time = 'Yes') AS DOUBLE)
    / NULLIF(CAST(count(*) FILTER (WHERE payment_status IS DISTINCT FROM 'Not Applicable') AS DOUBLE), 0)
    * 100.0 AS on_time_pct,
    avg(CASE WHEN payment_status IS DISTINCT FROM 'Not Applicable' AND on_time = 'No'
             THEN days_to_pay END) AS avg_days,
    CAST(count(*) FILTER (WHERE categorization_status IS DISTINCT FROM 'Not Applicable'
                  AND receipt_attached IS DISTINCT FROM 'Not Applicable'
                  AND receipt_attached = 'Yes') AS DOUBLE)
    / NULLIF(CAST(count(*) FILTER (WHERE categorization_status IS DISTINCT FROM 'Not Applicable'
                           AND receipt_attached IS DISTINCT FROM 'Not Applicable') AS DOUBLE), 0)
    * 100.0 AS receipt_pct,
    CAST(count(*) FILTER (WHERE categorization_status IS DISTINCT FROM 'Not Applicable'
                  AND approval_status = 'Auto-Approved') AS DOUBLE)
    / NULLIF(CAST(count(*) FILTER (WHERE categorization_status IS DISTINCT FROM 'Not Applicable') AS DOUBLE), 0)
    * 100.0 AS auto_approved_pct,
    CAST(count(*) FILTER (WHERE categorization_status IS DISTINCT FROM 'Not Applicable'
                  AND anomaly_flag = 'No' AND budget_alert = 'No' AND duplicate_flag = 'No'
                  AND approval_status IS DISTINCT FROM 'Pending Review') AS DOUBLE)
    / NULLIF(CAST(count(*) FILTER (WHERE categorization_status IS DISTINCT FROM 'Not Applicable') AS DOUBLE), 0)
    * 100.0 AS straight_through_pct,
    CAST(count(*) FILTER (WHERE review_required = 'Yes') AS BIGINT) AS review_n,
    CAST(count(*) FILTER (WHERE duplicate_flag = 'Yes') AS BIGINT) AS duplicate_n,
    CAST(count(DISTINCT CASE WHEN vendor_name <> 'Not Applicable' THEN vendor_name END) AS BIGINT)
        AS vendors_n,
    max(txn_date) AS as_of
FROM L
