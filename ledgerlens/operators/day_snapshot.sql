-- uses: month_overview
SELECT *,
       '$' || format('{:,.2f}', revenue) AS revenue_text,
       '$' || format('{:,.2f}', amount_spent) AS spent_text,
       '$' || format('{:,.2f}', budget_remaining) AS balance_text,
       CASE WHEN revenue_delta IS NULL THEN NULL
            ELSE '$' || CASE WHEN revenue_delta >= 0 THEN '+' ELSE '' END
                 || format('{:,.2f}', revenue_delta) END AS revenue_delta_text,
       CASE WHEN spent_delta IS NULL THEN NULL
            ELSE '$' || CASE WHEN spent_delta >= 0 THEN '+' ELSE '' END
                 || format('{:,.2f}', spent_delta) END AS spent_delta_text,
       CASE WHEN budget_delta IS NULL THEN NULL
            ELSE '$' || CASE WHEN budget_delta >= 0 THEN '+' ELSE '' END
                 || format('{:,.2f}', budget_delta) END AS budget_delta_text
FROM month_overview
WHERE day = 1
