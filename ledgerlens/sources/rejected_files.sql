WITH hdr AS (
    SELECT src_file,
           string_split(CASE WHEN starts_with(header_line, chr(65279))
                             THEN substr(header_line, 2) ELSE header_line END, ',') AS names
    FROM ledger_files
), req AS (
    SELECT * FROM (VALUES
        (1, 'Transaction ID'), (2, 'Date'), (3, 'Year'), (4, 'Month'), (5, 'Day'),
        (6, 'Revenue'), (7, 'Amount Spent'), (8, 'Monthly Budget'),
        (9, 'Monthly Budget Remaining'), (10, 'Vendor Name'),
        (11, 'Vendor Ownership Classification'), (12, 'DMV Local Vendor'),
        (13, 'Payment Due Date'), (14, 'Payment Status'), (15, 'On-Time Payment'),
        (16, 'Days to Pay'), (17, 'Categorization Status'), (18, 'Receipt Attached'),
        (19, 'Approval Status'), (20, 'Approver'), (21, 'Automation Status'),
        (22, 'Review Required'), (23, 'Category Anomaly Flag'), (24, 'Large Expense Flag'),
        (25, 'Budget Alert'), (26, 'Duplicate Flag'), (27, 'Fair Operations Note')
    ) AS t(pos, header)
), missing AS (
    SELECT h.src_file, string_agg(r.header, ', ' ORDER BY r.pos) AS missing
    FROM hdr h JOIN req r ON NOT list_contains(h.names, r.header)
    GROUP BY h.src_file
), counts AS (
    SELECT src_file, count(*) AS n FROM ledger_rows GROUP BY src_file
)
SELECT m.src_file, m.missing, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM missing m LEFT JOIN counts c USING (src_file)
