-- uses: L
SELECT l.row_seq, l.txn_id, r.due_date AS due_text
FROM L l JOIN ledger_rows r ON r.src_file = l.src_file AND r.line_no = l.line_no
WHERE r.due_date IS NOT NULL
  AND r.due_date NOT IN ('', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL',
                         'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND',
                         '1.#QNAN', '-1.#QNAN', 'Not Applicable')
  AND l.due_date IS NULL
