-- uses: load_transactions
-- Invoices whose stated total (when all lines agree on it) differs from the sum of line totals.
SELECT invoice_id, line_count, lines_total, invoice_total,
       CAST(invoice_total - lines_total AS DECIMAL(23,2)) AS difference
FROM (
  SELECT invoice_id, count(*) AS line_count, CAST(sum(line_total) AS DECIMAL(22,2)) AS lines_total,
         CASE WHEN count(invoice_total) = count(*) AND min(invoice_total) = max(invoice_total)
              THEN min(invoice_total) END AS invoice_total
  FROM load_transactions
  GROUP BY invoice_id
) g
WHERE invoice_total IS NULL OR lines_total IS NULL OR invoice_total <> lines_total
