-- uses: fact_sales
-- Pairs of products sold on one invoice, with the invoices of both and of each, and the lift over chance.
SELECT p.product_a, p.product_b, p.baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       CAST(p.baskets AS DOUBLE) * n.baskets / (CAST(a.baskets AS DOUBLE) * b.baskets) AS lift
FROM (SELECT x.product_id AS product_a, y.product_id AS product_b, count(DISTINCT x.invoice_id) AS baskets
      FROM fact_sales x JOIN fact_sales y ON x.invoice_id = y.invoice_id AND x.product_id < y.product_id
      WHERE lower(trim(x.transaction_type)) = 'sale' AND lower(trim(y.transaction_type)) = 'sale'
      GROUP BY ALL) p
JOIN (SELECT product_id, count(DISTINCT invoice_id) AS baskets FROM fact_sales
      WHERE lower(trim(transaction_type)) = 'sale' GROUP BY ALL) a ON a.product_id = p.product_a
JOIN (SELECT product_id, count(DISTINCT invoice_id) AS baskets FROM fact_sales
      WHERE lower(trim(transaction_type)) = 'sale' GROUP BY ALL) b ON b.product_id = p.product_b
CROSS JOIN (SELECT count(DISTINCT invoice_id) AS baskets FROM fact_sales
            WHERE lower(trim(transaction_type)) = 'sale' AND product_id IS NOT NULL) n
