-- uses: load_transactions, transactions_survivors
-- Dated sales of each day by when the file that brought them arrived.
SELECT sale_date, count(*) FILTER (arrival <= sale_date) AS facts_on_time,
       count(*) FILTER (arrival > sale_date) AS facts_late,
       count(DISTINCT arrival) AS runs, max(arrival) AS last_run
FROM (SELECT CAST(s.transaction_time AS DATE) AS sale_date,
             CAST(strptime(regexp_extract(s.feed_file, '[0-9]{8}'), '%Y%m%d') AS DATE) AS arrival
      FROM transactions_survivors s SEMI JOIN load_transactions USING (invoice_id, line)
      WHERE s.transaction_time IS NOT NULL)
GROUP BY sale_date
