-- uses: load_transactions
-- Stored sale times as nanoseconds since 1970-01-01, and the microsecond time they read back as.
SELECT invoice_id, line, epoch_ns(transaction_time) AS nanos, transaction_time FROM load_transactions
