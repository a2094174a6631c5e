WITH actual AS (SELECT batch_id, count(*) AS n FROM bars GROUP BY batch_id),
retired AS (SELECT DISTINCT replaces_batch_id AS batch_id FROM feed_batches WHERE replaces_batch_id IS NOT NULL)
SELECT f.batch_id, f.feed, f.status, f.declared_rows, coalesce(a.n, 0) AS actual_rows,
       f.declared_rows IS NULL OR f.declared_rows <> coalesce(a.n, 0) AS row_mismatch,
       r.batch_id IS NOT NULL AS superseded
FROM feed_batches f LEFT JOIN actual a ON f.batch_id = a.batch_id LEFT JOIN retired r ON f.batch_id = r.batch_id
