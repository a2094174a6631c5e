SELECT b.* FROM bars b
WHERE b.batch_id IN (SELECT batch_id FROM feed_batches)
  AND b.batch_id NOT IN (SELECT replaces_batch_id FROM feed_batches WHERE replaces_batch_id IS NOT NULL)
