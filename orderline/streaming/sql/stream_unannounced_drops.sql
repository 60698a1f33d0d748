SELECT drop_id, bucket, object_key, dropped_at
FROM raw_drops AS drops
WHERE NOT EXISTS (
    FROM ($announcements) AS heard
    WHERE heard.bucket = drops.bucket AND heard.object_key = drops.object_key
      AND sent_at BETWEEN dropped_at AND dropped_at + INTERVAL 30 MINUTE
)
