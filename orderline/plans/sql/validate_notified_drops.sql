SELECT notice_id, record_no, heard.object_key, drop_id,
       coalesce(ok, false) AS ok,
       coalesce(message, 'S3 error: no such key') AS message
FROM ($announcements) AS heard
LEFT JOIN ($drop_verdicts) AS judged
       ON judged.object_key = heard.object_key AND dropped_at <= sent_at
WHERE heard.bucket = 'landing'
  AND regexp_full_match(heard.object_key, '[^/]+/dt=[0-9]{4}-[0-9]{2}-[0-9]{2}/orders_[0-9]{8}\.csv')
QUALIFY row_number() OVER (
    PARTITION BY notice_id, record_no ORDER BY dropped_at DESC, drop_id DESC
) = 1
