-- The date that the number `key` spells as yyyyMMdd.
CASE WHEN key BETWEEN 10000000 AND 99999999 THEN try_strptime(key::VARCHAR, '%Y%m%d')::DATE END
