-- The date that `text` spells as YYYY-MM-DD.
CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text NOT LIKE '0000%'
     THEN try_cast(text AS DATE) END
