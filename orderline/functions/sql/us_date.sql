-- The date that `text` spells as M/D/YYYY.
CASE WHEN regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND text NOT LIKE '%0000'
     THEN try_strptime(text, '%m/%d/%Y')::DATE END
