-- The records of `text`, each a list of its fields, which `separator` parts.
[[replace(regexp_extract(field, '\A"((?:[^"]|"")*)', 1), '""', '"')
      || regexp_replace(field, '\A"(?:[^"]|"")*"?', '')
  FOR field IN regexp_extract_all(
      separator || record, replace(',((?:"(?:[^"]|"")*"?)?[^,]*)', ',', separator), 1)]
 FOR record IN [
     regexp_replace(ended, '\r?\n\z', '')
     FOR ended IN regexp_extract_all(text, replace(
         '(?:"(?:[^"]|"")*"?)?[^,\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*)*\n?', ',', separator))]
 IF record <> '']
