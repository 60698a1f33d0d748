SELECT $curated_columns FROM ($raw_rows) WHERE dt IS NOT NULL
