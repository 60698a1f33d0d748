SELECT $curated_columns, arrived_at FROM ($raw_rows) WHERE dt IS NOT NULL
