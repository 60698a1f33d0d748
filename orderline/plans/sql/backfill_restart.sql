SELECT $curated_columns FROM ($master_rows) WHERE dt >= DATE '2015-01-02'
