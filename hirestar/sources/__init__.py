"""Where the library reads and writes data: Parquet, CSV, stored tables and the SQL catalog."""
