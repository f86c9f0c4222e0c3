"""Reading inputs with declared schemas (Parquet, JDBC), cleaning loads, and publishing job outputs."""
