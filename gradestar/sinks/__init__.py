"""Output sinks: published Parquet tables, the catalog and relational databases."""
