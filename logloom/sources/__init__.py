"""Readers and writers: parquet tables, text/CSV/JSON files, JDBC databases, the session catalog and
wide-column cell tables."""
