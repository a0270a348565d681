"""Whole reports and jobs. Each public job takes ``(spark, source_dir)``, reads the named parquet
tables it needs from ``source_dir`` and returns a DataFrame. The ``*_SQL`` constants beside them
state the same results in DuckDB SQL over tables registered under their own names; the tests
compare the two."""
