"""End-to-end queries and jobs. Each query takes ``(spark, data_dir)``,
reads the named tables under ``data_dir`` and returns a DataFrame."""
