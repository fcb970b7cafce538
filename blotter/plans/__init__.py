"""Named jobs: each takes ``(spark, data_dir)``, reads the incident tables in
``data_dir`` and returns its result as a DataFrame."""
