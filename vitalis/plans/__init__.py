"""Report jobs. Each public function named after a report takes
``(spark, data_dir)``, reads the raw tables found in ``data_dir`` and
returns the report as a DataFrame."""
