"""End-to-end jobs.  Each public function takes ``(spark, data_dir)``, reads the
raw tables of ``data_dir`` and returns the job's result DataFrame."""
