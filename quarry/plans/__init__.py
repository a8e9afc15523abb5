"""End-to-end jobs. Each public function takes ``(spark, data_dir)``, reads the
input tables it needs from ``data_dir`` and returns its result as a DataFrame.
Jobs that produce files write them into fresh folders under the session's
shared working folder (see ``quarry.session``)."""
