"""Domain jobs and reports. Each public job takes ``(spark, data_dir, **parameters)``."""
