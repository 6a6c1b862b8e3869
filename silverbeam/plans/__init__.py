"""End-to-end jobs and reports. Functions named ``*_job`` take
``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet table per name."""
