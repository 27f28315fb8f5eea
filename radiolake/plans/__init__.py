"""End-to-end jobs. Each takes ``(spark, data_dir, ...)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame; export jobs also take an output folder."""
