"""End-to-end jobs. Each takes ``(spark, root)``, where ``root`` is the folder of
source tables, reads them with declared schemas, and returns its result as a
DataFrame; jobs whose purpose is a saved table write it under the shared
checkpoint folder and return what they wrote."""
