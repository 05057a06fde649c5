"""Composed jobs.  Each ``*_job(spark, folder)`` reads the tables of an
archive folder and returns its result: the report (``report``), field
extraction (``extraction``), element-table ingest (``ingest``), XML folder
ingest (``folders``), publishing and merging (``publish``), analyses
(``analytics``) and descriptor suggestion (``indexing``)."""
