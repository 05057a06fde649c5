"""Readers and writers: archive tables (``tables``), element tables
(``elements``), XML files on disk (``xml_files``) and sinks for the staged
folder, Parquet and JDBC (``sinks``)."""
