"""Spark-native processing of biomedical citation archives.

The library turns citation XML (plain or gzipped files, or raw elements already
held in a table) into staged citation records, resolves revisions and shared
DOIs deterministically, and reports which papers lack an abstract, a title,
subject descriptors or a publication year.

Layout:

* ``citeflow.functions``  Column expressions: field extraction, presence flags,
  text normalisation and validation rules.
* ``citeflow.operators``  DataFrame -> DataFrame operators: ranking and
  deduplication, quality checks, aggregates, clustering, similarity, sketches
  and the descriptor suggestion model.
* ``citeflow.sources``    Readers and writers: XML files, element tables, the
  staged Parquet folder, the input listing, Parquet and JDBC sinks.
* ``citeflow.plans``      Composed jobs that read a folder of tables and return
  a result DataFrame (report, ingest, analytics).
* ``citeflow.streaming``  Structured Streaming variants of ingest, arrival
  counting and latest-revision maintenance.
"""

__version__ = "0.1.0"
