"""lotline: DataFrame jobs for manufacturing measurement ingestion on Spark.

The package turns decoded spreadsheets, CSV exports and sensor readings into
clean typed tables, joins lot master data, downsamples time series and
publishes CSV batches and XML result documents, in batch or incrementally.

Subpackages:
  functions  - scalar Column expressions (trimming, numbers, times, ids)
  sources    - table loading, file catalogs, workbook and CSV decoding
  operators  - DataFrame -> DataFrame operators (sheets, reshape, validate,
               enrich, aggregate, text)
  sinks      - CSV batches, result and pointer documents, named files
  plans      - the ingestion jobs, composed from the operators
  streaming  - Structured Streaming versions of the ingestion jobs
"""

__version__ = "0.1.0"
