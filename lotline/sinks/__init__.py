"""CSV batches, result and pointer documents, named files and ledgers."""
