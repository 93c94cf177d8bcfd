"""DataFrame -> DataFrame operators: curation, keys, merges, SCD2 and facts."""
