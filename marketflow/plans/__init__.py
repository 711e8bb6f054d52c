"""Jobs of (spark, data_folder): reads, loads, exports, the Parquet table store and expected-result SQL."""
