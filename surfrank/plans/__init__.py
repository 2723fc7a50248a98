"""Named jobs over a folder of workload tables; each takes (spark, data_dir)."""
