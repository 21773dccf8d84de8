"""Run profiles, the daily scoring run with its run log, and ready-to-run reports over Parquet folders."""
