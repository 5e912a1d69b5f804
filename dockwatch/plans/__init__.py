"""Whole jobs over a warehouse: weather and station ETL runs, marts, replay, audit and
backfill, plus runners that execute each query over a folder of tables."""
