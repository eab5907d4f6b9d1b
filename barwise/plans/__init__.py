"""Jobs: functions of (spark, tables_dir) that read the raw tables and run operators.

Each job builds one lazy plan from the raw tables in `tables_dir`, so
Catalyst prunes columns and pushes filters down to the Parquet scans.  Jobs
that must leave a table behind (marts, loads, snapshots) write it under
`out_dir`, which defaults to a fresh folder in the cluster's shared
checkpoint folder, and return what they read back.
"""
