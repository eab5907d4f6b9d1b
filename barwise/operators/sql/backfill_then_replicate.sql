SELECT * FROM range_backfill_load
