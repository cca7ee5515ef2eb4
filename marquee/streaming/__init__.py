"""Structured Streaming jobs: files landing in folders become typed tables,
upserted state and continuously updated totals. Progress lives in each query's
checkpoint folder, so a stopped query restarts where it left off."""
