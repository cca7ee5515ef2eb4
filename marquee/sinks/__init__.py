"""Writers: appends, guarded appends, idempotent merges, versioned upserts and
report workbooks. Writers never delete: each write lands in a fresh folder or
as new part files, and a small marker file records what is committed."""
