"""Tables in and out: declared schemas and a lazy reader, typed loading with
quarantine, view publishing, BI export, refresh and the monthly upsert."""
