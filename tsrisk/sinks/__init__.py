"""Writers for tables, JSON documents, text logs and state persisted between runs."""
