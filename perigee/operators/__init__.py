"""DataFrame-to-DataFrame operators over feed pages, raw rows and versioned rows."""
