"""Sources: landing tables, delivery files (CSV and JSON) and the watermark ledger."""
