"""Retail sales: cleaning, line ids, percentage cuts, star and wide tables, rollups, questions, exports."""
