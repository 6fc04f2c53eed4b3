"""Query plans over the typed tables: raw views, joins, reports."""
