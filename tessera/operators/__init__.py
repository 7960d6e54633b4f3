"""Reusable DataFrame operators: positions, words, readings, joins, linear algebra, profiles, user map/reduce."""
