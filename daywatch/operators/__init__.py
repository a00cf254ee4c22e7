"""Lazy DataFrame operators: scoping, scoring, reports and their variants."""
