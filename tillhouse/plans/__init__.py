"""Warehouse jobs composed from the operators: loads, reports, audits, star schema."""
