"""Readers for the landing folder, the lake, master data and the ledger."""
