"""Idempotent workflows that keep stored tables up to date. Each works with any table spec."""
