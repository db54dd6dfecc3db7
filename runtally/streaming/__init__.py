"""Structured Streaming: keyed running totals and other tables kept up to date as files land."""
