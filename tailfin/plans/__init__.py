"""Resumable multi-stage pipelines, from scraped rows to airline segments."""
