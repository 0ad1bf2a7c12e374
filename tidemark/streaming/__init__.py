"""Structured Streaming versions of the daily stages: parse pages, monitor requests, merge runs."""
