"""Sinks: labelled text lines into (hourly) folders."""

from runtally.sinks.text import commit_outputs, publish, read_written_lines, write_lines

__all__ = ["commit_outputs", "publish", "read_written_lines", "write_lines"]
