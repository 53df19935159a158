"""Text writers for the jobs' outputs."""

from quern.sinks.text import write_lines

__all__ = ["write_lines"]
