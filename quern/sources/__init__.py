"""Readers: line tables and raw text in, typed rows and rejected lines out.

Every reader works on the *line table* shape ``(path, line_no, line)``:
``path`` is the file's path relative to the data set's root, ``line_no`` is
1-based within the file and ``line`` is the text without its newline.
``read_line_table`` loads a stored line table; ``read_text_lines`` builds one
from raw text files. Each format module classifies every line (blank,
header, accepted or rejected with a reason), so that the accepted rows, the
rejects and the audit all come from one expression.
"""

from quern.sources.lines import LINE_SCHEMA, read_line_table, read_text_lines

__all__ = ["LINE_SCHEMA", "read_line_table", "read_text_lines"]
