"""Readable lines of an HTML page."""

from __future__ import annotations

import re
from html import unescape

# Each alternative runs to its end mark or to the end of the page, so no part is scanned twice.
_HIDDEN = re.compile(r"<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)", re.I | re.S)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|head|"
                    r"header|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>", re.I)
_TAG = re.compile(r"<[!/?a-z][^<>]*>", re.I)


def text_lines(page: str) -> list[str]:
    """Text of each block of a page, white space folded, empty blocks left out."""
    marked = _TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub("", page).replace("\n", " ")))
    return [line for line in (" ".join(x.split()) for x in unescape(marked).split("\n")) if line]
