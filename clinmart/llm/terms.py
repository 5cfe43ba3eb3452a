"""Plain terms of texts: runs of letters, digits and characters beyond ASCII, in lower case."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from clinmart.llm.words import text_bytes

# Only A-Z change their case; every other ASCII character but letters and digits parts terms.
_PLAIN = np.full(256, 0x20, np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _PLAIN[_first : _last + 1] = np.arange(_first, _last + 1)
_PLAIN[0x41:0x5B] = np.arange(0x61, 0x7B)


def plain_terms(texts: pa.Array) -> pa.Array:
    """The same texts with A-Z in lower case and a space for each character that parts terms; null becomes empty."""
    data, bounds = text_bytes(texts)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(_PLAIN[data]))
