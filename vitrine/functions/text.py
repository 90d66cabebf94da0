"""Text cleaning, document flattening and term extraction.

``clean_text`` is a pure column expression. Flattening walks a JSON document in the order
of its text and prints numbers the way Python does, which no built-in JSON function
preserves, so it runs as a small per-document helper inside an Arrow UDF.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitrine.functions.shipping import ship_by_value

# Separator between flattened path="value" pairs (and between array elements).
SEPARATOR = ";;;;;"
# Documents that a task flattens before it packs their texts again.
DOCUMENTS_AT_ONCE = 256

# A run of white space: Unicode white space plus the four separator controls U+001C..U+001F.
WHITESPACE_RUN_JAVA = r"(?U)[\s\x{1c}-\x{1f}]+"
# A markup tag: '<', at least one character other than '>', then '>'.
TAG_PATTERN = r"<[^>]+>"
# A search term: letters, digits and '_' runs, joined by single '.' or "'" characters.
TERM_PATTERN = r"[\p{L}\p{N}_]+(?:[.'][\p{L}\p{N}_]+)*"

ship_by_value(__name__)

_WHITESPACE_RUN_PY = re.compile(r"[\s\x1c-\x1f]+")
_TAG_PY = re.compile(TAG_PATTERN)


def clean_text(text: Column) -> Column:
    """Escape double quotes, collapse white-space runs, delete tags, then trim."""
    escaped = F.replace(text, F.lit('"'), F.lit('\\"'))
    collapsed = F.regexp_replace(escaped, WHITESPACE_RUN_JAVA, " ")
    return F.trim(F.regexp_replace(collapsed, TAG_PATTERN, ""))


def clean_value(text: str) -> str:
    """The same cleaning as ``clean_text`` for one Python string."""
    spaced = _WHITESPACE_RUN_PY.sub(" ", text)
    return _TAG_PY.sub("", spaced.replace('"', '\\"')).strip(" ")


def _not_json(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _leaves(node: dict, above: str = ""):
    """(path, value) of everything in an object that isn't an object itself, last keys first."""
    for key in reversed(node):
        if isinstance(node[key], dict):
            yield from _leaves(node[key], f"{above}{key}.")
        else:
            yield above + key, node[key]


def _printed(value) -> str:
    """A leaf as text: nothing for null, the truthy elements of an array, Python's form otherwise."""
    if isinstance(value, list):
        return SEPARATOR.join(str(element) for element in value if element)
    return "" if value is None else str(value)


def flatten_document(text: str | None) -> str:
    """A JSON document as ``path="value"`` pairs joined by the separator.

    Objects are visited depth-first with their keys in reverse text order; values are cleaned and
    empty ones dropped. Null, malformed or non-object input gives '', and so does a document nested
    too deeply to parse. Half of a surrogate pair, which no text can hold, becomes '?'.
    """
    try:
        document = json.loads(text or "null", parse_constant=_not_json)
        leaves = list(_leaves(document)) if isinstance(document, dict) else []
    except (ValueError, RecursionError):
        return ""
    cleaned = ((path, clean_value(_printed(value))) for path, value in leaves)
    flat = SEPARATOR.join(f'{path}="{value}"' for path, value in cleaned if value)
    return flat.encode("utf-8", "replace").decode()


def _flatten_batch(texts: pa.Array) -> pa.Array:
    """Flattened documents; only a slice of them at a time is held as Python strings."""
    return pa.concat_arrays([pa.array([flatten_document(t) for t in texts.slice(at, DOCUMENTS_AT_ONCE).to_pylist()], pa.string())
                             for at in range(0, max(len(texts), 1), DOCUMENTS_AT_ONCE)])


def flatten_properties(document: Column) -> Column:
    """Flattened text of a JSON document column (Arrow-batched)."""
    return F.arrow_udf(_flatten_batch, StringType())(document)


def property_tokens(flat: Column) -> Column:
    """Tokens the embedding model sees: the flat text split on every separator, empties kept."""
    return F.split(flat, re.escape(SEPARATOR), -1)


def terms(text: Column) -> Column:
    """Search terms of a text, lower-cased, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)
