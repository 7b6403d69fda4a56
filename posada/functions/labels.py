"""Field extraction from reservation text blocks.

A block starts with a ``*** Reserva N ***`` header line and continues with
``label: value`` lines. Lines are cut at LF only and a trailing CR is dropped.
A field line starts with the exact label followed by ``:``; its value is the
rest of the line without surrounding spaces and tabs, so it may itself contain
``: ``. When a label repeats, its last line wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from posada.functions.text import trim_blanks

# (?d): only LF ends a line; (?m): ^ and $ work per line.
_HEADER = r"(?d)^\*\*\* Reserva ([0-9]{1,18}) \*\*\*\r?(?:\n|\z)"


def header_id(block: Column | str) -> Column:
    """The ``N`` of a valid ``*** Reserva N ***`` first line as text, else null."""
    block = F.col(block) if isinstance(block, str) else block
    return F.when(block.rlike(_HEADER), F.regexp_extract(block, _HEADER, 1))


def block_lines(block: Column | str) -> Column:
    """The block's lines, cut at LF (a trailing CR stays on each line)."""
    block = F.col(block) if isinstance(block, str) else block
    return F.split(block, "\n", -1)


def label_value_in_lines(lines: Column, label: str) -> Column:
    """The trimmed value of the last ``label`` line among ``lines``, or null."""
    prefix = label + ":"
    last = F.try_element_at(F.filter(lines, lambda line: line.startswith(prefix)), F.lit(-1))
    value = F.regexp_replace(F.substr(last, F.lit(len(prefix) + 1)), r"\r\z", "")
    return trim_blanks(value)


def label_value(block: Column | str, label: str) -> Column:
    """The trimmed value of the last ``label`` line, or null when there is none.

    Filtering the block's lines by prefix is about twice as fast as scanning
    the text with a multi-line regular expression. To extract several labels,
    split once into a column and use :func:`label_value_in_lines`.
    """
    return label_value_in_lines(block_lines(block), label)


def label_map(block: Column | str, labels: list[str] | tuple[str, ...]) -> Column:
    """Map of each present label to its (last) value; absent labels are absent keys."""
    entries = [F.struct(F.lit(lbl).alias("key"), label_value(block, lbl).alias("value"))
               for lbl in labels]
    present = F.filter(F.array(*entries), lambda e: e["value"].isNotNull())
    return F.map_from_entries(present)
