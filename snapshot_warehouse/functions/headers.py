"""Header resolution: which cell of a file's header holds which column.

Drifting spellings of the code, name and parent headers are resolved in two
passes: the stripped, lower-cased cell against the aliases, then the same
with everything outside a-z and 0-9 removed; the leftmost matching cell wins
in each pass.  All of it runs as array expressions on the header column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import spec
from .text import ustrip


def _squeeze(a: str) -> str:
    return "".join(ch for ch in a.lower() if ch.isascii() and ch.isalnum())


def role_position(header: Column, role: str) -> Column:
    """1-based position of the cell holding ``role`` ('code', 'name', 'parent'), or null."""
    aliases = spec.ROLE_ALIASES[role]
    exact = F.array(*[F.lit(a) for a in aliases])
    squeezed = F.array(*[F.lit(a) for a in sorted({_squeeze(a) for a in aliases})])
    pass1 = F.array_position(F.transform(header, lambda h: F.array_contains(exact, F.lower(ustrip(h)))), True)
    pass2 = F.array_position(F.transform(
        header, lambda h: F.array_contains(squeezed, F.regexp_replace(F.lower(h), "[^a-z0-9]+", ""))), True)
    return F.when(pass1 > 0, pass1).when(pass2 > 0, pass2).cast("int")


def header_bindings(header: Column) -> Column:
    """For each header cell, the canonical column it holds, or null.

    A cell equal to a source header (ignoring case) holds that column; a cell
    that header resolution picks for the code, name or parent role holds the
    role's column.
    """
    src = F.create_map(*[x for h, c, _ in spec.SOURCE_COLUMNS for x in (F.lit(h.lower()), F.lit(c))])
    roles = ("code", "name", "parent")

    def bind(found):
        def cell(h, i):
            by_role = F.lit(None).cast("string")
            for role in roles:
                by_role = F.when(found[role] == i + 1, F.lit(spec.ROLE_COLUMNS[role])).otherwise(by_role)
            return F.coalesce(F.element_at(src, F.lower(h)), by_role)
        return F.transform(header, cell)

    # The roles are resolved once per header, not once per cell.
    found = F.struct(*[role_position(header, role).alias(role) for role in roles])
    return F.element_at(F.transform(F.array(found), bind), 1)
