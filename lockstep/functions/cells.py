"""SQL expressions over the tagged cells of a replication message.

A cell's tag is ``t`` (text), ``n`` (null), ``u`` (an unchanged large value omitted from the
update) or ``b`` (binary).
"""

from __future__ import annotations

HAS_FULL_OLD_IMAGE = "msg_type = 'update' and old_kind = 'O' and array_size(old_cells) = array_size(new_cells)"

# The message's row image. Only cells tagged 'u' are filled from the old image, since null is a valid value.
ROW_IMAGE = f"""case
    when msg_type = 'delete' then old_cells
    when {HAS_FULL_OLD_IMAGE} and array_contains(new_cells.tag, 'u')
        then zip_with(new_cells, old_cells, (new, old) -> if(new.tag = 'u', old, new))
    else new_cells
end"""


def is_readable(cell: str) -> str:
    """Build a null-safe predicate that matches cells tagged as null and text cells with non-null text."""
    return f"({cell}.tag <=> 'n' or {cell}.tag <=> 't' and {cell}.text is not null)"


def cell_text(cell: str) -> str:
    """Extract the text of a text cell, yielding null for any other tag."""
    return f"if({cell}.tag = 't', {cell}.text, null)"


def text_bytes(row_image: str) -> str:
    """Compute the total UTF-8 byte length of the text in a row image, or 0 if there is none."""
    return f"bigint(octet_length(concat_ws('', {row_image}.text)))"
