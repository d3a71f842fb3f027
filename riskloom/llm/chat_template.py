"""Column expressions for rendering and parsing the chat template.

A turn is ``<turn>ROLE<say>TEXT</turn>`` followed by a newline. Any of these three markers inside a
role or text is escaped with a backslash after its ``<``; if backslashes are already there, one more
is added. This prevents text from closing its turn or injecting another. All other content is
unchanged.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"
# One token for each of the three markers, plus one for the role.
TURN_OVERHEAD_TOKENS = 4

_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|say|/turn)>)"


def escape(text: Column | str) -> Column:
    """Escape template markers in the text."""
    return regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column | str) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def header(role: Column | str) -> Column:
    """Build the header that precedes a turn's text."""
    return concat(lit(OPEN), escape(role), lit(SAY))


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into an array of ``role`` and ``text`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, SAY, 1), lit(len(OPEN) + 1))
        text = substring_index(turn, SAY, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, CLOSE), ""), parse_turn)


def extract_targets(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return an array with the unescaped text of each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substr(formatted, span.start + 1, span.stop - span.start)
        ),
    )
