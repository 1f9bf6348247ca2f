"""What an event must equal for a rule to match it, read off the rule's predicate.

Large rule sets repeat a few tests with other constants: "traffic to this host", for every
host.  Such predicates are split into their common text and their constants.  The constants
then travel as data: events are joined with the rules on the value that a rule demands of a
column, and each common text is compiled once, however many rules share it.

Only constants compared by ``=`` or ``<>`` are taken out, and everything else stays as
written, so the text needs no parser of its own: Spark still parses all of it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: The array column that holds a rule's constants where its common text is evaluated.
CONSTANTS = "_constants"

# Text in quotes, names in back quotes, comments, words and numbers, comparisons, and single characters.
_TOKEN = re.compile(r"""'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*"|`[^`]*`|--|/\*|\w+|[<>=!|&^]+|\S""", re.S)
_ESCAPE = re.compile(r"\\(.)|''", re.S)
# Words that can keep a comparison between ANDs from being a condition of the whole predicate.
_LOOSENING = {"OR", "BETWEEN", "CASE"}
_COMPARING = {"AND", "OR", "NOT", "IN", "IS", "NULL", "BETWEEN", "TRUE", "FALSE", "(", ")", ",", "=", "==", "<", ">", "<=", ">=", "<>", "!=", "<=>"}


@dataclass(frozen=True)
class Test:
    """A predicate as its common text and constants; ``column`` must equal ``value``, if such a column was found."""

    text: str
    constants: tuple[str, ...]
    column: str | None = None
    value: str | None = None


def only_compares(text: str, columns: set[str]) -> bool:
    """Whether a predicate consists of comparisons of columns (in lower case) and constants, which cannot fail on a row."""
    return all(t.upper() in _COMPARING or t.lower() in columns or t.isdigit() or t[0] in "'\"" for t in _TOKEN.findall(text))


def _constant(token: str) -> tuple[str, str] | None:
    """The value of a token that is a constant, and the kind of columns that it can be looked up in."""
    if token.isascii() and token.isdigit() and len(token) < 10:
        return str(int(token)), "number"
    if not token.startswith("'") or any(e.group(1) not in (None, "'", '"', "\\") for e in _ESCAPE.finditer(token[1:-1])):
        return None
    return _ESCAPE.sub(lambda e: e.group(1) or "'", token[1:-1]), "text"


def split_predicate(text: str, kinds: dict[str, str]) -> Test:
    """Split a predicate; ``kinds`` says for columns, in lower case, whether they hold text or whole numbers."""
    found = list(_TOKEN.finditer(text))
    tokens = [m.group() for m in found]
    if "--" in tokens or "/*" in tokens:
        return Test(text, ())
    constants: list[str] = []
    column = value = None
    pieces, at, depth = [], 0, 0
    depths = []
    for t in tokens:
        depth -= t == ")"
        depths.append(depth)
        depth += t == "("
    required = not any(d == 0 and t.upper() in _LOOSENING for t, d in zip(tokens, depths))
    around = ["AND", *[t.upper() for t in tokens], "AND"]
    for i, m in enumerate(found):
        constant = _constant(tokens[i]) if i and tokens[i - 1] in ("=", "==", "<>", "!=") else None
        after = around[i + 2]
        if constant is None or after[0] in "'\".":
            continue
        place = f"{CONSTANTS}[{len(constants)}]"
        pieces += [text[at : m.start()], f"int({place})" if constant[1] == "number" else place]
        at = m.end()
        constants.append(constant[0])
        alone = depths[i] == 0 and after == "AND" and i >= 2 and around[i - 2] == "AND" and tokens[i - 1] in ("=", "==")
        if required and alone and column is None and kinds.get(tokens[i - 2].lower()) == constant[1]:
            column, value = tokens[i - 2].lower(), constant[0]
    return Test("".join([*pieces, text[at:]]), tuple(constants), column, value)
