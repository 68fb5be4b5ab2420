"""Column expressions for turning stored text into lines, tokens and n-grams.

All of them are built-in Spark expressions, so they run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CRLF, CR or LF; CRLF is one terminator.
LINE_BREAK = r"\r\n|\r|\n"
# Tokens are separated by space, tab, LF, CR and form feed only (not vertical tab).
TOKEN_SEPARATORS = r"[ \t\n\r\f]+"
# Runs of what is neither an ASCII letter, an ASCII digit nor a separator are deleted.
# Java tests the named class many times faster than the ranges a-z, A-Z and 0-9.
NOT_TOKEN_CHAR = r"[^\p{Alnum} \t\n\r\f]+"


def split_lines(value: Column) -> Column:
    """Split a stored text value into its physical lines.

    A terminator that ends the value starts no further line, so ``"a\\n"`` is
    one line and ``""`` is one blank line.
    """
    body = F.regexp_replace(value, rf"(?:{LINE_BREAK})\z", "")
    # Most values are a single line, which a plain search tells much faster than the patterns.
    several = value.contains("\n") | value.contains("\r")
    return F.when(several, F.split(body, LINE_BREAK, -1)).when(value.isNotNull(), F.array(value))


def tokenize(line: Column) -> Column:
    """Lower-case ASCII alphanumeric tokens of a line, in order.

    Characters outside ``[a-zA-Z0-9]`` are deleted rather than treated as
    separators (``Don't co-op café`` gives ``dont coop caf``); deleting
    happens before lower-casing so no non-ASCII case mapping can leak in.
    """
    cleaned = F.lower(F.regexp_replace(line, NOT_TOKEN_CHAR, ""))
    return F.array_remove(F.split(cleaned, TOKEN_SEPARATORS), "")


def pad_tokens(tokens: Column, width: int = 2) -> Column:
    """Extend a token list shorter than ``width`` with empty tokens."""
    missing = F.greatest(F.lit(0), F.lit(width) - F.size(tokens))
    return F.concat(tokens, F.array_repeat(F.lit(""), missing))


def ngram_structs(tokens_col: str, orders: tuple[int, ...] = (1, 2, 3)) -> Column:
    """Array of ``struct(n, pos, ngram)`` for every n-gram of the token list
    in column ``tokens_col``.

    ``pos`` is the 1-based index of the n-gram's first token. One pass over
    the tokens yields all orders, so a line is read once however many orders
    are asked for. Runs that would pass the end of the list are dropped, so a
    line of t tokens gives max(t - n + 1, 0) n-grams of order n.
    """
    def at(offset: int) -> str:
        return "w" if offset == 0 else f"get(`{tokens_col}`, i + {offset})"

    parts = []
    for n in orders:
        pieces = ", ' ', ".join(at(k) for k in range(n))
        ngram = at(0) if n == 1 else f"concat({pieces})"
        parts.append(f"named_struct('n', {n}, 'pos', i + 1, 'ngram', {ngram})")
    lam = f"(w, i) -> array({', '.join(parts)})"
    return F.filter(
        F.flatten(F.expr(f"transform(`{tokens_col}`, {lam})")),
        lambda g: g["ngram"].isNotNull(),
    )
