"""Match graph queries against known templates (shapes), using one regular expression per shape.

A shape is a query with placeholders. `$a` matches any variable name, `?` a string literal, `#` a
number, and `#2` an integer of at least 2. Whitespace and keyword case may vary, and aliases, a trailing
`LIMIT` and a semicolon are optional.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, regexp_replace, split, struct, transform, when

_IDENTIFIER = r"[\p{L}_][\p{L}\p{N}_]*+"
_LITERALS = {
    "?": r"""'[^'\\\x00]*+'|"[^"\\\x00]*+\"""",
    "#": r"\d++(?:\.\d++)?",
    "#2": r"[2-9]|[1-9]\d{1,8}",
}
_KEYWORDS = {
    "MATCH",
    "WHERE",
    "WITH",
    "AND",
    "AS",
    "DISTINCT",
    "RETURN",
    "ORDER",
    "BY",
    "DESC",
    "count",
    "collect",
}
_TOKEN = re.compile(r"\$?\w+|#2|<>|[<>]=|\S")
_SEPARATOR = "\x00"


class QueryShape(NamedTuple):
    """A query template: the text before `RETURN`, the return expressions, and an optional `ORDER BY`."""

    head: str
    returns: tuple[str, ...]
    order: str = ""

    def match(self, query: Column) -> Column:
        """Return a struct of the query's literal `arguments`, column `names` and `limit`, or null if it doesn't match."""
        variables, literal_groups = [], []

        def build_token_regex(token: str) -> str:
            if token in _LITERALS:
                literal_groups.append(f"literal{len(literal_groups)}")
                return f"(?<{literal_groups[-1]}>{_LITERALS[token]})"
            if token[1:] in variables and token[0] == "$":
                return rf"\b\k<{token[1:]}>\b"
            if token[0] == "$":
                negative_lookaheads = "".join(
                    rf"(?!\k<{variable}>\b)" for variable in variables
                )
                variables.append(token[1:])
                return rf"\b{negative_lookaheads}(?<{token[1:]}>{_IDENTIFIER})"
            return rf"\b(?i:{token})\b" if token in _KEYWORDS else re.escape(token)

        def build_clause_regex(template: str) -> str:
            return r"\s*+".join(map(build_token_regex, _TOKEN.findall(template)))

        def build_column_regex(n: int) -> str:
            alias_regex = rf"(?<name{n}>{_IDENTIFIER})|`(?<quoted{n}>[^`\x00]++)`"
            return rf"(?<value{n}>{build_clause_regex(self.returns[n])})(?:\s++(?i:AS)\s++(?:{alias_regex}))?"

        head_regex = build_clause_regex(f"{self.head} RETURN")
        column_indices = range(len(self.returns))
        returns_regex = r"\s*+,\s*+".join(map(build_column_regex, column_indices))
        tail_regexes = r"(?:\b(?i:LIMIT)\s++(?<limit>\d{1,9}))?", ";?", r"\z"
        pattern = r"\s*+".join(
            [
                r"\A",
                head_regex,
                returns_regex,
                build_clause_regex(self.order),
                *tail_regexes,
            ]
        )
        alias_refs = (f"${{name{n}}}${{quoted{n}}}" for n in column_indices)
        group_refs = [
            *alias_refs,
            *(f"${{value{n}}}" for n in column_indices),
            "${limit}",
            *(f"${{{name}}}" for name in literal_groups),
        ]

        def build_match_struct(groups: Column) -> Column:
            names = [
                when(groups[n] != "", groups[n]).otherwise(
                    groups[len(column_indices) + n]
                )
                for n in column_indices
            ]
            return struct(
                F.slice(groups, 2 * len(column_indices) + 2, len(literal_groups)).alias(
                    "arguments"
                ),
                array(*names).alias("names"),
                groups[2 * len(column_indices)].try_cast("int").alias("limit"),
            )

        captured_groups = split(
            regexp_replace(query, pattern, _SEPARATOR.join(group_refs)), _SEPARATOR
        )
        return when(
            query.rlike(pattern),
            transform(array(captured_groups), build_match_struct)[0],
        )
