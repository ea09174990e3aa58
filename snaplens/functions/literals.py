"""Extract required literals from regexes so that candidate rules can be looked up without evaluating every rule."""

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tokenizer for the commonly used subset of Java regex syntax.
_REGEX_TOKEN_PATTERN = re.compile(
    r"""(?: (?P<literal> [A-Za-z0-9 _/,:=@%'"-] | \\[.+*?()/-] )
          | (?P<open> \( (?:\?:)? (?!\?) ) | (?P<close> \) ) | (?P<bar> \| )
          | \\[bBdDsSwW] | \[ \^?+ (?: [^\[\]\\] | \\[dsw.-] )+ \] | [.^$] | [^\x00-\x7f] )
        (?P<repeat> (?: [?*+] | \{ [0-9]+ (?:,[0-9]*)? \} ) [?+]? )?""",
    re.VERBOSE,
)

# Characters that Java's case-insensitive matching equates with a lowercase ASCII letter, and the letters they map to.
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ\u0130\u0131\u017f\u212a"
_SMALL = "abcdefghijklmnopqrstuvwxyziisk"


def folded(text: Column | str) -> Column:
    """Case-fold text for comparison with the literals from `required_texts`."""
    return F.translate(text, _CAPITALS, _SMALL)


def required_texts(pattern: str) -> list[str]:
    """Return literals such that every match of a valid pattern contains at least one, or [''] if none is guaranteed."""
    tokens = list(_REGEX_TOKEN_PATTERN.finditer(pattern + ")"))
    return (
        sorted(_extract_group_literals(iter(tokens)))
        if "".join(token[0] for token in tokens) == pattern + ")"
        else [""]
    )


def _extract_group_literals(tokens: Iterator[re.Match]) -> set[str]:
    """Parse up to the closing parenthesis, taking each branch's literal or subgroup with the largest minimum length."""
    literals = set()
    candidates = []
    current_literal = ""
    for token in tokens:
        if token["literal"] and not token["repeat"]:
            current_literal += token["literal"][-1].lower()
            continue
        candidates = [*candidates, {current_literal}]
        current_literal = ""
        if token["open"]:
            candidates.append(_extract_group_literals(tokens))
        elif token["bar"] or token["close"]:
            literals = literals | max(
                candidates, key=lambda candidate: min(map(len, candidate))
            )
            candidates = []
            if token["close"]:
                return {""} if token["repeat"] else literals
    return {""}


def extract_required_literals(patterns: Column | str) -> Column:
    """Apply `required_texts` to a column of regex patterns using an Arrow UDF."""

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(required_texts, batch.fill_null("").to_pylist()), pa.list_(pa.string())
        )

    return F.arrow_udf(extract_batch, "array<string>")(patterns)
