"""Ordered regex rules that label free text, compiled into native expressions."""

import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplens.functions.default_rules import DEFAULT_RULES
from snaplens.functions.text import SEARCH_FLAGS, trim_to_null
from snaplens.sources.tables import CELL_COLUMNS

logger = logging.getLogger(__name__)

RULE_TARGETS = frozenset({*CELL_COLUMNS, "cpu_text"})
MAX_PACK_RULES = 10_000

# A pattern made only of these parts can neither match white space nor tell where a cell starts or ends.
_SIMPLE_REGEX_PATTERN = re.compile(r"(?:[A-Za-z0-9|()?*+{},/\[\]-]|\\[bdw])+")


@cache
def _matches_empty_text(pattern: str) -> bool | None:
    """Asks the JVM, whose dialect of regular expressions is the one that counts. None for an invalid pattern."""
    try:
        compiled = getattr(
            SparkSession.active()._jvm, "java.util.regex.Pattern"
        ).compile(SEARCH_FLAGS + pattern)
    except IllegalArgumentException:
        logger.warning(
            "The rule pattern %r is not a valid regular expression and matches nothing",
            pattern,
        )
        return None
    return compiled.matcher("").find()


@dataclass(frozen=True)
class Rule:
    """Gives `label` to the listings in whose trimmed `target` cell `pattern` is found, in any case."""

    rule_id: int
    rule_set: str
    target: str
    pattern: str
    label: str

    @property
    def can_match(self) -> bool:
        """False for an unknown target or an invalid pattern. Such a rule matches nothing instead of failing a run."""
        return (
            self.target in RULE_TARGETS
            and _matches_empty_text(self.pattern) is not None
        )

    def matches(self) -> Column:
        """Whether a rule that `can_match` does; false or null for a blank cell. Trims only if that could matter."""
        ignores_padding = _SIMPLE_REGEX_PATTERN.fullmatch(
            self.pattern
        ) and not _matches_empty_text(self.pattern)
        text = self.target if ignores_padding else trim_to_null(self.target)
        return F.rlike(text, F.lit(SEARCH_FLAGS + self.pattern))


class RulePack:
    """Named sets of rules. Within a set the first matching rule wins, in the order in which the rules are given."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self.rules = tuple(rules)

    @classmethod
    def default(cls) -> "RulePack":
        """The built-in vendor, manufacturer and accelerator model rules."""
        entries = [
            (name, target, *rule)
            for (name, target), rules in DEFAULT_RULES.items()
            for rule in rules
        ]
        return cls(
            Rule(rule_id, *entry) for rule_id, entry in enumerate(entries, start=1)
        )

    @classmethod
    def from_table(cls, label_rules: DataFrame) -> "RulePack":
        """Read a label_rules table, by rule_order and then rule_id. Each rule becomes part of the query plan."""
        columns = "rule_id", "rule_set", "target_column", "rule_regex", "rule_label"
        rows = (
            label_rules.orderBy("rule_order", "rule_id")
            .select(*columns)
            .take(MAX_PACK_RULES + 1)
        )
        if len(rows) > MAX_PACK_RULES:
            raise ValueError(
                f"Over {MAX_PACK_RULES} rules are too many for one plan; match them as a RuleTable"
            )
        return cls(Rule(*row) for row in rows)

    @property
    def set_names(self) -> list[str]:
        """The names of the rule sets."""
        return list(dict.fromkeys(rule.rule_set for rule in self.rules))

    def labels(self, rule_set: str) -> list[str]:
        """The distinct labels of a set, in rule order."""
        return list(
            dict.fromkeys(
                rule.label for rule in self.rules if rule.rule_set == rule_set
            )
        )

    def usable(self, *rule_sets: str) -> list[Rule]:
        """The rules of these sets that can match, in order."""
        return [
            rule for rule in self.rules if rule.rule_set in rule_sets and rule.can_match
        ]

    def targets(self, *rule_sets: str) -> frozenset[str]:
        """The columns that these sets read."""
        return frozenset(rule.target for rule in self.usable(*rule_sets))

    def label(self, rule_set: str) -> Column:
        """The label of the first matching rule of a set, or null if none matches."""
        candidates = [
            F.when(rule.matches(), rule.label) for rule in self.usable(rule_set)
        ]
        return F.coalesce(*candidates, F.expr("string(NULL)"))
