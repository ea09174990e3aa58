"""Regex matching for a rule table of any size. The table stays distributed, and the query plan size is bounded.

Rules are evaluated only on *distinct* candidate values of their target column. Each rule is indexed by a rare trigram
of each literal that its pattern requires. Values are joined to the index on their own trigrams, and the regex runs on
the resulting pairs. A pattern with no required trigram is evaluated on every distinct value of its column.

Matches are joined back to the rows one column at a time. Rows are shuffled only for a column that has both too many
matching values to broadcast and too many rules to evaluate inline.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.functions.literals import folded, extract_required_literals
from snaplens.functions.rules import RULE_TARGETS
from snaplens.functions.text import SEARCH_FLAGS, trim_whitespace, trim_to_null
from snaplens.operators.lookup import LookupTable
from snaplens.operators.ordered import top_n_per_group

_HIT_STRUCT = "(rule_set, rule_order, rule_id, rule_label)"
_HITS_SCHEMA = "array<struct<rule_set: string, rule_order: int, rule_id: bigint, rule_label: string>>"
_EMPTY_HITS = f"CAST(array() AS {_HITS_SCHEMA})"

# Maximum number of rules per column to evaluate inline on each row.
RULES_PER_ROW = 32

# Selects the first match of each rule set from a row's `hits`.
FIRST_HITS_SQL = (
    "filter(hits, (hit, place) -> NOT hit.rule_set <=> get(hits, place - 1).rule_set)"
)


def _trigrams(column: str) -> str:
    return f"array_distinct(regexp_extract_all({column}, '(?s)(?=(...))', 1))"


@dataclass(frozen=True)
class RuleTable:
    """A label_rules table, a trigram `index` of its valid rules, and their target columns."""

    rules: DataFrame
    index: LookupTable
    targets: list[str]

    @classmethod
    def of(cls, label_rules: DataFrame) -> Self:
        """Build the trigram index. A rule with an unknown target or an invalid pattern matches nothing."""
        # Validate patterns by compiling them in the executor JVM.
        compiled = F.try_reflect(
            F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("pattern")
        )
        rule_trigrams = (
            label_rules.withColumn(
                "pattern", F.concat(F.lit(SEARCH_FLAGS), "rule_regex")
            )
            .where(
                F.col("target_column").isin(*sorted(RULE_TARGETS))
                & compiled.isNotNull()
            )
            .withColumn(
                "literal", F.explode_outer(extract_required_literals("rule_regex"))
            )
            .withColumn("trigram", F.explode_outer(F.expr(_trigrams("literal"))))
            .selectExpr(
                "target_column",
                "coalesce(trigram, '') AS trigram",
                "literal",
                "pattern",
                f"{_HIT_STRUCT} AS hit",
            )
            .selectExpr("*", "count(*) OVER (PARTITION BY trigram) AS uses")
        )
        index = LookupTable.of(
            top_n_per_group(
                rule_trigrams, ["hit", "literal"], ["uses", "trigram"], 1
            ).drop("uses", "place")
        )
        return cls(
            label_rules,
            index,
            sorted(index.table.agg(F.collect_set("target_column")).first()[0]),
        )

    @classmethod
    def of_filters(cls, cohort_filters: DataFrame) -> Self:
        """Build a rule table from cohort_filters, with one rule set per cohort, labelled with the cohort's name."""
        rule_exprs = (
            "filter_id AS rule_id",
            "0 AS rule_order",
            "cohort_name AS rule_set",
            "cohort_name AS rule_label",
        )
        return cls.of(
            cohort_filters.selectExpr("target_column", "rule_regex", *rule_exprs)
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Pair each distinct non-blank value (`cell`) and its trimmed `text` with the rules that may match it."""
        values_by_target = F.create_map(
            *[expr for name in self.targets for expr in (F.lit(name), F.col(name))]
        )
        value_trigrams = (
            rows.select(
                F.explode(values_by_target.cast("map<string, string>")).alias(
                    "target_column", "cell"
                )
            )
            .distinct()
            .withColumns(
                {
                    "text": trim_whitespace("cell"),
                    "folded": folded(trim_whitespace("cell")),
                }
            )
            .where("text <> ''")
            .selectExpr(
                "*", f"explode(array_append({_trigrams('folded')}, '')) AS trigram"
            )
        )
        return self.index.attach(value_trigrams, ["target_column", "trigram"]).where(
            "contains(folded, literal)"
        )

    def matches(self, rows: DataFrame) -> LookupTable:
        """Build a lookup of `hits` for each distinct (target_column, cell) pair that matches at least one rule."""
        matched = self.candidates(rows).where("rlike(text, pattern)")
        return LookupTable.of(
            matched.groupBy("target_column", "cell").agg(
                F.collect_set("hit").alias("hits")
            )
        )

    def with_hits(
        self, rows: DataFrame, matches: LookupTable | None = None
    ) -> DataFrame:
        """Add `hits`, each row's matching rules as a sorted array of (rule_set, rule_order, rule_id, rule_label)."""
        matches = matches or self.matches(rows)
        hit_arrays = [F.expr(_EMPTY_HITS)]
        lookups = {}
        for target in self.targets:
            target_matches = matches.table.where(F.col("target_column") == target)
            target_matches = target_matches.selectExpr(
                f"cell AS {target}", f"hits AS _{target}"
            )
            lookup = (
                replace(matches, table=target_matches)
                if matches.is_small
                else LookupTable.of(target_matches)
            )
            if not lookup.is_small and (inline_hits := self._tried_in_place(target)):
                hit_arrays += inline_hits
            else:
                lookups[target] = lookup
                hit_arrays.append(F.coalesce(f"_{target}", hit_arrays[0]))
        joined = rows
        # Run shuffle joins first to avoid shuffling the hits added by broadcast joins.
        for target in sorted(lookups, key=lambda target: lookups[target].is_small):
            joined = lookups[target].attach(joined, [target], "left", counted=rows)
        return joined.select(
            *rows.columns, F.sort_array(F.concat(*hit_arrays)).alias("hits")
        )

    def _tried_in_place(self, target: str) -> list[Column]:
        """Build one inline expression per rule of `target`, yielding an array that holds its hit if the row matches.

        Returns an empty list if the column has more than `RULES_PER_ROW` rules.
        """
        target_rules = (
            self.index.table.where(F.col("target_column") == target)
            .select("pattern", "hit")
            .distinct()
        )
        if len(rules := target_rules.take(RULES_PER_ROW + 1)) > RULES_PER_ROW:
            return []
        text = trim_to_null(target)
        pattern_hits = [
            (F.lit(pattern), F.array(F.struct(*map(F.lit, hit))).cast(_HITS_SCHEMA))
            for pattern, hit in rules
        ]
        return [
            F.when(F.rlike(text, pattern), hit).otherwise(F.expr(_EMPTY_HITS))
            for pattern, hit in pattern_hits
        ]
