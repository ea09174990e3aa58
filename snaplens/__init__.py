"""Cohort, churn, share and leaderboard analytics over the editions of a ranked list of computer systems."""

from snaplens.functions.rules import Rule, RulePack
from snaplens.operators.years import YearWindow
from snaplens.panel import Panel

__all__ = ["Panel", "Rule", "RulePack", "YearWindow"]
