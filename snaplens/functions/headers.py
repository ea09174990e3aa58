"""Resolve columns by header text, since header spelling and order vary between files.

The expressions read a `header_forms` array column, produced by the function of the same name.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaplens.functions.text import normal_form


@dataclass(frozen=True)
class HeaderMatcher:
    """Matches a normalised header that contains every token in `tokens` and none in `without`.

    If `exact` is set, the normalised header must equal `tokens` instead.
    """

    tokens: str
    without: str = ""
    exact: bool = False

    def leftmost(self) -> str:
        """Build SQL for the zero-based index of the first matching header, or -1 if none matches."""
        checks = (
            [f"form = '{self.tokens}'"]
            if self.exact
            else [f"contains(form, '{t}')" for t in self.tokens.split()]
        )
        checks += [f"NOT contains(form, '{token}')" for token in self.without.split()]
        return f"int(array_position(transform(header_forms, form -> {' AND '.join(checks)}), true)) - 1"


# Maps each logical column of a list file to its header matchers, in priority order.
ROLES = {
    "list_rank": [HeaderMatcher("rank")],
    "system_id": [HeaderMatcher("system id")],
    "system_name": [HeaderMatcher("name"), HeaderMatcher("computer")],
    "key_name": [
        HeaderMatcher("name"),
        HeaderMatcher("computer"),
        HeaderMatcher("system"),
    ],
    "computer": [HeaderMatcher("computer")],
    "site": [HeaderMatcher("site")],
    "site_id": [HeaderMatcher("site id")],
    "country": [HeaderMatcher("country")],
    "manufacturer": [HeaderMatcher("manufacturer")],
    "year_built": [
        HeaderMatcher("year", without="first appearance"),
        HeaderMatcher("year"),
    ],
    "processor": [HeaderMatcher("processor", exact=True)],
    "processor_generation": [HeaderMatcher("processor generation")],
    "processor_technology": [HeaderMatcher("processor technology")],
    "accelerator": [
        HeaderMatcher("accelerator co processor", exact=True),
        HeaderMatcher("accelerator co processor", without="core"),
    ],
    "interconnect_family": [HeaderMatcher("interconnect family")],
    "rmax": [HeaderMatcher("rmax"), HeaderMatcher("r max")],
}

# Additional listing columns, required by the size and power analyses but not by the pipeline phases.
OPTIONAL_ROLES = {
    "market_segment": [HeaderMatcher("segment")],
    "accelerator_cores": [HeaderMatcher("accelerator core")],
    "total_cores": [HeaderMatcher("total core"), HeaderMatcher("cores", exact=True)],
    "power_kw": [HeaderMatcher("power", without="source efficiency")],
}
ALL_ROLES = ROLES | OPTIONAL_ROLES

# Header tokens that select the columns to search for AMD GPUs and for any AMD mention, respectively.
GPU_SEARCH_TOKENS = (
    "accelerator",
    "co processor",
    "processor",
    "processor generation",
    "computer",
    "name",
    "system",
)
BROAD_SEARCH_TOKENS = (*GPU_SEARCH_TOKENS, "processor family", "manufacturer", "vendor")


def header_forms(headers: Column | str) -> Column:
    """Normalise each header in an array column."""
    return F.transform(headers, normal_form)


def find_header_index(*matchers: HeaderMatcher) -> Column:
    """Try the matchers in order and return the zero-based index of the first matching header, or null."""
    indices_sql = ", ".join(matcher.leftmost() for matcher in matchers)
    return F.expr(f"get(array_remove(array({indices_sql}), -1), 0)")


def gpu_search_indices() -> Column:
    """Return the indices of the columns to search for AMD GPUs."""
    return F.array_distinct(
        F.array_compact(
            F.array(
                *[
                    find_header_index(HeaderMatcher(tokens))
                    for tokens in GPU_SEARCH_TOKENS
                ]
            )
        )
    )
