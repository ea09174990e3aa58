"""Vendor, model, manufacturer, country and interconnect labels for listings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaplens.functions.numbers import is_numeric_only
from snaplens.functions.rules import RulePack
from snaplens.functions.text import is_blank, normal_form, trim_whitespace, trim_to_null

# Vendor report categories, in display order.
ACCELERATOR_VENDORS = ("NVIDIA", "AMD", "Intel", "none", "other")
CPU_VENDORS = ("AMD", "Intel", "NVIDIA", "ARM", "Other")
GPU_VENDORS = ("AMD", "Intel", "NVIDIA", "Other")

UNKNOWN = "Unknown"

# Each GPU vendor's model family rule set, and the fallback family used when no rule matches.
OLDER_NVIDIA = "Ampere and older (A100, V100, Volta, P100, A40, etc.)"
OTHER_OLDER_NVIDIA = "Other Ampere and older"
MODEL_FAMILIES = {
    "NVIDIA": ("nvidia_family", OLDER_NVIDIA),
    "AMD": ("amd_family", "Other AMD"),
    "Intel": ("intel_family", "Other Intel"),
}


@dataclass(frozen=True)
class Label:
    """A named classification of listings.

    `reads` lists the columns that `value` depends on. Counts can be pre-aggregated on those columns so that the
    regular expressions run once per distinct value instead of once per row.
    """

    name: str
    value: Column
    reads: frozenset[str]

    @property
    def column(self) -> Column:
        """The label expression, aliased to the label name."""
        return self.value.alias(self.name)


def cpu_vendor(rules: RulePack) -> Label:
    """Classify the CPU vendor, defaulting to 'Other' when no rule matches."""
    return Label(
        "cpu_vendor",
        F.coalesce(rules.label("cpu_vendor"), F.lit("Other")),
        rules.targets("cpu_vendor"),
    )


def bare_count() -> Label:
    """Flag accelerator values that contain only a number instead of a model name."""
    return Label(
        "bare_count", is_numeric_only("accelerator"), frozenset({"accelerator"})
    )


def accelerator_vendor(rules: RulePack) -> Label:
    """Classify the accelerator vendor, using 'none' for blank or numeric values and 'other' when no rule matches."""
    none_label = F.when(
        is_blank("accelerator") | is_numeric_only("accelerator"), "none"
    )
    value = F.coalesce(none_label, rules.label("accelerator_vendor"), F.lit("other"))
    return Label(
        "accelerator_vendor",
        value,
        rules.targets("accelerator_vendor") | {"accelerator"},
    )


def gpu_vendor() -> Label:
    """Map accelerator_vendor to a GPU market category, using null for no accelerator and 'Other' for minor vendors."""
    vendor = F.col("accelerator_vendor")
    value = F.when(vendor.isin(*MODEL_FAMILIES), vendor).when(vendor != "none", "Other")
    return Label("gpu_vendor", value, frozenset())


def model_family(rules: RulePack) -> Label:
    """Classify the accelerator model family. The label is null unless accelerator_vendor is in `MODEL_FAMILIES`."""
    vendor = F.col("accelerator_vendor")
    family_exprs = [
        F.when(
            vendor == vendor_name, F.coalesce(rules.label(rule_set), F.lit(fallback))
        )
        for vendor_name, (rule_set, fallback) in MODEL_FAMILIES.items()
    ]
    input_columns = rules.targets(
        *[rule_set for rule_set, _ in MODEL_FAMILIES.values()]
    )
    return Label("model_family", F.coalesce(*family_exprs), input_columns)


def model_detail(rules: RulePack) -> Label:
    """Classify the specific model within the `OLDER_NVIDIA` family. The label is null for other families."""
    is_older_nvidia = F.expr("accelerator_vendor = 'NVIDIA'") & (
        F.col("model_family") == OLDER_NVIDIA
    )
    value = F.when(
        is_older_nvidia,
        F.coalesce(rules.label("nvidia_detail"), F.lit(OTHER_OLDER_NVIDIA)),
    )
    return Label("model_detail", value, rules.targets("nvidia_detail"))


def manufacturer_group(rules: RulePack) -> Label:
    """Map the manufacturer to its group, using 'Unknown' for blank values and the trimmed name when no rule matches."""
    unknown_label = F.when(is_blank("manufacturer"), UNKNOWN)
    value = F.coalesce(
        unknown_label,
        rules.label("manufacturer_group"),
        trim_whitespace("manufacturer"),
    )
    return Label(
        "manufacturer_group",
        value,
        rules.targets("manufacturer_group") | {"manufacturer"},
    )


def interconnect_family() -> Label:
    """Trim the interconnect family, normalising generic Ethernet variants and using 'Unknown' for blank values."""
    column = "interconnect_family"
    ethernet_label = F.when(
        normal_form(column).isin("ethernet", "gigabit ethernet"), "Ethernet"
    )
    return Label(
        column,
        F.coalesce(ethernet_label, trim_to_null(column), F.lit(UNKNOWN)),
        frozenset({column}),
    )


def country() -> Label:
    """Label listings with the raw country value, using 'Unknown' for nulls."""
    return Label(
        "country", F.coalesce("country", F.lit(UNKNOWN)), frozenset({"country"})
    )
