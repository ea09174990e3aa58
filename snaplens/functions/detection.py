"""Column expressions for detecting AMD hardware in a listing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaplens.functions.text import found

# Patterns for the vendor name, its product lines and its GPUs.
AMD_WORD_PATTERN = r"\bamd\b"
AMD_PRODUCT_PATTERN = r"\b(amd|epyc|opteron|athlon|zen-\d|mi\d{3})\b"
AMD_GPU_PATTERN = r"\b(instinct|mi\d{2,4}\w*)\b"
# Every GPU match contains 'nct', or 'mi' and a digit. Prefiltering on these is far cheaper than word-boundary checks.
_GPU_PREFILTER_PATTERN = r"[nNmM][cCiIıİ][tT\p{Nd}]"

# Columns that may mention a GPU, most informative first.
GPU_COLUMNS = (
    "accelerator",
    "processor",
    "processor_generation",
    "computer",
    "system_name",
    "system_id",
)


def has_amd_generation(generation: Column | str = "processor_generation") -> Column:
    """The test for the cohort: the processor generation has the word AMD."""
    return found(generation, AMD_WORD_PATTERN)


def has_amd_technology() -> Column:
    """Check processor_technology for an AMD product, using the generation only if the edition lacks that column."""
    technology_matches = found("processor_technology", AMD_PRODUCT_PATTERN)
    return F.when(F.col("has_processor_technology"), technology_matches).otherwise(
        has_amd_generation()
    )


def amd_gpu_column() -> Column:
    """Return the name of the first column in `GPU_COLUMNS` that mentions an AMD GPU, or null if none does."""
    return F.coalesce(
        *[F.when(found(column, AMD_GPU_PATTERN), column) for column in GPU_COLUMNS]
    )


def mentions_amd(
    columns: Sequence[Column | str] = (
        *GPU_COLUMNS,
        "processor_technology",
        "manufacturer",
    )
) -> Column:
    """Return whether any column mentions AMD or an AMD product. The space separator prevents cross-column matches."""
    return found(F.concat_ws(" ", *columns), AMD_PRODUCT_PATTERN)


def mentions_amd_gpu(columns: Sequence[Column | str] = GPU_COLUMNS) -> Column:
    """Return whether any column mentions an AMD GPU."""
    text = F.concat_ws(" ", *columns)
    return F.rlike(text, F.lit(_GPU_PREFILTER_PATTERN)) & found(text, AMD_GPU_PATTERN)
