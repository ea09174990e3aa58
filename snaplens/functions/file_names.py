"""Column expressions for parsing edition metadata from file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stem(file_name: Column | str) -> Column:
    """Return the file name without its last extension, if it has one."""
    return F.regexp_replace(file_name, r"\.[^.]*\z", "")


def suffix(file_name: Column | str) -> Column:
    """Return the lowercase extension without the dot, or an empty string if there is none."""
    return F.lower(F.regexp_extract(file_name, r"\.([^.]*)\z", 1))


def edition_key(file_name: Column | str) -> Column:
    """Extract YYYYMM from the file name, falling back to YYYY00 and then 0. Only 20xx years are recognised."""
    year_month = F.regexp_substr(file_name, F.lit("20[0-9]{4}"))
    year = F.regexp_substr(file_name, F.lit("20[0-9]{2}"))
    return F.coalesce(year_month, F.concat(year, F.lit("00")), F.lit("0")).cast("int")


def list_label(file_name: Column | str) -> Column:
    """Extract the year from the file stem, falling back to the stem itself."""
    file_stem = stem(file_name)
    return F.coalesce(F.regexp_substr(file_stem, F.lit("20[0-9]{2}")), file_stem)


def cohort_file_name(source_csv: Column | str) -> Column:
    """Return the export file name for an edition's cohort."""
    return F.concat(F.regexp_replace(source_csv, r"\.csv\z", ""), F.lit("_amd.csv"))
