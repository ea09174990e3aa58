"""Detect stale outputs from previous runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplens.sources.scratch import materialize


def _with_staleness(
    df: DataFrame, working_files: DataFrame, output: str, path_sql: str, made_from: str
) -> DataFrame:
    """Add an output's path, modification time and staleness reason, given the time and reason of its input `made_from`."""
    modified_times = working_files.selectExpr(
        "feed_id", f"output_path AS {output}_path", f"modified_at AS {output}_time"
    )
    reason_sql = f"""CASE
        WHEN forced THEN 'forced'
        WHEN {output}_time IS NULL THEN 'missing'
        WHEN {made_from}_reason <> 'fresh' THEN 'input_rebuilt'
        WHEN {made_from}_time > {output}_time THEN 'older'
        ELSE 'fresh' END"""
    return (
        df.selectExpr("*", f"{path_sql} AS {output}_path")
        .join(modified_times, ["feed_id", f"{output}_path"], "left")
        .selectExpr("*", f"{reason_sql} AS {output}_reason")
    )


def _unpivot_outputs(df: DataFrame, *outputs: str) -> DataFrame:
    stack_args = ", ".join(f"{output}_path, {output}_reason" for output in outputs)
    return df.selectExpr(
        "feed_id", f"stack({len(outputs)}, {stack_args}) AS (output_path, reason)"
    )


def check_output_staleness(
    sources: DataFrame, working_files: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Determine whether each feed's expected outputs need to be rebuilt, and why.

    Every file stem from `get_source_files` has a converted table and a cohort. A feed's year tables depend on all its
    cohorts, and its report depends on everything else. A fresh output is no older than any upstream dependency, so
    each output only needs to be compared with the stage immediately before it.
    """
    stems = (
        sources.groupBy("feed_id", "stem")
        .agg(
            F.expr("max(modified_at) AS source_time"),
            F.expr("'fresh' AS source_reason"),
        )
        .join(feeds.where("forced").select("feed_id", "forced"), "feed_id", "left")
    )
    stems = _with_staleness(
        stems, working_files, "csv", "'csv/' || stem || '.csv'", made_from="source"
    )
    stems = materialize(
        _with_staleness(
            stems,
            working_files,
            "cohort",
            "'cohort/' || stem || '_amd.csv'",
            made_from="csv",
        )
    )

    per_feed = stems.groupBy("feed_id", "forced").agg(
        F.expr("max(cohort_time) AS cohort_time"),
        F.expr("if(every(cohort_reason = 'fresh'), 'fresh', 'stale') AS cohort_reason"),
    )
    per_feed = _with_staleness(
        per_feed, working_files, "years", "'year_tables'", made_from="cohort"
    )
    per_feed = _with_staleness(
        per_feed, working_files, "report", "'report'", made_from="years"
    )

    outputs = _unpivot_outputs(stems, "csv", "cohort").union(
        _unpivot_outputs(per_feed, "years", "report")
    )
    return outputs.selectExpr("*", "reason <> 'fresh' AS rebuild")
