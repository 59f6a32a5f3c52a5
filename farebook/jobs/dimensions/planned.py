"""Check unit extracts against a manually maintained list of planned transfers and reorganisations."""

from pyspark.sql import DataFrame, SparkSession

from farebook.jobs.common import read_snapshots
from farebook.model import PLAN_FIELDS, UNITS, to_ddl
from farebook.operators.history_audits import check_planned_changes
from farebook.sources.inputs import read_input


def unit_change_expectation_check(
    spark: SparkSession, data_dir: str, plan: str | None = None
) -> DataFrame:
    """Classify each unit change as 'confirmed', 'unexpected' or 'not_found' (planned but absent).

    An unexpected change reallocates spend without approval. A missing change leaves spend on the
    previous cost centre. ``plan`` is the path to a CSV file with the header
    unit_code,effective_date,attribute_name,new_value. If omitted, the distinct rows of the data
    directory's ``planned_unit_changes`` table are used.
    """
    if plan:
        planned_df = spark.read.csv(
            plan,
            to_ddl(PLAN_FIELDS),
            header=True,
            escape='"',
            enforceSchema=False,
            mode="FAILFAST",
        )
    else:
        planned_df = read_input(spark, data_dir, "planned_unit_changes").distinct()
    return check_planned_changes(read_snapshots(spark, data_dir), planned_df, UNITS)
