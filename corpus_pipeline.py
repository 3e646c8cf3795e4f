"""Corpus preprocessing pipeline that turns raw documents into packed training sequences."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.llm import cli, stages

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_copies),
    ("decontamination", stages.drop_contaminated),
    ("pii", stages.redact_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline stages in order on the ``documents`` table in ``sf_dir``."""
    return stages.run_stages(spark, sf_dir, STAGES)


if __name__ == "__main__":
    cli.run_job(run)
