"""Sample the companies to harvest."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.config import SampleRule
from firmlake.operators.entities import employees_between
from firmlake.operators.frames import union_all
from firmlake.operators.ranking import first_per_group


def stratified_sample(
    entities: DataFrame, rules: Sequence[SampleRule], now: datetime
) -> DataFrame:
    """Select each rule's matching companies up to its quota, ordered by the MD5 of ``org_id``.

    The sample is deterministic for a given register, and larger quotas produce a superset. A
    company selected by several rules is assigned to the first, and the others get no replacement.
    """
    if not rules:
        raise ValueError("a sample needs at least one rule")
    uncapped = {
        rule_no: rule for rule_no, rule in enumerate(rules) if rule.quota is None
    }
    capped = {
        rule_no: rule for rule_no, rule in enumerate(rules) if rule.quota is not None
    }
    selections = [_match_rules(entities, uncapped)] if uncapped else []
    if capped:
        quotas = [rule.quota or 0 for rule in rules]
        candidates = _match_rules(entities, capped).withColumn("lot", F.md5("org_id"))
        ranked = first_per_group(candidates, "rule_no", ["lot", "org_id"], max(quotas))
        within_quota = F.col("rank") <= F.get(F.lit(quotas), "rule_no")
        selections.append(ranked.filter(within_quota).select("org_id", "rule_no"))
    rule_name = F.get(F.lit([rule.name for rule in rules]), F.min("rule_no"))
    return (
        union_all(selections)
        .groupBy("org_id")
        .agg(
            rule_name.alias("stratum"),
            rule_name.alias("rule"),
            F.lit(now).alias("selected_at"),
        )
    )


def _match_rules(entities: DataFrame, rules: dict[int, SampleRule]) -> DataFrame:
    """Return one row per company and matching rule, using a single scan."""
    match_exprs = (
        F.when(
            (F.col("legal_form") == rule.legal_form)
            & employees_between(rule.min_employees, rule.max_employees),
            rule_no,
        )
        for rule_no, rule in rules.items()
    )
    return (
        entities.filter(
            F.col("legal_form").isin([rule.legal_form for rule in rules.values()])
        )
        .select("org_id", F.explode(F.array(*match_exprs)).alias("rule_no"))
        .filter(F.col("rule_no").isNotNull())
    )


def head_per_stratum(
    sample: DataFrame, limit: int, exempt: Collection[str] = ()
) -> DataFrame:
    """Keep the first ``limit`` companies by ``org_id`` per stratum, and all of any exempt one."""
    is_exempt = F.col("stratum").isin(list(exempt))
    limited = first_per_group(sample.filter(~is_exempt), "stratum", ["org_id"], limit)
    return sample.filter(is_exempt).unionByName(limited.drop("rank"))
