"""Jobs that fit models, sample, and score candidates end to end."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.columns import missing
from tablesmith.operators import learning as lr
from tablesmith.operators import synth as sy
from tablesmith.operators.evaluate import CANDIDATE, with_candidate
from tablesmith.operators.prepare import drop_incomplete
from tablesmith.plans import report as rep
from tablesmith.plans import synthesize as syn
from tablesmith.plans.templates import TEMPLATES
from tablesmith.sources.tables import CONTENT_COL, COPY_COL, FILE_COL, POS_COL, content_key, new_output_dir, number_rows, read_table, write_and_read

SEED = 42
MIXTURE_COMPONENTS = 8
KEYS = [CONTENT_COL, COPY_COL]
STORED_ORDER = [FILE_COL, POS_COL]
PRODUCTION = ["mine_id", "date", "tonnage", "energy_used", "ore_grade", "equipment_hours", "maintenance_cost"]


def _pair(spark: SparkSession, root: str):
    return (
        number_rows(read_table(spark, root, "mine_production")),
        number_rows(read_table(spark, root, "synthetic_production")),
    )


def mixture_fit(spark: SparkSession, root: str) -> DataFrame:
    """An 8-component Gaussian mixture of production rows: weight, mean and covariance per component."""
    df = read_table(spark, root, "mine_production")
    return lr.mixture_fit(df, MIXTURE_COMPONENTS, SEED).to_frame(spark)


def mixture_synthesis(spark: SparkSession, root: str) -> DataFrame:
    """Production rows sampled from the fitted mixture, as many as the input."""
    df = read_table(spark, root, "mine_production")
    model = lr.mixture_fit(df, MIXTURE_COMPONENTS, SEED)
    return lr.mixture_sample(model, spark, df.count(), SEED)


UTILITY_TARGET = "energy_used"


def ml_utility(spark: SparkSession, root: str) -> DataFrame:
    """Utility of each candidate for predicting energy use on held-out production rows."""
    real, syn_df = _pair(spark, root)
    return lr.ml_utility(real, syn_df, KEYS, target=UTILITY_TARGET)


def discriminator_test(spark: SparkSession, root: str) -> DataFrame:
    """How well a forest separates production rows from each candidate's rows."""
    real, syn_df = _pair(spark, root)
    return lr.discriminator_test(real, syn_df, KEYS)


def _report(spark: SparkSession, root: str):
    real, syn_df = _pair(spark, root)
    return rep.quality_report(real, syn_df, KEYS, target=UTILITY_TARGET)


def full_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard of every candidate: component scores, overall score and grades."""
    return _report(spark, root)["scorecard"].drop("_overall")


def rank_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidates ranked by overall quality score with the winner and summary counts."""
    return rep.rank_candidates(_report(spark, root)["scorecard"])


def export_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality report saved as a long table of (section, candidate, column, metric, value)."""
    return rep.write_report(_report(spark, root), new_output_dir(spark, "export_quality_report"))


def auto_synthesis(spark: SparkSession, root: str) -> DataFrame:
    """Production rows synthesized by the automatically chosen method, with the method
    and any fallback on every row."""
    df = read_table(spark, root, "mine_production", position=True)
    sample, info = syn.auto_synthesis(df, df.count(), SEED, order_cols=STORED_ORDER)
    return sample.withColumn("table_kind", F.lit(info["table_kind"])).withColumn("method", F.lit(info["method"])).withColumn(
        "fallback", F.lit(info["fallback"]).cast("string")
    )


def schema_guided_synthesis(spark: SparkSession, root: str) -> DataFrame:
    """Production rows synthesized under the mining template, repaired and written."""
    df = read_table(spark, root, "mine_production")
    out = new_output_dir(spark, "schema_guided_synthesis")
    return syn.schema_guided_synthesis(df, df.count(), SEED, out, template="mining")["sample"]


def synthesize_and_score(spark: SparkSession, root: str) -> DataFrame:
    """Copula fitted to production rows, sampled at the same size, and scored."""
    df = read_table(spark, root, "mine_production")
    return syn.synthesize_and_score(df, SEED, content_key(df))


def compare_synthesizers(spark: SparkSession, root: str) -> DataFrame:
    """Every method fitted to the production table, sampled at its size, scored in full and ranked."""
    df = read_table(spark, root, "mine_production")
    n, complete = df.count(), drop_incomplete(df)
    methods = {
        "conditional": lambda: sy.conditional_synthesis(df, n, SEED, "mine_id"),
        "copula": lambda: sy.copula_synthesis(complete, n, SEED, content_key(complete), columns=PRODUCTION),
        "independent": lambda: sy.independent_synthesis(df, n, SEED),
        "mixture": lambda: lr.mixture_sample(lr.mixture_fit(df, MIXTURE_COMPONENTS, SEED), spark, n, SEED),
    }
    out, samples = new_output_dir(spark, "compare_synthesizers"), None
    for name, sample in methods.items():
        rows = write_and_read(with_candidate(sample().select(*PRODUCTION), name), os.path.join(out, name))
        samples = rows if samples is None else samples.unionByName(rows)
    card = rep.quality_report(number_rows(df), number_rows(samples), KEYS, target=UTILITY_TARGET)["scorecard"]
    ranks = rep.rank_candidates(card).select(CANDIDATE, "rank")
    sizes = samples.groupBy(CANDIDATE).agg(F.count("*").alias("row_count"))
    return card.join(ranks, CANDIDATE).join(sizes, CANDIDATE).select(
        F.col(CANDIDATE).alias("method"), "row_count", "statistical_score", "utility_score", "privacy_score", "overall_score", "grade", "rank"
    )


def _breaks_rule(df: DataFrame, domain: str):
    """Whether a row holds both values of its domain's rule and breaks it."""
    if domain == "mining":
        ratio = F.try_divide("energy_used", "tonnage")
        broken, columns = (F.col("tonnage") > 0) & ((ratio < 2) | (ratio > 4)), ("energy_used", "tonnage")
    elif domain == "healthcare":
        columns = ("blood_pressure_systolic", "blood_pressure_diastolic")
        broken = F.col(columns[0]) <= F.col(columns[1])
    else:
        columns = ("power_output", "max_capacity")
        broken = F.col(columns[0]) > F.col(columns[1])
    return broken & ~missing(df, columns[0]) & ~missing(df, columns[1])


#: The table of each template's domain and the column that its utility score predicts.
DOMAINS = {"mining": ("mine_production", "energy_used"), "healthcare": ("patient_records", "blood_pressure_systolic"), "energy": ("station_output", "power_output")}


def scored_template_synthesis(spark: SparkSession, root: str) -> DataFrame:
    """Template-guided synthesis of the mining, healthcare and energy uploads, each with its full score."""
    out = new_output_dir(spark, "scored_template_synthesis")

    def scored(domain: str) -> DataFrame:
        table, target = DOMAINS[domain]
        df = read_table(spark, root, table).select(*TEMPLATES[domain].schema.names)
        n = df.count()
        sample = syn.schema_guided_synthesis(df, n, SEED, os.path.join(out, domain), template=domain, keep_missing=True)["sample"]
        broken = sample.where(_breaks_rule(sample, domain)).count()
        values = [c for c in df.columns if c not in TEMPLATES[domain].ids]
        report = rep.quality_report(number_rows(df.select(*values)), number_rows(with_candidate(sample.select(*values), domain)), KEYS, target=target)
        return report["scorecard"].select(
            F.lit(domain).alias("domain"), F.lit(n).cast("bigint").alias("input_rows"), F.lit(sample.count()).cast("bigint").alias("output_rows"),
            F.lit(broken).cast("bigint").alias("rule_violations"), "statistical_score", "utility_score", "privacy_score", "overall_score", "grade",
        )

    with ThreadPoolExecutor(len(DOMAINS)) as pool:  # the domains do not depend on each other
        return reduce(DataFrame.unionByName, pool.map(scored, DOMAINS))
