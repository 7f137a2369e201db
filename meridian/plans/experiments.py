"""Experiment jobs over the stored tables.

Each job takes a session and the folder holding the tables and returns the
result DataFrame.  Customers come from ``customer_outcomes``; requests from
``prediction_requests``; the catalogue from ``experiments`` and
``experiment_variants``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import assignment, experiments, impact, winners
from meridian.sources.sinks import write_result
from meridian.sources.tables import read_table


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_outcomes")


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control vs treatment conversion per experiment, written to the readout table."""
    result = experiments.readout(_customers(spark, data_dir))
    return write_result(result, "experiment_readout")


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yates chi-square of conversion per experiment with Cramér's V and the lift interval."""
    return experiments.chi_square_test(_customers(spark, data_dir))


def bonferroni_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chi-square report judged at alpha .05 split over two comparisons."""
    tests = experiments.bonferroni(experiments.chi_square_test(_customers(spark, data_dir)))
    return tests.select("experiment_id", "chi2", "chi_p", "corrected_alpha", "significant", "confidence_level", "ci_low", "ci_high")


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t test of revenue per customer, per experiment."""
    return experiments.welch_t_test(_customers(spark, data_dir), value="revenue")


def sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers needed per arm for several relative effects, per experiment."""
    return experiments.sample_size(_customers(spark, data_dir), read_table(spark, data_dir, "experiments"))


def futility_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Futility grade and next look date per experiment."""
    return experiments.futility_outlook(_customers(spark, data_dir), read_table(spark, data_dir, "experiments"))


def heuristic_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving-side stop rule per experiment."""
    return experiments.heuristic_stopping(_customers(spark, data_dir))


def daily_stopping_looks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early-stopping decision at every daily look of every experiment."""
    return experiments.daily_stopping_looks(_customers(spark, data_dir), read_table(spark, data_dir, "experiments"))


def variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant summary and winner-selection eligibility per experiment."""
    return winners.variant_table(_customers(spark, data_dir))


def winner_by_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    return winners.winner_by_significance(winners.variant_table(_customers(spark, data_dir)))


def winner_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return winners.winner_by_business(winners.variant_table(_customers(spark, data_dir)))


def winner_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return winners.winner_combined(winners.variant_table(_customers(spark, data_dir)))


def winner_risk_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return winners.winner_risk_adjusted(winners.variant_table(_customers(spark, data_dir)))


def impact_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and outcome metric: effect, p-value, annual impact, advice."""
    return impact.impact_test(_customers(spark, data_dir), read_table(spark, data_dir, "experiments"))


def impact_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, certainty and risk of every tested business effect."""
    return impact.impact_risk(_customers(spark, data_dir))


def stopping_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each experiment should stop as of its latest look."""
    return experiments.stopping_advice(_customers(spark, data_dir), read_table(spark, data_dir, "experiments"))


def impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impact tests rolled up per experiment."""
    return impact.impact_report(impact_test(spark, data_dir))


def assign_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5-parity arm of every user seen in the request log."""
    return assignment.assign_arm(read_table(spark, data_dir, "prediction_requests"))


def assign_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash bucket and configured group of every (experiment, user) in the request log."""
    return assignment.assign_bucket(
        read_table(spark, data_dir, "prediction_requests"), read_table(spark, data_dir, "experiment_variants")
    )


def arm_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose logged arm changed within an experiment."""
    return assignment.arm_consistency(read_table(spark, data_dir, "prediction_requests"))


# Reference SQL (DuckDB) for the experiment jobs.  The normal CDF is given by
# the Numerical Recipes erfc approximation (fractional error below 1.2e-7),
# independent of the rational approximation the jobs use.

NORMAL_CDF_SQL_MACROS = """
CREATE OR REPLACE TEMP MACRO erfc_pos(z) AS (1 / (1 + 0.5 * z)) * exp(-z * z - 1.26551223 + (1 / (1 + 0.5 * z)) * (1.00002368
  + (1 / (1 + 0.5 * z)) * (0.37409196 + (1 / (1 + 0.5 * z)) * (0.09678418 + (1 / (1 + 0.5 * z)) * (-0.18628806
  + (1 / (1 + 0.5 * z)) * (0.27886807 + (1 / (1 + 0.5 * z)) * (-1.13520398 + (1 / (1 + 0.5 * z)) * (1.48851587
  + (1 / (1 + 0.5 * z)) * (-0.82215223 + (1 / (1 + 0.5 * z)) * 0.17087277)))))))));
CREATE OR REPLACE TEMP MACRO phi(x) AS CASE WHEN x >= 0 THEN 1 - 0.5 * erfc_pos(x / sqrt(2))
                                            ELSE 0.5 * erfc_pos(-x / sqrt(2)) END;
"""

ARM_COUNTS_SQL = """
SELECT experiment_id, count_if(arm = 'control') AS nc, count_if(arm = 'treatment') AS nt,
       count_if(arm = 'control' AND coalesce(converted, false)) AS sc,
       count_if(arm = 'treatment' AND coalesce(converted, false)) AS st
FROM (SELECT *, lower(trim(experiment_group)) AS arm FROM customer_outcomes)
WHERE arm IN ('control', 'treatment') GROUP BY 1
"""

_READOUT_BODY = f"""
WITH c AS ({ARM_COUNTS_SQL}),
r AS (SELECT *, sc / nc AS pc, st / nt AS pt, st / nt - sc / nc AS lift FROM c WHERE nc > 0 AND nt > 0),
y AS (SELECT *, sc::DOUBLE AS a, (nc - sc)::DOUBLE AS b, st::DOUBLE AS cc, (nt - st)::DOUBLE AS d FROM r),
x AS (SELECT *, a + b + cc + d AS nn, (a + b) * (cc + d) * (a + cc) * (b + d) AS margins,
             (sc + st) / (nc + nt) AS pool FROM y),
s AS (SELECT *, CASE WHEN margins > 0 THEN nn * pow(greatest(abs(a * d - b * cc) - nn / 2, 0), 2) / margins ELSE 0 END AS chi2,
             sqrt(pool * (1 - pool) * (1 / nc + 1 / nt)) AS sep,
             sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt) AS sew FROM x)
SELECT experiment_id, nc AS n_control, nt AS n_treatment, pc, pt, lift, CASE WHEN pc = 0 THEN 0 ELSE lift / pc END AS relative_lift,
       chi2, CASE WHEN chi2 > 0 THEN 2 * (1 - phi(sqrt(chi2))) ELSE 1 END AS chi_p,
       CASE WHEN sep > 0 THEN lift / sep ELSE 0 END AS z,
       2 * (1 - phi(abs(CASE WHEN sep > 0 THEN lift / sep ELSE 0 END))) AS z_p,
       lift - 1.959964 * sew AS ci_low, lift + 1.959964 * sew AS ci_high,
       phi(abs(lift) * sqrt((nc + nt) / 2.0 / 2) - 1.959964) AS power
FROM s
"""

EXPERIMENT_READOUT_SQL = NORMAL_CDF_SQL_MACROS + _READOUT_BODY

HEURISTIC_STOPPING_SQL = f"""
WITH c AS ({ARM_COUNTS_SQL}),
r AS (SELECT experiment_id, nc + nt AS total, CASE WHEN nt > 0 THEN st / nt ELSE 0 END AS pt,
             CASE WHEN nc > 0 THEN sc / nc ELSE 0 END AS pc FROM c)
SELECT experiment_id, total,
       CASE WHEN (pt > 1.1 * pc AND total > 200) OR total > 2000 THEN 'stop' ELSE 'continue' END AS decision,
       CASE WHEN pt > 1.1 * pc AND total > 200 THEN 0.9 WHEN total > 2000 THEN 0.7 ELSE 0.5 END AS confidence
FROM r
"""

FUTILITY_OUTLOOK_SQL = NORMAL_CDF_SQL_MACROS + f"""
WITH r AS ({_READOUT_BODY}),
j AS (SELECT r.experiment_id, r.power, r.n_control + r.n_treatment AS total,
             ((epoch_us(TIMESTAMPTZ '2026-11-01 00:00:00+00') - epoch_us(e.start_date)) // 86400000000)::INT AS age_days
      FROM r JOIN experiments e USING (experiment_id)),
k AS (SELECT *, CASE WHEN age_days < 7 THEN 2 WHEN age_days < 14 THEN 3 ELSE 7 END AS step FROM j)
SELECT experiment_id, power, CASE WHEN power < 0.3 THEN 'high' WHEN power < 0.6 THEN 'moderate' ELSE 'low' END AS futility,
       age_days, TIMESTAMPTZ '2026-11-01 00:00:00+00' + to_days(CASE WHEN total < 100 THEN least(step, 3) ELSE step END)
         AS next_look
FROM k
"""

VARIANT_COMPARISON_SQL = NORMAL_CDF_SQL_MACROS + f"""
WITH r AS ({_READOUT_BODY}),
v AS (SELECT experiment_id, arm AS variant, count(*) AS sample_size,
             avg(coalesce(converted, false)::INT) AS conversion_rate, avg(coalesce(revenue, 0)) AS revenue_per_user
      FROM (SELECT *, lower(trim(experiment_group)) AS arm FROM customer_outcomes)
      WHERE arm IN ('control', 'treatment') GROUP BY ALL)
SELECT v.experiment_id, variant, sample_size, conversion_rate, revenue_per_user,
       sample_size / sum(sample_size) OVER e AS traffic,
       CASE WHEN variant = 'treatment' THEN r.chi_p END AS p_value,
       coalesce(CASE WHEN variant = 'treatment' THEN r.chi_p END < 0.05, false) AS significant,
       count(*) OVER e >= 2 AND min(sample_size) OVER e >= 1000 AS eligible,
       max(conversion_rate) OVER e AS best_rate, min(conversion_rate) OVER e AS worst_rate,
       max(conversion_rate) OVER e - min(conversion_rate) OVER e AS rate_range, sum(sample_size) OVER e AS total
FROM v LEFT JOIN r USING (experiment_id)
WINDOW e AS (PARTITION BY v.experiment_id)
"""

_VARIANTS_WITH_CONTROL = f"""
vc AS ({VARIANT_COMPARISON_SQL.replace(NORMAL_CDF_SQL_MACROS, '')}),
e AS (SELECT *, 0.4 * least(1, 10 * conversion_rate) + 0.6 * least(1, revenue_per_user / 100) AS business
      FROM vc WHERE eligible),
k AS (SELECT experiment_id, conversion_rate AS c_rate, revenue_per_user AS c_rev, sample_size AS c_size, business AS c_b
      FROM e WHERE variant = 'control'),
w AS (SELECT e.*, k.c_rate, k.c_rev, k.c_size, k.c_b, variant = 'control' AS is_control,
             CASE WHEN variant = 'control' THEN 0 ELSE conversion_rate - k.c_rate END AS lift
      FROM e LEFT JOIN k USING (experiment_id))
"""

WINNER_BY_SIGNIFICANCE_SQL = NORMAL_CDF_SQL_MACROS + f"""
WITH {_VARIANTS_WITH_CONTROL},
s AS (SELECT *, CASE WHEN NOT is_control AND significant THEN conversion_rate WHEN is_control THEN -1 ELSE -2 END AS score
      FROM w)
SELECT experiment_id, arg_max(variant, (score, is_control, -ascii(variant))) AS winner,
       arg_max(CASE WHEN is_control THEN 0.5 ELSE least(0.99, (1 - p_value) * (1 + lift)) END,
               (score, is_control, -ascii(variant))) AS confidence,
       arg_max(CASE WHEN abs(lift) < 0.02 OR sample_size < 2000 THEN 'medium' ELSE 'low' END,
               (score, is_control, -ascii(variant))) AS risk
FROM s GROUP BY 1
"""

WINNER_BY_BUSINESS_SQL = NORMAL_CDF_SQL_MACROS + f"""
WITH {_VARIANTS_WITH_CONTROL},
b AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY business DESC, is_control DESC, variant) AS rn FROM w)
SELECT experiment_id, variant AS winner, business AS score, least(0.95, 0.5 + business - c_b) AS confidence,
       CASE WHEN revenue_per_user < 0 THEN 'high' WHEN NOT significant THEN 'medium' ELSE 'low' END AS risk
FROM b WHERE rn = 1
"""

WINNER_COMBINED_SQL = NORMAL_CDF_SQL_MACROS + f"""
WITH {_VARIANTS_WITH_CONTROL},
c AS (SELECT *, 0.4 * CASE WHEN significant AND NOT is_control THEN least(0.99, (1 - p_value) * (1 + abs(lift))) ELSE 0.5 END
                + 0.6 * business AS combined FROM w),
b AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY combined DESC, is_control DESC, variant) AS rn FROM c)
SELECT experiment_id, variant AS winner, combined, combined AS confidence,
       CASE WHEN is_control THEN 'high'
            WHEN (NOT significant)::INT + (NOT coalesce(revenue_per_user > c_rev, false))::INT = 0 THEN 'low'
            WHEN (NOT significant)::INT + (NOT coalesce(revenue_per_user > c_rev, false))::INT = 1 THEN 'medium'
            ELSE 'high' END AS risk
FROM b WHERE rn = 1
"""

WINNER_RISK_ADJUSTED_SQL = NORMAL_CDF_SQL_MACROS + f"""
WITH {_VARIANTS_WITH_CONTROL},
p AS (SELECT *, least(0.5, CASE WHEN sample_size < 2000 THEN 0.1 ELSE 0 END + CASE WHEN NOT significant THEN 0.2 ELSE 0 END
                 + CASE WHEN c_rate <> 0 AND abs(lift / c_rate) > 0.5 THEN 0.15 ELSE 0 END
                 + CASE WHEN NOT is_control AND 2 * 1.959964 * sqrt(c_rate * (1 - c_rate) / c_size
                        + conversion_rate * (1 - conversion_rate) / sample_size) > 0.1 THEN 0.1 ELSE 0 END) AS penalty
      FROM w),
b AS (SELECT *, business * (1 - penalty) AS adjusted FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY adjusted DESC, is_control DESC, variant) AS rn FROM b)
SELECT experiment_id, variant AS winner, adjusted, penalty FROM r WHERE rn = 1
"""

ASSIGN_ARM_SQL = """
SELECT user_id, CASE WHEN ('0x' || right(md5(user_id), 1))::INT % 2 = 0 THEN 'control' ELSE 'treatment' END AS arm
FROM (SELECT DISTINCT user_id FROM prediction_requests)
"""

ASSIGN_BUCKET_SQL = """
WITH p AS (SELECT DISTINCT experiment_id, user_id FROM prediction_requests),
b AS (SELECT *, (('0x' || left(md5(experiment_id || ':' || user_id), 16))::UBIGINT % 100)::INT AS bucket FROM p),
g AS (SELECT experiment_id, name, (traffic_allocation * 100)::INT AS width,
             sum((traffic_allocation * 100)::INT) OVER (PARTITION BY experiment_id ORDER BY ord, group_id) AS hi
      FROM experiment_variants)
SELECT b.experiment_id, b.user_id, b.bucket, g.name AS group_name
FROM b LEFT JOIN g ON g.experiment_id = b.experiment_id AND b.bucket >= g.hi - g.width AND b.bucket < g.hi
"""

ARM_CONSISTENCY_SQL = """
SELECT experiment_id, user_id, count(DISTINCT arm) AS arms, count(*) AS requests, min(ts) AS first_ts
FROM prediction_requests GROUP BY ALL HAVING count(DISTINCT arm) >= 2
"""

IMPACT_TEST_SQL = """
WITH c AS (SELECT *, lower(trim(experiment_group)) AS arm FROM customer_outcomes
           WHERE lower(trim(experiment_group)) IN ('control', 'treatment')),
s AS (SELECT experiment_id, arm, 'conversion' AS metric, converted::INT::DOUBLE AS v FROM c
      UNION ALL SELECT experiment_id, arm, 'revenue', revenue FROM c
      UNION ALL SELECT experiment_id, arm, 'engagement_score', engagement_score FROM c
      UNION ALL SELECT experiment_id, arm, 'lifetime_value', lifetime_value FROM c
      UNION ALL SELECT experiment_id, arm, 'retention', retained::INT::DOUBLE FROM c),
g AS (SELECT experiment_id, metric, count(v) FILTER (WHERE arm = 'control') AS nc,
             count(v) FILTER (WHERE arm = 'treatment') AS nt,
             avg(v) FILTER (WHERE arm = 'control') AS mc, avg(v) FILTER (WHERE arm = 'treatment') AS mt,
             var_samp(v) FILTER (WHERE arm = 'control') AS vc, var_samp(v) FILTER (WHERE arm = 'treatment') AS vt
      FROM s WHERE v IS NOT NULL GROUP BY ALL),
k AS (SELECT * FROM g WHERE nc >= 100 AND nt >= 100 AND sqrt(vc) > 0 AND sqrt(vt) > 0 AND mc >= 0),
t AS (SELECT *, mt - mc AS impact,
             (mc * nc + mt * nt) / (nc + nt) AS pool,
             pow(vc / nc + vt / nt, 2) / (pow(vc / nc, 2) / (nc - 1) + pow(vt / nt, 2) / (nt - 1)) AS df FROM k),
u AS (SELECT *, CASE WHEN metric = 'conversion' THEN impact / sqrt(pool * (1 - pool) * (1 / nc + 1 / nt))
                     ELSE impact / sqrt(vc / nc + vt / nt) END AS stat FROM t),
x AS (SELECT *, CASE WHEN metric <> 'conversion' AND df <= 30 THEN stat * sqrt(df / (df + stat * stat)) ELSE stat END AS x
      FROM u),
p AS (SELECT *, 2 * (1 - 0.5 * (1 + sqrt(1 - exp(-2 * x * x / pi())))) AS p_value FROM x),
d AS (SELECT experiment_id, greatest(1, ((epoch_us(coalesce(end_date, TIMESTAMPTZ '2026-11-01 00:00:00+00'))
                                          - epoch_us(start_date)) // 86400000000)::INT) AS days FROM experiments)
SELECT experiment_id, metric, impact, CASE WHEN mc <> 0 THEN impact / mc END AS relative, p_value,
       impact * 365.0 / coalesce(days, 1) AS annual,
       CASE WHEN p_value >= 0.1 OR impact <= 0 THEN 'reject' WHEN p_value >= 0.05 THEN 'test_more'
            WHEN impact / mc > 0.05 THEN 'strongly_implement' ELSE 'implement' END AS recommendation
FROM p LEFT JOIN d USING (experiment_id)
"""

IMPACT_REPORT_SQL = f"""
SELECT experiment_id, count(*) AS metrics, count_if(p_value < 0.05) AS significant,
       count_if(p_value < 0.05) / count(*) AS significance_rate, count_if(p_value < 0.05 AND impact > 0) AS positive,
       count_if(p_value < 0.05 AND impact < 0) AS negative, max(annual) FILTER (WHERE metric = 'revenue') AS revenue_annual
FROM ({IMPACT_TEST_SQL}) GROUP BY 1
"""

CHI_SQUARE_TEST_SQL = NORMAL_CDF_SQL_MACROS + f"""
SELECT experiment_id, n_control, n_treatment, chi2, chi_p, chi_p < 0.05 AS significant,
       sqrt(chi2 / (n_control + n_treatment)) AS cramers_v, ci_low, ci_high
FROM ({_READOUT_BODY})
"""

BONFERRONI_READOUT_SQL = NORMAL_CDF_SQL_MACROS + f"""
SELECT experiment_id, chi2, chi_p, 0.025 AS corrected_alpha, chi_p < 0.025 AS significant, 0.975 AS confidence_level, ci_low, ci_high
FROM ({_READOUT_BODY})
"""
