"""Jobs over the loan book: profiling, validation, labels and serving features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import loans, profile
from meridian.sources.sinks import write_result
from meridian.sources.tables import read_table


def _loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications")


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_missing(_loans(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_duplicates(_loans(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_numeric(_loans(spark, data_dir))


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_categories(_loans(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.class_balance(loans.labelled_loans(_loans(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.class_weights(loans.labelled_loans(_loans(spark, data_dir)))


def loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.loan_features(_loans(spark, data_dir))


def rule_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.rule_predict(loans.labelled_loans(_loans(spark, data_dir)))


def ingest_loan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates raw loans: clean and quarantine tables, and reject counts per rule."""
    checked = write_result(loans.validate_loans(_loans(spark, data_dir)), "loan_applications_checked")
    write_result(checked.where("valid").drop("valid", "reasons"), "loan_applications_clean")
    write_result(checked.where("NOT valid"), "loan_applications_quarantine")
    write_result(loans.reject_counts(checked), "loan_applications_reject_counts")
    return checked.select("loan_id", "valid", "reasons")


# Reference SQL (DuckDB) for the loan jobs.

LABELLED_LOANS_SQL = """
SELECT * FROM (
  SELECT *, CASE lower(trim(loan_status)) WHEN 'charged off' THEN 1 WHEN 'fully paid' THEN 0 END AS label,
         row_number() OVER (PARTITION BY loan_id) AS rn FROM loan_applications)
WHERE rn = 1 AND label IS NOT NULL
"""

CLASS_BALANCE_SQL = f"""
WITH l AS ({LABELLED_LOANS_SQL})
SELECT label, count(*) AS rows, count(*) / (SELECT count(*) FROM l) AS share,
       (SELECT avg(label) FROM l) AS positive_rate,
       (SELECT avg(label) FROM l) NOT BETWEEN 0.1 AND 0.9 AS warning
FROM l GROUP BY label
"""

CLASS_WEIGHTS_SQL = f"""
WITH l AS ({LABELLED_LOANS_SQL})
SELECT loan_id, label, (SELECT count(*) FROM l) / (2.0 * count(*) OVER (PARTITION BY label)) AS weight FROM l
"""

LOAN_FEATURES_SQL = """
SELECT loan_id, fh AS fico_high,
       CASE WHEN int_rate / 1200.0 <> 0 THEN loan_amnt * (int_rate / 1200.0) / (1 - pow(1 + int_rate / 1200.0, -36)) END
         AS installment_calc,
       annual_inc / 100000.0 AS income_scaled, loan_amnt / 100000.0 AS amount_scaled, fh / 850.0 AS fico_scaled
FROM (SELECT *, CASE WHEN fico_range_high IS NULL OR fico_range_high = 0 THEN fico_range_low + 4
                     ELSE fico_range_high END AS fh FROM loan_applications)
"""

RULE_PREDICT_SQL = f"""
WITH l AS (SELECT *, (coalesce(fico_range_low < 650, false) OR grade IN ('F', 'G'))::INT AS p
           FROM ({LABELLED_LOANS_SQL})),
c AS (SELECT count(*) AS n, count_if(p = label) AS ok, count_if(p = 1 AND label = 1) AS tp,
             count_if(p = 1 AND label = 0) AS fp, count_if(p = 0 AND label = 1) AS fn FROM l),
m AS (SELECT n, ok / n AS accuracy, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT n AS loans, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""

PROFILE_DUPLICATES_SQL = """
SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loan_id, loan_status)
                                                          FROM loan_applications)) AS duplicate_rows,
       100.0 * (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loan_id, loan_status)
                                                  FROM loan_applications))) / count(*) AS duplicate_pct
FROM loan_applications
"""

PROFILE_CATEGORIES_SQL = """
WITH p AS (
  SELECT column_name, value FROM (
    UNPIVOT (SELECT term, grade, emp_length, home_ownership, verification_status, purpose, addr_state, loan_status
             FROM loan_applications) ON COLUMNS(*) INTO NAME column_name VALUE value)
  WHERE value IS NOT NULL),
c AS (SELECT column_name, value, count(*) AS count FROM p GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value::BLOB) AS rank,
             count(*) OVER (PARTITION BY column_name) AS distinct_values FROM c)
SELECT column_name, rank::INT AS rank, value, count, distinct_values FROM r WHERE rank <= 10
"""

PROFILE_NUMERIC_SQL = """
WITH p AS (
  SELECT column_name, value FROM (
    UNPIVOT (SELECT loan_amnt::DOUBLE AS loan_amnt, int_rate::DOUBLE AS int_rate, annual_inc::DOUBLE AS annual_inc,
                    dti::DOUBLE AS dti, installment::DOUBLE AS installment, revol_bal::DOUBLE AS revol_bal,
                    revol_util::DOUBLE AS revol_util, fico_range_low::DOUBLE AS fico_range_low,
                    fico_range_high::DOUBLE AS fico_range_high, delinq_2yrs::DOUBLE AS delinq_2yrs,
                    inq_last_6mths::DOUBLE AS inq_last_6mths, open_acc::DOUBLE AS open_acc, pub_rec::DOUBLE AS pub_rec,
                    total_acc::DOUBLE AS total_acc, mort_acc::DOUBLE AS mort_acc,
                    pub_rec_bankruptcies::DOUBLE AS pub_rec_bankruptcies
             FROM loan_applications) ON COLUMNS(*) INTO NAME column_name VALUE value))
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM p GROUP BY 1
"""

INGEST_LOAN_APPLICATIONS_SQL = """
SELECT loan_id, len(r) = 0 AS valid, r AS reasons FROM (
  SELECT loan_id, list_filter([
    CASE WHEN loan_amnt IS NULL THEN 'missing:loan_amnt' WHEN NOT loan_amnt BETWEEN 1000 AND 40000 THEN 'loan_amnt' END,
    CASE WHEN int_rate IS NULL THEN 'missing:int_rate' WHEN NOT int_rate BETWEEN 5 AND 30 THEN 'int_rate' END,
    CASE WHEN annual_inc IS NULL THEN 'missing:annual_inc' WHEN annual_inc < 4000 THEN 'annual_inc' END,
    CASE WHEN dti IS NULL THEN 'missing:dti' WHEN NOT dti BETWEEN 0 AND 40 THEN 'dti' END,
    CASE WHEN fico_range_low IS NULL THEN 'missing:fico_range_low'
         WHEN NOT fico_range_low BETWEEN 300 AND 850 THEN 'fico_range_low' END,
    CASE WHEN fico_range_high IS NULL THEN 'missing:fico_range_high'
         WHEN NOT fico_range_high BETWEEN 300 AND 850 THEN 'fico_range_high' END,
    CASE WHEN installment IS NULL THEN 'missing:installment' WHEN installment < 0 THEN 'installment' END,
    CASE WHEN revol_bal IS NULL THEN 'missing:revol_bal' WHEN revol_bal < 0 THEN 'revol_bal' END,
    CASE WHEN revol_util IS NULL THEN 'missing:revol_util' WHEN NOT revol_util BETWEEN 0 AND 100 THEN 'revol_util' END,
    CASE WHEN delinq_2yrs IS NULL THEN 'missing:delinq_2yrs' WHEN delinq_2yrs < 0 THEN 'delinq_2yrs' END,
    CASE WHEN inq_last_6mths IS NULL THEN 'missing:inq_last_6mths' WHEN inq_last_6mths < 0 THEN 'inq_last_6mths' END,
    CASE WHEN open_acc IS NULL THEN 'missing:open_acc' WHEN open_acc < 0 THEN 'open_acc' END,
    CASE WHEN pub_rec IS NULL THEN 'missing:pub_rec' WHEN pub_rec < 0 THEN 'pub_rec' END,
    CASE WHEN total_acc IS NULL THEN 'missing:total_acc' WHEN total_acc < 0 THEN 'total_acc' END,
    CASE WHEN mort_acc IS NULL THEN 'missing:mort_acc' WHEN mort_acc < 0 THEN 'mort_acc' END,
    CASE WHEN pub_rec_bankruptcies IS NULL THEN 'missing:pub_rec_bankruptcies'
         WHEN pub_rec_bankruptcies < 0 THEN 'pub_rec_bankruptcies' END,
    CASE WHEN coalesce(term IN (' 36 months', ' 60 months'), false) THEN NULL ELSE 'term' END,
    CASE WHEN coalesce(regexp_full_match(grade, '[A-G]'), false) THEN NULL ELSE 'grade' END,
    CASE WHEN coalesce(length(addr_state) = 2, false) THEN NULL ELSE 'addr_state' END,
    CASE WHEN emp_length IS NULL THEN 'emp_length' END,
    CASE WHEN home_ownership IS NULL THEN 'home_ownership' END,
    CASE WHEN verification_status IS NULL THEN 'verification_status' END,
    CASE WHEN purpose IS NULL THEN 'purpose' END], lambda x: x IS NOT NULL) AS r
  FROM loan_applications)
"""
