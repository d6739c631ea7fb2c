"""DuckDB reference queries for the spam evaluation jobs, run against views of the input tables."""

from tallyloom.plans.graph_sql import FIELD_PATTERN
from tallyloom.plans.spam_sql import SCORES_CTE

_JUDGMENTS_CTE = f"""
    judgments AS (
        SELECT fields[1] AS docid, (fields[2] IN ('spam', '1'))::INT AS label
        FROM (SELECT regexp_extract_all(line, '{FIELD_PATTERN}') AS fields FROM spam_judgments)
        WHERE len(fields) >= 2)
"""

_CASES_CTE = f"""
    {SCORES_CTE}, {_JUDGMENTS_CTE},
    cases AS (
        SELECT * FROM scores
        JOIN (SELECT docid, max(label) AS label FROM judgments GROUP BY docid) USING (docid))
"""


def _auc_sql(table: str, keys: str) -> str:
    """Build SQL for ROC-AUC from the rank sum of positives, using average ranks for ties."""
    return f"""
        SELECT {keys}, count(*) FILTER (label = 1) AS n_positive,
               count(*) FILTER (label = 0) AS n_negative,
               (sum(place * label) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                        + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS place
              FROM {table})
        GROUP BY {keys}
    """


RESOLVED_JUDGMENTS_SQL = f"""
    WITH {_JUDGMENTS_CTE}
    SELECT docid, count(*) AS n_judgments, sum(label)::BIGINT AS n_positive, max(label) AS label,
           count(DISTINCT label) = 2 AS conflicting
    FROM judgments GROUP BY docid
"""

AUC_PER_JUDGMENT_SQL = f"""
    WITH {SCORES_CTE}, {_JUDGMENTS_CTE},
    cases AS (
        SELECT model_name, printf('%.5f', score)::DOUBLE AS score, label
        FROM scores JOIN judgments USING (docid))
    SELECT model_name, coalesce(a.n_positive, 0) AS n_positive,
           coalesce(a.n_negative, 0) AS n_negative, if(a.n_positive IS NULL, 0, auc) AS auc
    FROM (SELECT DISTINCT model_name FROM spam_weights)
    LEFT JOIN ({_auc_sql("cases", "model_name")}) a USING (model_name)
"""

AUC_PER_DATASET_SQL = f"""
    WITH {_CASES_CTE},
    scorers AS (
        SELECT model_name AS scorer, dataset, label, score FROM cases
        UNION ALL
        SELECT 'average', dataset, label, avg(score) FROM cases GROUP BY line_id, dataset, label
        UNION ALL
        SELECT 'vote', dataset, label, sum(if(score > 0, 1, -1)) FROM cases
        GROUP BY line_id, dataset, label)
    {_auc_sql("scorers", "scorer, dataset")}
"""

ROC_CURVE_SQL = f"""
    WITH {_CASES_CTE},
    points AS (
        SELECT model_name, printf('%.5f', score)::DOUBLE AS threshold,
               sum(label) AS p, sum(1 - label) AS n
        FROM cases WHERE dataset = 'test' GROUP BY model_name, threshold)
    SELECT model_name, row_number() OVER downward AS point_no, threshold,
           (sum(p) OVER downward)::BIGINT AS tp, (sum(n) OVER downward)::BIGINT AS fp,
           tp / nullif(sum(p) OVER (PARTITION BY model_name), 0) AS tpr,
           fp / nullif(sum(n) OVER (PARTITION BY model_name), 0) AS fpr
    FROM points WINDOW downward AS (PARTITION BY model_name ORDER BY threshold DESC)
"""

CONFUSION_SQL = f"""
    WITH {_CASES_CTE}
    SELECT model_name, dataset,
           count(*) FILTER (score > 0 AND label = 1) AS tp,
           count(*) FILTER (score > 0 AND label = 0) AS fp,
           count(*) FILTER (score <= 0 AND label = 1) AS fn,
           count(*) FILTER (score <= 0 AND label = 0) AS tn,
           tp / nullif(tp + fp, 0) AS spam_precision, tp / nullif(tp + fn, 0) AS spam_recall
    FROM cases GROUP BY model_name, dataset
"""

CALIBRATION_SQL = f"""
    WITH {_CASES_CTE}
    SELECT model_name, least(floor(10 * p), 9)::INT AS band, count(*) AS n_cases,
           avg(p) AS mean_probability, avg(label) AS spam_rate
    FROM (SELECT *, CASE WHEN score > 20 THEN 1 WHEN score < -20 THEN 0
                         ELSE 1 / (1 + exp(-score)) END AS p FROM cases)
    GROUP BY model_name, band
"""
