"""DuckDB reference queries for the spam jobs, run against views of the input tables."""

from tallyloom.plans.graph_sql import FIELD_PATTERN

_INSTANCES_CTE = f"""
    checked AS (
        SELECT line_id, dataset, fields,
               CASE WHEN len(fields) < 2 THEN 'short'
                    WHEN len([f FOR f IN fields[3:]
                              IF NOT regexp_full_match(f, '[+-]?[0-9]{{1,18}}')]) > 0
                    THEN 'bad_feature' ELSE 'ok' END AS status
        FROM (SELECT *, regexp_extract_all(coalesce(line, ''), '{FIELD_PATTERN}') AS fields
              FROM spam_instances)),
    instances AS MATERIALIZED (
        SELECT line_id, dataset, fields[1] AS docid, (fields[2] = 'spam')::INT AS label,
               TRY_CAST(fields[3:] AS BIGINT[]) AS features
        FROM checked WHERE status = 'ok')
"""

SCORES_CTE = f"""
    {_INSTANCES_CTE},
    sums AS (
        SELECT model_name, line_id, sum(weight) AS score
        FROM (SELECT line_id, unnest(features) AS feature FROM instances)
        JOIN spam_weights USING (feature) GROUP BY model_name, line_id),
    scores AS MATERIALIZED (
        SELECT model_name, line_id, dataset, docid, coalesce(score, 0) AS score
        FROM (SELECT *, unnest((SELECT list(DISTINCT model_name) FROM spam_weights)) AS model_name
              FROM instances)
        LEFT JOIN sums USING (model_name, line_id))
"""

PREDICTED_LABEL_EXPR = "if(score > 0, 'spam', 'ham') AS label"

CHECKED_INSTANCES_SQL = f"""
    WITH {_INSTANCES_CTE}
    SELECT line_id, dataset, status, docid, label, features
    FROM checked LEFT JOIN instances USING (line_id, dataset)
"""

FEATURE_STATISTICS_SQL = f"""
    WITH {_INSTANCES_CTE},
    counts AS (
        SELECT feature, count(*) FILTER (label = 1) AS n_spam, count(*) FILTER (label = 0) AS n_ham
        FROM (SELECT label, unnest(list_distinct(features)) AS feature
              FROM instances WHERE dataset != 'test')
        GROUP BY feature)
    SELECT feature, n_spam, n_ham, count(weight)::INT AS n_models,
           coalesce(sum(weight) / (SELECT count(DISTINCT model_name) FROM spam_weights), 0)
               AS mean_weight
    FROM counts LEFT JOIN spam_weights USING (feature) GROUP BY feature, n_spam, n_ham
"""

PREDICTIONS_SQL = f"""
    WITH {SCORES_CTE}
    SELECT model_name, line_id, docid, score, printf('%.5f', score) AS score_text, {PREDICTED_LABEL_EXPR}
    FROM scores
"""

AVERAGED_PREDICTIONS_SQL = f"""
    WITH {SCORES_CTE}
    SELECT *, {PREDICTED_LABEL_EXPR}
    FROM (SELECT line_id, docid, avg(score) AS score FROM scores GROUP BY line_id, docid)
"""

VOTED_PREDICTIONS_SQL = f"""
    WITH {SCORES_CTE}
    SELECT *, {PREDICTED_LABEL_EXPR}
    FROM (SELECT line_id, docid,
                 2 * count(*) FILTER (score > 0 AND model_name IN ('model_x', 'model_y'))
                     - 2::DOUBLE AS score
          FROM scores GROUP BY line_id, docid)
"""
