"""DuckDB reference queries used to test the ``scorers`` reports."""

from lendscope.plans.common_sql import (
    CONFUSION_COUNTS,
    DEFAULT_COUNTS,
    LABELLED_SCORES,
    engineer_features_sql,
)

CONFUSION_MATRIX = f"""
    SELECT scorer, unnest([1, 0, 1, 0]) AS label, unnest([1, 1, 0, 0]) AS prediction,
        unnest([tp, fp, fn, tn]) AS n
    FROM (SELECT scorer, {CONFUSION_COUNTS} FROM {LABELLED_SCORES} GROUP BY scorer)
"""

CLASSIFICATION_METRICS = f"""
    SELECT scorer, n, (tp + tn) / n AS accuracy, greatest(tp + fn, fp + tn) / n AS majority_accuracy,
        tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
        2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score, log_loss
    FROM (
        SELECT scorer, count(*) AS n, {CONFUSION_COUNTS},
            avg(-ln(greatest(if(target = 1, probability, 1 - probability), 1e-15))) AS log_loss
        FROM {LABELLED_SCORES} GROUP BY scorer
    )
"""

ERROR_RATES_BY_GROUP = f"""
    SELECT scorer, code_gender, age_bucket, count(*) AS n, avg(prediction) AS flag_rate,
        avg(prediction) FILTER (target = 0) AS false_positive_rate,
        avg(1 - prediction) FILTER (target = 1) AS false_negative_rate,
        avg((prediction = target)::INT) AS accuracy
    FROM ({engineer_features_sql(LABELLED_SCORES)}) GROUP BY ALL
"""

CALIBRATION_TABLE = f"""
    SELECT scorer, len([k FOR k IN range(1, 10) IF probability >= k / 10])::INT AS band, {DEFAULT_COUNTS},
        avg(probability) AS mean_probability, defaults / n AS default_rate,
        avg(pow(probability - target, 2)) AS brier
    FROM {LABELLED_SCORES} GROUP BY scorer, band
"""

_THRESHOLDS = f"""(
    SELECT *, (sum(defaults) OVER flagged)::BIGINT AS tp, (sum(n - defaults) OVER flagged)::BIGINT AS fp,
        sum(defaults) OVER whole AS positives, sum(n - defaults) OVER whole AS negatives,
        tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
    FROM (SELECT scorer, probability AS threshold, {DEFAULT_COUNTS} FROM {LABELLED_SCORES} GROUP BY ALL)
    WINDOW whole AS (PARTITION BY scorer), flagged AS (PARTITION BY scorer ORDER BY threshold DESC)
)"""

ROC_CURVE = f"""
    SELECT scorer, threshold, tp, fp, tpr, fpr, (tp + negatives - fp) / (positives + negatives) AS accuracy
    FROM {_THRESHOLDS}
"""

CHEAPEST_CUTOFFS = f"""
    SELECT scorer, miss_cost, threshold, tp, fp, (fp + miss_cost * (positives - tp))::BIGINT AS cost,
        (miss_cost * positives - cost)::BIGINT AS saving
    FROM (
        SELECT scorer, positives, threshold, tp, fp FROM {_THRESHOLDS}
        UNION SELECT scorer, positives, NULL, 0, 0 FROM {_THRESHOLDS}
    ), (SELECT unnest([1, 2, 5, 10, 20]) AS miss_cost)
    QUALIFY row_number() OVER (PARTITION BY scorer, miss_cost ORDER BY cost, threshold DESC NULLS FIRST) = 1
"""

# A labelled score's placement value is the fraction of the opposite class with a lower probability; ties count as 0.5.
_PLACEMENTS = f"""(
    SELECT scorer, target,
        (rank() OVER both_classes + count(*) OVER both_classes - rank() OVER own_class - count(*) OVER own_class)
        / 2 / nullif(count(*) OVER (PARTITION BY scorer) - count(*) OVER (PARTITION BY scorer, target), 0)
            AS placement
    FROM {LABELLED_SCORES}
    WINDOW both_classes AS (PARTITION BY scorer ORDER BY probability),
        own_class AS (PARTITION BY scorer, target ORDER BY probability)
)"""

RANKING_QUALITY = f"""
    SELECT *
    FROM (SELECT scorer, {DEFAULT_COUNTS}, avg(placement) FILTER (target = 1) AS auc FROM {_PLACEMENTS} GROUP BY scorer)
    JOIN (
        SELECT scorer, max(abs(tpr - fpr)) AS ks,
            if(ks IS NULL, NULL, sum(defaults * tp / (tp + fp)) / sum(defaults)) AS average_precision
        FROM {_THRESHOLDS} GROUP BY scorer
    ) USING (scorer)
"""

RANKING_UNCERTAINTY = f"""
    SELECT scorer, count(*) AS n, avg(placement) FILTER (target = 1) AS auc,
        least(0.5, sqrt(
            var_samp(placement) FILTER (target = 1) / sum(target)
            + var_samp(placement) FILTER (target = 0) / sum(1 - target)
        )) AS std_error,
        greatest(auc - 1.96 * std_error, 0) AS auc_low, least(auc + 1.96 * std_error, 1) AS auc_high
    FROM {_PLACEMENTS} GROUP BY scorer HAVING sum(target) >= 2 AND sum(1 - target) >= 2
"""

GAINS_TABLE = f"""
    SELECT *, sum(defaults) OVER (whole ORDER BY decile) / nullif(sum(defaults) OVER whole, 0) AS captured,
        defaults / n / nullif(sum(defaults) OVER whole / sum(n) OVER whole, 0) AS lift
    FROM (
        SELECT scorer, decile, min(probability) AS min_probability, {DEFAULT_COUNTS}
        FROM (
            SELECT *, rank() OVER (PARTITION BY scorer ORDER BY probability DESC) - 1 AS riskier,
                (1 + 10 * riskier // count(*) OVER (PARTITION BY scorer))::INT AS decile
            FROM {LABELLED_SCORES}
        )
        GROUP BY scorer, decile
    )
    WINDOW whole AS (PARTITION BY scorer)
"""

SCORER_SWAP_SETS = f"""
    WITH kept AS (
        SELECT loan_id, target, scorer, prediction FROM {LABELLED_SCORES}
        QUALIFY row_number() OVER (PARTITION BY loan_id, scorer ORDER BY scored_at DESC, probability DESC) = 1
    )
    SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, a.prediction AS prediction_a,
        b.prediction AS prediction_b, {DEFAULT_COUNTS}, avg(target) AS default_rate
    FROM kept a JOIN kept b USING (loan_id, target) WHERE a.scorer < b.scorer GROUP BY ALL
"""
