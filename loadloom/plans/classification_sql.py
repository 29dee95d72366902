"""DuckDB SQL query for scoring samples with stored scorecards."""

from loadloom.plans.inputs_sql import IS_COMPLETE, render_per_feature

SCORE_RESIDENCES = f"""
WITH cards AS (
    FROM scorecards
    WHERE isfinite(intercept) AND len(weights) = 10
      AND len(list_filter(weights, lambda weight: isfinite(weight))) = 10
),
samples AS (
    SELECT sample_id, [{render_per_feature("{0}")}] AS features,
           unnest((SELECT list(model_name) FROM cards)) AS model_name
    FROM training_samples
    WHERE {IS_COMPLETE}
),
logits AS (
    SELECT model_name, sample_id, intercept + list_sum(list_transform(
        range(1, 11),
        lambda i: weights[i] * (features[i] - if(isfinite(scaler_means[i]), scaler_means[i], 0))
            / if(isfinite(scaler_scales[i]) AND scaler_scales[i] <> 0, scaler_scales[i], 1)
    )) AS z
    FROM samples JOIN cards USING (model_name)
)
SELECT model_name, sample_id, if(z > 0, 'RS', 'RP') AS predicted_type,
       1 / (1 + exp(-z)) AS prob_rs, greatest(prob_rs, 1 - prob_rs) AS confidence
FROM logits
"""
