"""Models that impute missing catalogue values from categorical features: distinct (`id`, `kind`, `feature`) rows.

The features have high cardinality (one per person or word), so model parameters are stored as tables and applied
with joins rather than collected into a single array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsync.operators.dedupe import dedupe_keep_first
from snapsync.operators.joins import adaptive_skew_join
from snapsync.scratch import materialize, save
from snapsync.session import create_local_df
from snapsync.sources.store import Store

_FEATURE_KEY = ["kind", "feature"]

# Smoothing pseudo-count: adding this many average items to every feature shrinks the influence of rare features.
_PRIOR_ITEMS = 2
_RIDGE_PENALTY = 0.01


class EffectsModel:
    """Predicts a numeric label as an intercept plus the mean effect of the item's features for each feature kind.

    An effect is a smoothed target encoding: the shrunken mean deviation of a feature's labels from the global mean.
    A linear regression learns a weight per kind, and is fitted on leave-one-out effects to avoid target leakage.
    """

    def __init__(self, store: Store, name: str) -> None:
        self.effects = store.table(f"{name}_effects")
        self.constants = store.table(f"{name}_constants")

    def fit(
        self,
        features: DataFrame,
        labels: DataFrame,
        kinds: Sequence[str],
        default: float,
    ) -> EffectsModel:
        """Fit on (`id`, `label`) rows and persist the model. With no labels, the model predicts `default`."""
        global_mean = labels.agg(F.coalesce(F.avg("label"), F.lit(default))).first()[0]
        labeled_df = adaptive_skew_join(features, labels, "id").withColumn(
            "deviation", F.col("label") - global_mean
        )
        feature_stats = save(
            labeled_df.groupBy(*_FEATURE_KEY).agg(
                F.sum("deviation").alias("total"), F.count("*").alias("n")
            )
        )

        intercept, kind_weights = global_mean, dict.fromkeys(kinds, 0.0)
        if feature_stats.n_rows:
            leave_one_out = f"(total - deviation) / (n - 1 + {_PRIOR_ITEMS})"
            kind_effects = (
                F.expr(f"coalesce(avg(if(kind = '{kind}', {leave_one_out}, NULL)), 0)")
                for kind in kinds
            )
            encoded_df = (
                adaptive_skew_join(labeled_df, feature_stats.rows, _FEATURE_KEY)
                .groupBy("id", "label")
                .agg(F.array(*kind_effects).alias("x"))
            )
            training_df = materialize(encoded_df).select(
                "label", array_to_vector(F.col("x")).alias("features")
            )
            model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
                training_df
            )
            intercept, kind_weights = model.intercept, dict(
                zip(kinds, map(float, model.coefficients), strict=True)
            )

        weight = F.create_map(
            *(F.lit(item) for pair in kind_weights.items() for item in pair)
        )[F.col("kind")]
        effect = weight * F.expr(f"total / (n + {_PRIOR_ITEMS})")
        self.effects.replace(
            feature_stats.rows.select(*_FEATURE_KEY, effect.alias("effect")),
            _FEATURE_KEY,
        )
        constants_df = create_local_df(
            labels.sparkSession,
            [(intercept, global_mean)],
            "intercept double, baseline double",
        )
        self.constants.replace(constants_df)
        return self

    def predict(self, items: DataFrame, features: DataFrame) -> DataFrame:
        """Add the stored model's `prediction`, and the mean label as `baseline`, to every item."""
        constants = self.constants.read().first()
        effects_df = adaptive_skew_join(
            adaptive_skew_join(features, items, "id", "left_semi"),
            self.effects.read(),
            _FEATURE_KEY,
        )
        kind_effects_df = effects_df.groupBy("id", "kind").agg(
            F.avg("effect").alias("effect")
        )
        scored_df = items.join(
            kind_effects_df.groupBy("id").agg(F.sum("effect").alias("effect")),
            "id",
            "left",
        )
        prediction = F.coalesce("effect", F.lit(0.0)) + constants.intercept
        return scored_df.withColumns(
            {"prediction": prediction, "baseline": F.lit(constants.baseline)}
        ).drop("effect")


class NoisyOrModel:
    """A noisy-OR classifier that predicts the top label for multi-label items.

    Each feature activates a label with a probability estimated from their co-occurrence. The prediction is the label
    most likely to be activated by at least one feature; items with no known features get the most frequent label.
    All rows are counted, but a label whose share of a feature's items is below `min_evidence` is treated as noise and
    gets no weight.
    """

    def __init__(self, store: Store, name: str, min_evidence: float = 0.02) -> None:
        self.min_evidence = min_evidence
        self.evidence = store.table(f"{name}_evidence")
        self.constants = store.table(f"{name}_constants")

    def fit(self, features: DataFrame, labels: DataFrame) -> NoisyOrModel:
        """Fit on `id` and `labels` (a non-empty array of distinct strings) and persist the model."""
        # Each item has exactly one label at index 0, so counting those gives the items per feature in the same pass.
        labeled_df = adaptive_skew_join(features, labels, "id").select(
            *_FEATURE_KEY, F.posexplode("labels").alias("index", "label")
        )
        cooccurrence_df = materialize(
            labeled_df.groupBy(*_FEATURE_KEY, "label").agg(
                F.count("*").alias("n"), F.expr("count_if(index = 0) AS n_first")
            )
        )
        item_counts_df = cooccurrence_df.groupBy(*_FEATURE_KEY).agg(
            F.sum("n_first").alias("n_items")
        )
        probabilities_df = cooccurrence_df.join(
            item_counts_df, _FEATURE_KEY
        ).withColumn("share", F.expr(f"n / (n_items + {_PRIOR_ITEMS})"))
        evidence_df = probabilities_df.filter(F.col("share") >= self.min_evidence)
        self.evidence.replace(
            evidence_df.selectExpr(
                *_FEATURE_KEY, "label", "bigint(-1e9 * ln(1 - share)) AS weight"
            )
        )

        label_counts_df = (
            labels.select(F.explode("labels").alias("label")).groupBy("label").count()
        )
        self.constants.replace(
            label_counts_df.agg(
                F.expr("min_by(label, struct(-count, label)) AS baseline")
            )
        )
        return self

    def predict(self, items: DataFrame, features: DataFrame) -> DataFrame:
        """Add the stored model's `prediction`, and the most frequent label as `baseline`, to every item."""
        baseline = F.lit(self.constants.read().first().baseline).cast("string")
        evidence_df = adaptive_skew_join(
            adaptive_skew_join(features, items, "id", "left_semi"),
            self.evidence.read(),
            _FEATURE_KEY,
        )
        scores_df = evidence_df.groupBy("id", "label").agg(
            F.sum("weight").alias("score")
        )
        top_label_df = dedupe_keep_first(
            scores_df, ["id"], [F.desc("score"), "label"]
        ).selectExpr("id", "label AS prediction")
        predictions_df = items.join(top_label_df, "id", "left")
        return predictions_df.withColumns(
            {"prediction": F.coalesce("prediction", baseline), "baseline": baseline}
        )
