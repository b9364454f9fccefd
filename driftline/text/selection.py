"""Model selection based on each candidate classifier's dev split metrics."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_repeat, flatten

from driftline.text.classifier import Classifier
from driftline.text.evaluation import label_metrics

# Weight of macro F in the blended score; macro AUC gets the remainder.
DEFAULT_F_WEIGHT = 0.5


@dataclass(frozen=True)
class DevScore:
    """A candidate's dev metrics. AUC is averaged over labels with both classes, or 0.5 if none."""

    n_dev: int = 0
    macro_auc: float = 0.5
    macro_f: float = 0.0

    @classmethod
    def of(cls, metric_rows: Sequence[Row]) -> "DevScore":
        """Macro-average one classifier's rows from :func:`label_metrics`."""
        if not metric_rows:
            return cls()
        aucs = [row.auc for row in metric_rows if row.auc is not None] or [
            cls.macro_auc
        ]
        n_dev = metric_rows[0].n_positive + metric_rows[0].n_negative
        return cls(n_dev, fmean(aucs), fmean(row.f_score for row in metric_rows))

    def blend(self, f_weight: float) -> float:
        """Return the weighted mean of macro AUC and macro F."""
        return (1 - f_weight) * self.macro_auc + f_weight * self.macro_f


def score_candidates(
    dev_df: DataFrame, candidates: Sequence[Classifier]
) -> list[DevScore]:
    """Evaluate classifiers that share the same labels on ``dev_df`` in a single pass."""
    combined_model = Classifier.combine(
        {str(i): model for i, model in enumerate(candidates)}
    )
    targets = flatten(array_repeat("targets", len(candidates)))
    scored_df = combined_model.score(dev_df).withColumn("targets", targets)
    metric_rows = label_metrics(scored_df, combined_model.labels).collect()
    return [
        DevScore.of(
            [
                row
                for row in metric_rows
                if row.label_name.startswith(f"{candidate_idx}/")
            ]
        )
        for candidate_idx in range(len(candidates))
    ]


def best_candidate_index(scores: Sequence[DevScore], f_weight: float = 0.0) -> int:
    """Return the index with the highest blend of macro AUC and macro F; ties go to the first."""
    blended_scores = [score.blend(f_weight) for score in scores]
    return blended_scores.index(max(blended_scores))
