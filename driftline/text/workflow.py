"""Pipeline for training and evaluating a classifier on labelled text.

A run writes to its output directory in three stages: the tokenised ``corpus`` and
``categories.txt``; the best ``model`` on the dev split and ``dev_scores.json``; then ``scores`` and
the test ``metrics``. Rerunning in the same directory reuses every stage whose inputs are unchanged.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from driftline import __version__
from driftline.operators.splits import in_split
from driftline.sources.delimited import SPLITS
from driftline.sources.lines import read_categories, write_categories
from driftline.sources.output import Output, compute_fingerprint
from driftline.text.classifier import Classifier
from driftline.text.evaluation import classification_report
from driftline.text.features import with_buckets
from driftline.text.selection import DevScore, best_candidate_index, score_candidates
from driftline.text.training import (
    DEFAULT_CANDIDATE_CONFIGS,
    CandidateConfig,
    train_on_tokens,
)

CORPUS_TABLE = "corpus"
CATEGORIES_FILE = "categories.txt"
MODEL_TABLE = "model"


@dataclass(frozen=True)
class TrainingTask:
    """Definition of a text classification task.

    Attributes:
        name: What the labels describe.
        sources: Input files or directories containing the documents.
        preprocess: Returns the documents and label names, and may write to the given output store.
        options: Any other parameters that affect the documents.
        id_field: Name and type of the document ID column.
    """

    name: str
    sources: Sequence[str]
    preprocess: Callable[[Output], tuple[DataFrame, Sequence[str]]]
    options: Mapping[str, object] = field(default_factory=dict)
    id_field: str = "text_id string"


class TrainingRun:
    """Runs the pipeline stages for one task in one output directory."""

    def __init__(
        self,
        task: TrainingTask,
        out: Output,
        settings: Sequence[CandidateConfig] = DEFAULT_CANDIDATE_CONFIGS,
    ):
        self.task = task
        self.out = out
        self.settings = tuple(settings)
        self._corpus_inputs = compute_fingerprint(
            out.spark,
            task.sources,
            __version__,
            task.name,
            sorted(task.options.items()),
        )
        self._model_inputs = f"{self._corpus_inputs} {self.settings}"

    def train(self) -> Classifier:
        """Rebuild the corpus and model if they are missing or stale, then load the saved model."""
        self.out.stage("preprocess", self._corpus_inputs, self._preprocess)
        self.out.stage("train", self._model_inputs, self._fit)
        return Classifier.load(self.out.spark, self.out.path(MODEL_TABLE))

    def evaluate(self, splits: Sequence[str] = SPLITS) -> DataFrame:
        """Train, evaluate on the test split and return ``targets`` and ``scores`` for ``splits``."""
        model = self.train()

        def score_and_evaluate() -> None:
            scored_df = model.score(self._corpus("test", *splits)).drop("buckets")
            test_df = self.out.table("scores", scored_df).filter(in_split("test"))
            write_metrics(self.out, test_df, model.labels)

        self.out.stage("evaluate", f"{self._model_inputs} {splits}", score_and_evaluate)
        return self._read("scores", "scores array<double>").filter(in_split(*splits))

    def labels(self) -> list[str]:
        """Read the label names of the preprocessed corpus."""
        return read_categories(self.out.spark, self.out.path(CATEGORIES_FILE))

    def _preprocess(self) -> None:
        documents_df, labels = self.task.preprocess(self.out)
        self.out.write(
            CATEGORIES_FILE, partial(write_categories, self.out.spark, labels)
        )
        self.out.table(
            CORPUS_TABLE, with_buckets(documents_df), partition_by="split_name"
        )

    def _fit(self) -> None:
        candidates = train_on_tokens(
            self._corpus("train"), self.labels(), self.settings
        )
        scores = score_candidates(self._corpus("dev"), candidates)
        save_best_model(
            self.out, candidates, scores, [asdict(config) for config in self.settings]
        )

    def _corpus(self, *splits: str) -> DataFrame:
        return self._read(CORPUS_TABLE, "buckets array<int>").filter(in_split(*splits))

    def _read(self, table_name: str, column_ddl: str) -> DataFrame:
        schema = (
            f"{self.task.id_field}, targets array<int>, {column_ddl}, split_name string"
        )
        return self.out.spark.read.schema(schema).parquet(self.out.path(table_name))


def save_best_model(
    out: Output,
    candidates: Sequence[Classifier],
    scores: Sequence[DevScore],
    settings: Sequence[Mapping[str, object]],
    f_weight: float = 0.0,
) -> None:
    """Write the best candidate as ``model``, and how all of them did as ``dev_scores.json``."""
    best_idx = best_candidate_index(scores, f_weight)
    out.write(MODEL_TABLE, partial(candidates[best_idx].save, out.spark))
    results = [
        {**config, **asdict(score)}
        for config, score in zip(settings, scores, strict=True)
    ]
    out.summary("dev_scores", {"best": best_idx, "candidates": results})


def write_metrics(
    out: Output, scored_df: DataFrame, labels: Sequence[str], with_auc: bool = True
) -> DataFrame:
    """Write the classification report to the JSON table ``metrics`` and return the saved table."""
    return out.json(
        "metrics", classification_report(scored_df, labels, with_auc=with_auc)
    )
