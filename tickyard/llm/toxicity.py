"""Toxicity classification with weak supervision (Ratner et al., "Data programming", 2016).

1. Voters (labelling functions): fixed lexicons and patterns, plus lexicons mined from available labels in any language.
2. A label model learns the voters' accuracies and correlations from their votes on the whole corpus.
3. A linear classifier on words, stems and votes is trained on the label model's probabilities. It also learns
   terms that no voter covers but that co-occur with the voters' terms.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit

from tickyard.llm.documents import (
    doc_id,
    deduplicate_labels,
    sample_training_data,
    sanitize_text,
)
from tickyard.llm.label_model import LabelModel
from tickyard.llm.learning import LinearClassifier
from tickyard.llm.tasks import flatten_lists, build_list_array, map_texts
from tickyard.llm.voters import (
    PATTERNS,
    SEED_LEXICONS,
    TERM_SIZES,
    Features,
    Lexicon,
    TermIndex,
    Terms,
    Voters,
    get_term_kinds,
    hash_whole_words,
)
from tickyard.session import materialize_as_parquet

# Capped because each text's votes are packed into a bitmask, and the distinct bitmasks are collected to the driver.
MAX_VOTERS = 20
# A term predicts toxicity if its count in toxic texts, and that count's share of its total, reach these thresholds.
_MIN_OCCURRENCES = 5
_MIN_PRECISION = 0.6
# Mined terms also occur in non-toxic texts, so a single hit doesn't trigger a vote.
_MINED_HITS = 2
_MAX_TERMS = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model: the feature extractor, the label model and the classifier."""

    features: Features
    label_model: LabelModel
    classifier: LinearClassifier

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        lexicons: Mapping[str, str] = SEED_LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
        max_training_rows: int = 20_000,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Fit the model on documents and ``labels_df`` (``doc_id`` and ``label``, 1 = toxic), which may be empty.

        Lexicons are mined from at most ``max_training_rows`` labelled documents, and the classifier is fitted on
        at most as many documents with the label model's labels. Null labels and labels of unknown ids are ignored.
        """
        if len(lexicons) + len(patterns) + len(TERM_SIZES) > MAX_VOTERS:
            raise ValueError(
                f"There may be {MAX_VOTERS - len(TERM_SIZES)} lexicons and patterns at most."
            )
        deduped_labels_df = materialize_as_parquet(
            deduplicate_labels(labels_df), "labels"
        )
        mined = _mine_lexicons(
            sample_training_data(docs_df, deduped_labels_df, max_training_rows, seed)
        )
        voters = Voters(
            {name: Lexicon(hash_whole_words(words)) for name, words in lexicons.items()}
            | mined,
            patterns,
        )
        label_model = _fit_label_model(docs_df, deduped_labels_df, voters)

        def label_batch(batch: pa.RecordBatch):
            return (
                batch["doc_id"],
                label_model.posterior(voters.votes(Terms(batch["text"]))),
                batch["text"],
            )

        sample_df = sample_training_data(
            docs_df, docs_df.select(doc_id()).distinct(), max_training_rows, seed + 1
        )
        train_df = materialize_as_parquet(
            map_texts(sample_df, label_batch, "doc_id long, label double, text string"),
            "weak",
        )
        features = Features(
            TermIndex(
                np.concatenate([_select_predictive_terms(train_df), voters.index.terms])
            ),
            voters,
        )
        targets, row_idx, feature_ids = _find_term_occurrences(train_df, features)
        return cls(
            features,
            label_model,
            LinearClassifier.fit(row_idx, feature_ids, len(features), targets),
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each input row: the toxicity probability, based only on its full text.

        Null and empty texts score the same as any text with no known terms. Null and duplicate ids are preserved.
        """
        features = self.features
        classifier = self.classifier

        def score_batch(batch: pa.RecordBatch):
            return batch["doc_id"], classifier.probabilities(
                *features.found_in(Terms(batch["text"])), len(batch)
            )

        return map_texts(
            docs_df.select(doc_id(), sanitize_text()),
            score_batch,
            "doc_id long, score double",
        )


def _select_predictive_terms(df: DataFrame) -> np.ndarray:
    """Return the terms associated with a high ``label``, in descending order of frequency in toxic texts."""

    def count_terms(batch: pa.RecordBatch):
        text_terms = Terms(batch["text"]).per_text()
        unique_terms, inverse, counts = np.unique(
            np.concatenate(text_terms), return_inverse=True, return_counts=True
        )
        labels = np.repeat(
            batch["label"].to_numpy(), [len(terms) for terms in text_terms]
        )
        return (
            unique_terms.view(np.int64),
            counts,
            np.bincount(inverse[labels >= 0.5], minlength=len(unique_terms)),
        )

    by_term = map_texts(df, count_terms, "term long, uses long, toxic long").groupBy(
        "term"
    )
    totals_df = by_term.agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic"))
    predictive_df = totals_df.filter(
        col("toxic") >= greatest(lit(_MIN_OCCURRENCES), _MIN_PRECISION * col("uses"))
    )
    return (
        predictive_df.orderBy(desc("toxic"), "term")
        .limit(_MAX_TERMS)
        .toArrow()["term"]
        .to_numpy()
        .view(np.uint64)
    )


def _find_term_occurrences(
    df: DataFrame, index: TermIndex | Features
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row labels, plus the row index and term id of each occurrence of an indexed term."""

    def extract_terms(batch: pa.RecordBatch):
        row_idx, term_ids = index.found_in(Terms(batch["text"]))
        lists = build_list_array(
            term_ids[np.argsort(row_idx, kind="stable")],
            np.bincount(row_idx, minlength=len(batch)),
        )
        return batch["doc_id"], batch["label"].cast(pa.float64()), lists

    table = (
        map_texts(df, extract_terms, "doc_id long, label double, terms array<long>")
        .toArrow()
        .sort_by("doc_id")
    )
    return table["label"].to_numpy(), *flatten_lists(table["terms"])


def _mine_lexicons(labelled_df: DataFrame) -> dict[str, Lexicon]:
    """Build a small lexicon for each term kind by greedy set cover of the toxic texts.

    Each step selects the most frequent term among the texts that still have few hits. This excludes rare, benign
    words from a heavily duplicated toxic text.
    """
    index = TermIndex(_select_predictive_terms(labelled_df))
    labels, all_rows, all_terms = _find_term_occurrences(
        labelled_df.filter("label = 1"), index
    )
    lexicons = {}
    for kind, size in enumerate(TERM_SIZES):
        kind_mask = get_term_kinds(index.terms[all_terms]) == kind
        rows = all_rows[kind_mask]
        terms = all_terms[kind_mask]
        selected = []
        hits = np.zeros(len(labels), np.int64)
        while (gains := np.bincount(terms, minlength=1)).max() >= _MIN_OCCURRENCES:
            selected.append(gains.argmax())
            np.add.at(hits, rows[terms == selected[-1]], 1)
            is_candidate = (hits[rows] < 2 * _MINED_HITS) & (terms != selected[-1])
            rows = rows[is_candidate]
            terms = terms[is_candidate]
        lexicons[f"mined_stems_{size}" if size else "mined_words"] = Lexicon(
            index.terms[selected], _MINED_HITS
        )
    return lexicons


def _fit_label_model(
    docs_df: DataFrame, labels_df: DataFrame, voters: Voters
) -> LabelModel:
    voter_idx = np.arange(len(voters.names))

    def pack_votes(batch: pa.RecordBatch):
        return batch["doc_id"], voters.votes(Terms(batch["text"])) @ (1 << voter_idx)

    votes_df = map_texts(
        docs_df.select(doc_id(), sanitize_text()),
        pack_votes,
        "doc_id long, ballot long",
    )
    grouped = votes_df.join(labels_df, "doc_id", "left").groupBy(
        "ballot", col("label").cast("double").alias("label")
    )
    vote_counts = (
        grouped.count()
        .toArrow()
        .sort_by([("ballot", "ascending"), ("label", "ascending")])
    )
    votes = vote_counts["ballot"].to_numpy()[:, None] >> voter_idx & 1
    # Initialise with a noisy-OR that treats lexicon votes as strong evidence and pattern votes as weak evidence.
    noise_probs = np.where(voter_idx < len(voters.lexicons), 0.05, 0.8)
    initial_probs = 1 - np.prod(noise_probs**votes, axis=1)
    return LabelModel.fit(
        votes,
        vote_counts["count"].to_numpy(),
        vote_counts["label"].to_numpy(),
        initial_probs,
    )
