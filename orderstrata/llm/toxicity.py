"""Toxicity scoring with weak supervision.

1. Labelling functions (voters) vote on every document: word lists, regex patterns, and lexicons
   learned from any available labels, which is how other languages are covered. All may be noisy.
2. A generative label model is fitted to the votes on the whole corpus. It estimates each voter's
   accuracy and the correlations between them, and gives every document a posterior label.
3. A linear classifier over words and stems is trained on those posteriors, and scores every text.
   Through co-occurrence, it also learns terms that no voter covers.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from orderstrata.llm import samples
from orderstrata.llm.documents import document_key
from orderstrata.llm.label_model import LabelModel, fit_label_model
from orderstrata.llm.lexicons import (
    TermOccurrences,
    find_terms_in_sample,
    find_terms,
    learn_lexicons,
)
from orderstrata.llm.texts import Texts
from orderstrata.llm.workers import apply_text_udf
from orderstrata.sources.folders import materialize

# Abusive English words and stems, by category.
WORD_LISTS = {
    "insults": "clown cretin* dimwit dumb fool idiot* imbeci* jerk loser* moron* stupid*".split(),
    "contempt": "despicable disgusting pathetic repulsive ugly useless vile worthless".split(),
    "dehumanising": "filth* garbage parasites scum* subhuman trash vermin".split(),
    "profanity": "asshole bastard bitch* bullshit crap cunt damn fuck* shit* slut whore".split(),
    "violence": "butcher exterminate kill lynch murder slaughter strangle".split(),
}
# Abusive phrases and writing styles, in RE2 syntax, which matches in linear time.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a (?:complete|total|little))\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|destroy) you(?:rself)?|hope you die|watch your back)\b",
    "masked_word": r"(?i)\b[a-z]{1,2}[*#@$]{1,3}[a-z]{1,4}\b",
    "shouting": r"\b[A-Z]{3,}[ ,!]+[A-Z]{2,}[ ,!]+[A-Z]{3,}\b",
    "outburst": r"[!?]{3}",
}
# Distinct vote patterns are counted and collected to the driver, so their number must stay small.
MAX_VOTERS = 18

# Without regularisation, harmless words in a heavily duplicated toxic text would gain weight too.
L1_PENALTY = 0.02
TRAINING_STEPS = 400


@dataclass(frozen=True)
class Voters:
    """Named lexicons and regex patterns used as labelling functions. Each votes 1 on a match.

    An additional voter, "repeatedly", votes 1 if any lexicon matches more than once.
    """

    lexicons: dict[str, list[str]]
    patterns: dict[str, str]

    def __post_init__(self):
        if len(self.names) > MAX_VOTERS:
            raise ValueError(f"There can be at most {MAX_VOTERS} voters")

    @property
    def names(self) -> list[str]:
        """The voter names, in bit order."""
        return ["repeatedly", *self.lexicons, *self.patterns]

    @cached_property
    def terms(self) -> pa.Array:
        """The sorted, distinct terms of all lexicons."""
        return pa.array(sorted(set().union(*self.lexicons.values())), pa.string())

    def vote(self, texts: Texts) -> pa.Array:
        """Return the votes on each text as a bitmask."""
        matches = find_terms(texts, self.terms)
        votes = np.zeros(len(texts), np.int64)
        for bit, lexicon in enumerate(self.lexicons.values(), 1):
            term_mask = np.array(pc.is_in(self.terms, pa.array(lexicon, pa.string())))
            hits = np.bincount(
                matches.texts, matches.counts * term_mask[matches.terms], len(texts)
            )
            votes |= (hits > 0) << bit | (hits > 1)
        for bit, pattern in enumerate(self.patterns.values(), 1 + len(self.lexicons)):
            votes[np.array(pc.match_substring_regex(texts.strings, pattern))] |= (
                1 << bit
            )
        return pa.array(votes)

    def unpack(self, votes: np.ndarray) -> np.ndarray:
        """Unpack each bitmask from ``vote`` into a row of zeros and ones."""
        return votes[:, None] >> np.arange(len(self.names)) & 1


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on term frequencies."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: Texts) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(self.predict(find_terms(texts, self.terms), len(texts)))

    def predict(self, matches: TermOccurrences, n_texts: int) -> np.ndarray:
        """Return toxicity probabilities from precomputed term occurrences."""
        scores = np.bincount(
            matches.texts, self.weights[matches.terms] * _sublinear_tf(matches), n_texts
        )
        return np.exp(-np.logaddexp(0, -self.bias - scores))


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier that scores texts, and the voters and label model used to train it."""

    voters: Voters
    label_model: LabelModel
    classifier: Classifier


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters = Voters(WORD_LISTS, PATTERNS),
    examples_per_class: int = 4_000,
    max_sample_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Fit a model to the votes on all ``docs`` and to optional ``labels`` (``doc_id``, ``toxic``).

    The lexicons and the classifier are each fitted on a sample of about ``examples_per_class``
    toxic and as many clean texts, capped at ``max_sample_bytes``. Labels other than 0 and 1 are
    ignored, and a document that has both counts as toxic. If ``docs`` is empty, all scores are low.
    """
    texts = docs.select(document_key().alias("doc"), "doc_id", "text")
    if labels is None:
        known_labels = texts.select("doc_id", lit(0).alias("label")).limit(0)
    else:
        valid = labels.select("doc_id", col("toxic").try_cast("int")).where(
            "toxic IN (0, 1)"
        )
        known_labels = materialize(
            valid.groupBy("doc_id").agg(F.max("toxic").alias("label"))
        )
        examples, targets = _sample_by_class(
            texts, known_labels, "doc_id", examples_per_class, max_sample_bytes
        )
        learned = enumerate(learn_lexicons(examples, targets, nominees=3))
        learned_lexicons = {f"learned_{index}": terms for index, terms in learned}
        voters = Voters(voters.lexicons | learned_lexicons, voters.patterns)

    voters_bc = docs.sparkSession.sparkContext.broadcast(voters)
    vote = apply_text_udf(
        lambda block: voters_bc.value.vote(block), "long", col("text")
    )
    doc_votes = texts.select("doc", "doc_id", vote.alias("votes"))
    votes = materialize(doc_votes.join(known_labels, "doc_id", "left"))
    label_model, posteriors = _aggregate_votes(votes, voters)

    soft_labels = votes.join(broadcast(posteriors), "votes").select(
        "doc", coalesce("label", "posterior").alias("label")
    )
    examples, targets = _sample_by_class(
        texts, soft_labels, "doc", examples_per_class, max_sample_bytes
    )
    classifier = _fit_classifier(examples, targets, voters, label_model.prior)
    return ToxicityModel(voters, label_model, classifier)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, based only on the document's full text.

    A null or empty text gets the minimum score, the same as any text without a known term.
    """
    classifier_bc = docs.sparkSession.sparkContext.broadcast(model.classifier)
    score = apply_text_udf(
        lambda block: classifier_bc.value.score(block), "double", col("text")
    )
    return docs.withColumn("toxicity", score)


def _sample_by_class(
    texts: DataFrame, labels: DataFrame, key: str, per_class: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts and labels from both classes. Keys are sampled first to avoid shuffling text."""
    max_rows = 3 * per_class
    sampled_keys = samples.stratified_sample(
        labels, col("label") >= 0.5, col(key), per_class
    ).distinct()
    rows = texts.join(broadcast(sampled_keys.orderBy("ticket").limit(max_rows)), key)
    sample = samples.collect_sample(
        rows.select("ticket", "label", "text"), "text", max_rows, max_bytes
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(float)


def _aggregate_votes(votes: DataFrame, voters: Voters) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and compute the ``posterior`` of each observed ``votes`` pattern."""
    vote_counts = votes.groupBy("votes", col("label").cast("double")).count().toArrow()
    vote_counts = vote_counts.sort_by(
        [(name, "ascending") for name in vote_counts.column_names]
    )
    bitmasks, known_labels, counts = (
        column.to_numpy() for column in vote_counts.columns
    )
    patterns = voters.unpack(bitmasks)
    # Initial estimate: each matching lexicon halves the probability that the text is clean.
    initial_posterior = 1 - 0.5 ** patterns[:, : 1 + len(voters.lexicons)].sum(axis=1)
    model = fit_label_model(patterns, counts, known_labels, initial_posterior)
    distinct = np.unique(bitmasks)
    posteriors = {
        "votes": distinct,
        "posterior": model.posterior(voters.unpack(distinct)),
    }
    return model, votes.sparkSession.createDataFrame(pa.table(posteriors))


def _fit_classifier(
    examples: pa.Array, targets: np.ndarray, voters: Voters, prior: np.ndarray
) -> Classifier:
    """Minimise the cross-entropy with soft ``targets`` by projected RMSProp.

    Weights are non-negative, so padding with harmless text cannot lower a score. The examples are
    reweighted to match the class distribution of the corpus.
    """
    vocab = set(voters.terms.to_pylist()).union(
        *learn_lexicons(examples, targets, nominees=5)
    )
    terms = pa.array(sorted(vocab), pa.string())
    matches = find_terms_in_sample(examples, terms)
    classes = (targets >= 0.5).astype(int)
    sample_weights = (
        prior * len(targets) / np.maximum(np.bincount(classes, minlength=2), 1)
    )[classes]

    # The last parameter is the bias.
    params = np.append(np.zeros(len(terms)), -3.0)
    mean_sq_grad = np.ones(len(terms) + 1)
    for _ in range(TRAINING_STEPS):
        predicted = Classifier(terms, params[:-1], params[-1]).predict(
            matches, len(targets)
        )
        errors = sample_weights * (targets - predicted)
        term_grad = np.bincount(
            matches.terms, errors[matches.texts] * _sublinear_tf(matches), len(terms)
        )
        gradient = np.append(term_grad - L1_PENALTY, errors.sum())
        mean_sq_grad = 0.9 * mean_sq_grad + 0.1 * gradient**2
        params += 0.1 * gradient / np.sqrt(mean_sq_grad + L1_PENALTY)
        params[:-1] = np.maximum(params[:-1], 0)
    return Classifier(
        terms.filter(params[:-1] > 0), params[:-1][params[:-1] > 0], params[-1]
    )


def _sublinear_tf(matches: TermOccurrences) -> np.ndarray:
    """Return sublinear term frequencies: 1 for one occurrence, then growing logarithmically."""
    return np.log2(1 + matches.counts)
