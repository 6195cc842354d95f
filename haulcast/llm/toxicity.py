"""k-nearest-neighbour toxicity scoring, with the labelled neighbours returned as evidence.

Texts are TF-IDF vectors over the terms that discriminate toxic examples from clean ones; with all
terms, neighbours would match on topic rather than tone. An extra dimension represents text length,
which separates one rude word in a long text from a short abusive message. A block-max index finds
the exact nearest neighbours by cosine similarity. Their distance-weighted vote is calibrated on
leave-one-out predictions for the examples.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    log,
    size,
    try_divide,
    when,
    zeroifnull,
)

from haulcast.llm.arrays import lengths_to_offsets
from haulcast.llm.block_max import BlockMaxIndex
from haulcast.llm.calibration import Calibration
from haulcast.llm.corpus import sample_labelled_examples
from haulcast.llm.minhash import SKETCH_TYPE, MinHash
from haulcast.llm.terms import (
    COUNTS_TYPE,
    TERM_FREQUENCIES_TYPE,
    term_counts,
    term_uses,
)
from haulcast.llm.workers import make_text_udf
from haulcast.session import checkpoint

# Gives an identical example ten times the weight of the class prior, which votes with weight 1.
_MIN_DISTANCE = 0.1
_MAX_REPORTED_TERMS = 5
# Repeated terms count as evidence, up to this many occurrences per example.
_MAX_TERM_FREQUENCY = 5

_PREDICTION_TYPE = (
    "score double, terms array<string>,"
    " neighbours array<struct<doc_id: long, toxic: boolean, cosine: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Neighbour count, term selection threshold and size limits for the broadcast model.

    A term must be at least ``min_lift`` times as frequent in toxic examples as in clean ones.
    Up to ``max_examples`` labelled rows are sampled, or fewer if their total postings would exceed
    ``max_postings``. At roughly 30 bytes per posting, this bounds the model size.
    """

    neighbours: int = 15
    min_lift: float = 4.0
    max_examples: int = 50_000
    max_terms: int = 20_000
    max_postings: int = 3_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples. Each score depends only on the input text."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    neighbours: int
    calibration: Calibration = Calibration()

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Fit on ``labels_df`` (doc_id, toxic), computing IDF over all of ``docs_df``.

        Null labels and labels without a matching document are ignored. With no toxic examples, or
        no examples at all, every score is below 0.5.
        """
        bool_labels_df = labels_df.select(
            "doc_id", (col("toxic").cast("int") == 1).alias("label")
        )
        examples_df = _deduplicate_examples(
            sample_labelled_examples(docs_df, bool_labels_df, settings.max_examples)
        )
        vocabulary = _select_discriminative_terms(examples_df, settings)
        term_stats = make_text_udf(
            docs_df.sparkSession,
            partial(term_counts, vocabulary=vocabulary),
            COUNTS_TYPE,
        )("text")
        idf = _compute_idf(
            docs_df.select(term_stats["terms"].alias("terms")), len(vocabulary)
        )

        vectors_df = checkpoint(
            examples_df.withColumn("counted", term_stats).drop("text")
        )
        vectors_df = _limit_postings(vectors_df, settings.max_postings)
        model = cls._of(vectors_df.toArrow(), vocabulary, idf, settings.neighbours)
        return replace(model, calibration=model._calibration_on(vectors_df))

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add a ``toxicity`` struct with a ``score`` from 0 to 1, top ``terms`` and ``neighbours``.

        Texts that are null, empty or match no example get the base toxicity rate of such texts.
        Rows are processed independently. An existing ``toxicity`` column is replaced and all other
        columns pass through.
        """
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(self)
        predict_udf = make_text_udf(
            docs_df.sparkSession,
            lambda texts: broadcast_model.value.verdicts(texts),
            _PREDICTION_TYPE,
        )
        return docs_df.withColumn("toxicity", predict_udf("text"))

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        """Return the score, top terms and nearest neighbours for each text."""
        vectors = compute_tfidf_vectors(term_counts(texts, self.vocabulary), self.idf)
        matches = [self.index.nearest(*vector, self.neighbours) for vector in vectors]
        top_terms = [
            terms[np.argsort(-weights[:-1])[:_MAX_REPORTED_TERMS]]
            for terms, weights in vectors
        ]
        example_indices, cosines = map(np.concatenate, zip(*matches))
        neighbours = pa.StructArray.from_arrays(
            [
                self.example_ids[example_indices],
                self.is_toxic[example_indices],
                cosines,
            ],
            ["doc_id", "toxic", "cosine"],
        )
        columns = {
            "score": self.calibration.probability(self._log_odds(matches)),
            "terms": _group_into_lists(
                self.vocabulary.take(np.concatenate(top_terms)), top_terms
            ),
            "neighbours": _group_into_lists(
                neighbours, [indices for indices, _ in matches]
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), columns.keys())

    @classmethod
    def _of(
        cls,
        examples: pa.Table,
        vocabulary: pa.Array,
        idf: np.ndarray,
        num_neighbours: int,
    ) -> "ToxicityModel":
        """Build the model, indexing examples by their top term to keep block-max bounds tight."""
        vectors = compute_tfidf_vectors(examples["counted"].combine_chunks(), idf)
        top_terms = [
            term_ids[weights[:-1].argmax()] if len(term_ids) else -1
            for term_ids, weights in vectors
        ]
        length_weights = [weights[-1:].sum() for _, weights in vectors]
        labels = examples["label"].to_numpy()
        order = np.lexsort(
            (labels, examples["text_hash"].to_numpy(), length_weights, top_terms)
        )
        empty = (np.empty(0, np.int32), np.empty(0))
        terms, weights = map(np.concatenate, zip(empty, *vectors))
        example_indices = np.repeat(
            np.argsort(order), [len(term_ids) for term_ids, _ in vectors]
        )
        index = BlockMaxIndex.of(example_indices, terms, weights, len(vocabulary) + 1)
        doc_ids = examples["doc_id"].to_numpy().astype(np.int64)
        return cls(
            vocabulary, idf, index, doc_ids[order], labels[order], num_neighbours
        )

    def _log_odds(self, matches: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Compute each text's log-odds from its neighbours' weighted votes and the class prior."""
        prior = (self.is_toxic.sum() + 0.5) / (len(self.is_toxic) + 2)
        row_indices = np.repeat(
            np.arange(len(matches)), [len(indices) for indices, _ in matches]
        )
        example_indices, cosines = map(np.concatenate, zip(*matches))
        weights = cosines**2 / (1 - cosines + _MIN_DISTANCE)
        toxic_votes = (
            np.bincount(
                row_indices, weights * self.is_toxic[example_indices], len(matches)
            )
            + prior
        )
        clean_votes = (
            np.bincount(
                row_indices, weights * ~self.is_toxic[example_indices], len(matches)
            )
            + 1
            - prior
        )
        return np.log(toxic_votes / clean_votes)

    def _calibration_on(self, vectors_df: DataFrame) -> Calibration:
        """Fit the calibration on the examples' leave-one-out log-odds."""
        broadcast_model = vectors_df.sparkSession.sparkContext.broadcast(self)

        def score_leave_one_out(doc_ids: pa.Array, term_stats: pa.Array) -> pa.Array:
            model, matches = broadcast_model.value, []
            for doc_id, vector in zip(
                doc_ids.to_pylist(), compute_tfidf_vectors(term_stats, model.idf)
            ):
                example_indices, cosines = model.index.nearest(
                    *vector, model.neighbours + 1
                )
                non_self = np.flatnonzero(model.example_ids[example_indices] != doc_id)[
                    : model.neighbours
                ]
                matches.append((example_indices[non_self], cosines[non_self]))
            return pa.array(model._log_odds(matches))

        vote = arrow_udf(score_leave_one_out, "double")("doc_id", "counted")
        votes = vectors_df.select(vote.alias("vote"), "label").toArrow().sort_by("vote")
        return Calibration.fit(votes["vote"].to_numpy(), votes["label"].to_numpy())


def compute_tfidf_vectors(
    term_stats: pa.StructArray, idf: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return an L2-normalized sparse vector (indices, weights) for each text.

    A term's weight is ``(1 + log count) * idf``. The last dimension is the square root of the word
    count, equivalent to that many distinct words of weight one. A text without terms gets an empty
    vector.
    """
    terms, counts = (
        term_stats.field(name).flatten().to_numpy() for name in ("terms", "counts")
    )
    weights = (1 + np.log(counts)) * idf[terms]
    length_weights = np.sqrt(term_stats.field("words").to_numpy())
    offsets = lengths_to_offsets(
        pc.list_value_length(term_stats.field("terms")).to_numpy()
    )
    vectors = [(terms[:0], weights[:0])] * len(term_stats)
    for row in np.flatnonzero(np.diff(offsets)):
        row_slice = slice(offsets[row], offsets[row + 1])
        vector = np.append(weights[row_slice], length_weights[row])
        vectors[row] = np.append(terms[row_slice], len(idf)), vector / np.linalg.norm(
            vector
        )
    return vectors


def _group_into_lists(values: pa.Array, groups: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(group) for group in groups]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make every word of a widely copied example look toxic."""
    coarse_minhash = MinHash(band_rows=4, miss_probability=0.01)
    bands = make_text_udf(examples_df.sparkSession, coarse_minhash.sketch, SKETCH_TYPE)(
        "text"
    )["bands"]
    min_text_hash = F.min("text_hash").over(Window.partitionBy("label", "band"))
    bands_df = examples_df.select("label", "text_hash", explode(bands).alias("band"))
    duplicates_df = bands_df.withColumn("first", min_text_hash).filter(
        "text_hash != first"
    )
    duplicates_df = checkpoint(duplicates_df.select("label", "text_hash").distinct())
    return examples_df.join(
        broadcast(duplicates_df), duplicates_df.columns, "left_anti"
    )


def _select_discriminative_terms(
    examples_df: DataFrame, settings: ToxicitySettings
) -> pa.Array:
    """Select terms with a strong, statistically significant association with toxic examples.

    Among ``n`` unrelated terms, the largest G statistic is about ``2 log n`` (Foster and George,
    1994), so a term must exceed that threshold. The top ``max_terms`` by G statistic are kept.
    """
    num_examples, num_toxic = examples_df.agg(count("*"), count_if("label")).first()
    frequencies_udf = make_text_udf(
        examples_df.sparkSession, term_uses, TERM_FREQUENCIES_TYPE
    )
    capped_frequency = least("uses", lit(_MAX_TERM_FREQUENCY))
    term_stats_df = checkpoint(
        examples_df.select("label", inline(frequencies_udf("text")))
        .groupBy("term")
        .agg(
            count_if("label").alias("in_toxic"),
            count_if(~col("label")).alias("in_clean"),
            F.sum(when(col("label"), capped_frequency).otherwise(0)).alias(
                "toxic_uses"
            ),
            F.sum(capped_frequency).alias("uses"),
        )
        .filter("in_toxic + in_clean > 1")
    )

    def deviance(frequency: Column, num_texts: int) -> Column:
        trials = float(num_texts * _MAX_TERM_FREQUENCY)
        expected = col("uses") * (num_texts / max(num_examples, 1))
        cells = [(frequency, expected), (trials - frequency, trials - expected)]
        return 2 * sum(
            zeroifnull(obs * log(try_divide(obs, exp))) for obs, exp in cells
        )

    toxic_frequency = col("toxic_uses")
    num_clean = num_examples - num_toxic
    g_statistic = deviance(toxic_frequency, num_toxic) + deviance(
        col("uses") - toxic_frequency, num_clean
    )
    meets_min_lift = col("in_toxic") * float(
        num_clean
    ) >= settings.min_lift * num_toxic * col("in_clean")
    significant_df = term_stats_df.filter(
        meets_min_lift & (g_statistic > 2 * math.log1p(term_stats_df.count()))
    )
    top_rows = (
        significant_df.orderBy(g_statistic.desc(), "term")
        .limit(settings.max_terms)
        .collect()
    )
    return pa.array([row.term for row in top_rows], pa.string())


def _compute_idf(docs_df: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency in one pass over the corpus."""
    # Append a sentinel term to every document; its frequency is the total document count.
    term = explode(array_append("terms", vocabulary_size)).alias("term")
    counts = docs_df.select(term).groupBy("term").count().toArrow()
    frequencies = np.zeros(vocabulary_size + 1)
    frequencies[counts["term"].to_numpy()] = counts["count"].to_numpy()
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _limit_postings(vectors_df: DataFrame, max_postings: int) -> DataFrame:
    """Keep examples in hash order while their total postings stay within ``max_postings``."""
    num_terms = size("counted.terms")
    sizes = vectors_df.select(
        "text_hash", (num_terms + least(num_terms, lit(1))).alias("size")
    ).toArrow()
    sizes = sizes.sort_by("text_hash")
    excess_hashes = sizes["text_hash"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_postings
    ]
    return (
        vectors_df.filter(col("text_hash") < int(excess_hashes[0]))
        if len(excess_hashes)
        else vectors_df
    )
