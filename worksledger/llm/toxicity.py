"""Score documents for toxicity and filter them using per-language thresholds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worksledger.functions.numbers import coalesce_zero
from worksledger.llm.arrays import read_arrays, write_arrays
from worksledger.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_documents,
    lookup_table,
    document_join_condition,
)
from worksledger.llm.text_cnn import UNSEEN, TextCnn, word_ids
from worksledger.llm.words import (
    to_numpy_arrays,
    bare_words,
    to_list_array,
    slice_batches,
    mix64,
    shingles,
    iter_texts,
)
from worksledger.operators.joins import join_group_aggregates
from worksledger.scratch import materialize

SAMPLE_ROWS = 10_000
SAMPLE_WORDS = 4_000_000
SCORE_STEPS = 100
DEFAULT_THRESHOLD = 0.5
MIN_ROWS_PER_LABEL = 20


@dataclass(frozen=True)
class ToxicityFilter:
    """A toxicity classifier with per-language ``thresholds`` and a fallback ``common_threshold``."""

    model: TextCnn
    thresholds: DataFrame
    common_threshold: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_words: int = SAMPLE_WORDS,
    ) -> ToxicityFilter:
        """Fit on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        ``docs`` must include ``lang``. The classifier is trained on a hash-based sample of at most
        ``sample_rows`` texts and ``sample_words`` words, with half of each budget per label. The sample uses
        whole texts, one per near-duplicate group, and excludes any longer than a tenth of its label's word
        budget. Thresholds are then calibrated on all labelled documents, using leave-one-out evidence for
        those in the sampled groups.

        Other label values and null ids are ignored, and an id with both labels counts as toxic. Unless
        both classes are present, the model cannot be trained and the filter rejects nothing.
        """
        valid_labels = (
            labels.select("doc_id", F.col("toxic").try_cast("int"))
            .dropna()
            .filter("toxic IN (0, 1)")
        )
        valid_labels = lookup_table(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        labelled = select_keyed_documents(docs, "lang").join(valid_labels, "doc_id")
        profiles = materialize(
            labelled.select(
                *DOCUMENT_KEY, "toxic", F.inline(F.array(_profile_text("text")))
            )
        )
        sample = materialize(
            _stratified_sample(profiles, sample_rows // 2, sample_words // 2)
        )
        model = _train(labelled.join(lookup_table(sample.drop("toxic")), DOCUMENT_KEY))

        seen_docs = join_group_aggregates(
            profiles, sample.select("toxic", "family"), ["toxic", "family"], "left_semi"
        )
        seen_docs = lookup_table(
            seen_docs.select(
                *DOCUMENT_KEY, F.col("toxic").alias("trained_as")
            ).distinct()
        )
        calibration_score = score(
            model, "text", F.coalesce("trained_as", F.lit(UNSEEN))
        )
        thresholds, common_threshold = calibrate_thresholds(
            labelled.join(seen_docs, DOCUMENT_KEY, "left").withColumn(
                "score", calibration_score
            )
        )
        return cls(
            model, thresholds, common_threshold if model.weights.any() else float("inf")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityFilter:
        """Load a filter written by ``save``. It produces identical results and needs no labels."""
        arrays = read_arrays(spark, f"{path}/model")
        common_threshold = arrays.pop("common_threshold")
        thresholds = lookup_table(
            spark.read.parquet(f"{path}/thresholds"), F.octet_length("lang")
        )
        return cls(TextCnn(**arrays), thresholds, common_threshold)

    def save(self, path: str) -> None:
        """Write the filter to a new directory. The model is written last, so a partial save cannot be loaded."""
        self.thresholds.write.parquet(f"{path}/thresholds")
        arrays = vars(self.model) | {"common_threshold": self.common_threshold}
        write_arrays(self.thresholds.sparkSession, f"{path}/model", **arrays)

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` from 0 to 1, language ``threshold`` and ``rejected`` flag.

        The score depends only on the full text. Null text is treated as empty, and a null or unknown
        language uses the common threshold. Duplicate rows get identical results.
        """
        return self._judged(docs).select("doc_id", "score", "threshold", "rejected")

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Return the rows not rejected by ``judge``, with all columns. Reusing the result does not recompute scores."""
        rejected = (
            self._judged(docs)
            .filter("rejected")
            .select(*DOCUMENT_KEY, "lang")
            .distinct()
        )
        rejected = lookup_table(rejected, coalesce_zero(F.octet_length("lang")))
        return docs.join(
            rejected,
            document_join_condition(docs, rejected)
            & docs["lang"].eqNullSafe(rejected["lang"]),
            "left_anti",
        )

    def _judged(self, docs: DataFrame) -> DataFrame:
        with_thresholds = join_group_aggregates(
            select_keyed_documents(docs, "lang"), self.thresholds, ["lang"], "left"
        )
        threshold = F.coalesce("threshold", F.lit(self.common_threshold))
        scored = with_thresholds.withColumns(
            {"score": score(self.model, "text", F.lit(UNSEEN)), "threshold": threshold}
        )
        return scored.withColumn("rejected", F.col("score") >= F.col("threshold"))


def score(model: TextCnn, text_col: str, training_label: Column) -> Column:
    @F.arrow_udf("double")
    def score_toxicity(texts: pa.Array, training_labels: pa.Array) -> pa.Array:
        return pa.array(
            map(
                model.score,
                map(word_ids, iter_texts(texts)),
                training_labels.to_pylist(),
            ),
            pa.float64(),
        )

    return score_toxicity(text_col, training_label)


def calibrate_thresholds(scored: DataFrame) -> tuple[DataFrame, float]:
    """Compute per-language thresholds and an overall threshold from rows of ``lang``, ``toxic`` and ``score``.

    Each ``threshold`` maximises F1, with ties going to the value nearest the default. A language only gets
    its own if it has enough rows of both labels. The overall threshold falls back to the default if the
    whole dataset has too few.
    """
    score_bin = F.least(
        F.floor(F.col("score") * SCORE_STEPS), F.lit(SCORE_STEPS - 1)
    ).alias("step")
    histogram = materialize(scored.groupBy("lang", "toxic", score_bin).count())
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(SCORE_STEPS - 1)))
    )

    def count_where(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("count")).otherwise(0))

    def select_thresholds(*keys: str) -> DataFrame:
        f1 = F.try_divide(
            2 * count_where("toxic = 1 AND step >= cut"),
            count_where("toxic = 1") + count_where("step >= cut"),
        )
        has_min_rows = (
            F.least(count_where("toxic = 0"), count_where("toxic = 1"))
            >= MIN_ROWS_PER_LABEL
        )
        metrics = (
            candidates.groupBy(*keys, "cut")
            .agg(f1.alias("f1"), has_min_rows.alias("enough"))
            .filter("enough")
        )
        threshold = F.col("cut") / SCORE_STEPS
        sort_key = F.struct("f1", -F.abs(threshold - DEFAULT_THRESHOLD), "cut")
        return metrics.groupBy(*keys).agg(
            F.max_by(threshold, sort_key).alias("threshold")
        )

    return (
        lookup_table(select_thresholds("lang").dropna(), F.octet_length("lang")),
        select_thresholds().first()[0] or DEFAULT_THRESHOLD,
    )


def _profile_text(text_col: str) -> Column:
    """Return a struct of the text's ``n_words`` and ``family``, a MinHash shared by most of its near-duplicates."""

    @F.arrow_udf("struct<family:long,n_words:long>")
    def profile_batch(texts: pa.Array) -> pa.Array:
        stats = np.zeros((2, len(texts)), np.uint64)
        for i, words in enumerate(map(bare_words, iter_texts(texts))):
            if words:
                stats[0, i], stats[1, i] = shingles(words, 5).min(), len(words)
        columns = [mix64(stats[0]).view(np.int64), stats[1].view(np.int64)]
        return pa.StructArray.from_arrays(columns, ["family", "n_words"])

    return profile_batch(text_col)


def _stratified_sample(
    profiles: DataFrame, rows_per_label: int, words_per_label: int
) -> DataFrame:
    """Sample one document per near-duplicate group, in hash order, up to each label's row and word limits."""
    representative = F.min(F.struct(*DOCUMENT_KEY, "n_words")).alias("member")
    groups = (
        profiles.filter(10 * F.col("n_words") <= words_per_label)
        .groupBy("toxic", "family")
        .agg(representative)
    )
    toxic, clean = (
        groups.filter(F.col("toxic") == label).orderBy("family").limit(rows_per_label)
        for label in (1, 0)
    )
    cumulative_words = F.sum("member.n_words").over(
        Window.partitionBy("toxic").orderBy("family")
    )
    sample = toxic.unionByName(clean).withColumn("words_so_far", cumulative_words)
    return sample.filter(F.col("words_so_far") <= words_per_label).select(
        "member.*", "toxic", "family"
    )


def _train(sample: DataFrame) -> TextCnn:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids = to_list_array(
                [word_ids(text).ravel() for text in iter_texts(batch["text"])], np.int32
            )
            yield batch.drop_columns("text").append_column("ids", ids)

    examples = sample.select("family", "toxic", "text").distinct()
    table = examples.mapInArrow(
        encode, "family long, toxic int, ids array<int>"
    ).toArrow()
    labels = table["toxic"].to_numpy()
    texts = to_numpy_arrays(table["ids"])
    order = np.lexsort((labels, table["family"].to_numpy()))
    return TextCnn.train([texts[i].reshape(-1, 2) for i in order], labels[order])
