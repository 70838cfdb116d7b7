"""Language identification with error-correcting output codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.text import mix, pieces, uniform, utf8

BUCKETS = 1 << 16
UNKNOWN = "und"


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each text's every three bytes (A to Z lower-cased), and where each text starts.

    Each text has as many entries as bytes; those that would reach into the next text are in the empty last bucket.
    """
    data, offsets = utf8(texts)
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    found = np.full(len(low), BUCKETS, np.int64)
    if len(low) > 2:
        found[:-2] = (mix(low[:-2] | (low[1:-1] << np.uint64(8)) | (low[2:] << np.uint64(16))) >> np.uint64(48)).astype(np.int64)
    for back in (1, 2):
        last = offsets[1:] - back
        found[last[last >= offsets[:-1]]] = BUCKETS
    return found, offsets


def codewords(languages: int, seed: int = 17) -> np.ndarray:
    """A row of +1 and -1 for each language: all ways to split up to five languages in two, else random splits."""
    if languages <= 5:
        columns = [[1 - 2 * (c >> i & 1) for i in range(languages)] for c in range(1, max(2, 1 << (languages - 1)))]
        return np.array(columns).reshape(-1, languages).T
    bits = 15 * int(np.ceil(np.log2(languages)))
    codes = np.random.default_rng(seed).permuted(np.tile(np.where(np.arange(languages) % 2, 1, -1), (bits, 1)), axis=1)
    return codes.T


class LanguageModel:
    """One binary classifier for each bit of the languages' codewords.

    A classifier's output for a text is the mean log-odds of its n-grams. A language's loss adds up, over the bits, the
    exponential loss of the output against its codeword, weighted by how surely the bit is right for that language.
    The smallest loss wins.
    """

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.codes = languages, codewords(len(languages))
        share = counts / np.maximum(counts.sum(1, keepdims=True), 1)
        smooth = 0.1 / BUCKETS
        yes, no = (np.maximum(side * self.codes, 0).T @ share for side in (1, -1))
        parts = [np.maximum((side * self.codes).sum(0, where=side * self.codes > 0), 1)[:, None] for side in (1, -1)]
        odds = np.log(yes / parts[0] + smooth) - np.log(no / parts[1] + smooth)
        typical = share @ odds.T * self.codes  # how each language's own n-grams do on each bit
        odds /= np.maximum(np.abs(typical).mean(0), 1e-9)[:, None]
        sure = np.maximum(share @ odds.T * self.codes, 1e-3)
        self.trust = (sure / sure.sum(1, keepdims=True)).astype(np.float32)
        self.odds = np.vstack([odds.T, np.zeros(len(odds))]).astype(np.float32)

    @property
    def guess(self) -> float:
        """The score under which a prediction is no better than a guess: the other languages weigh 0.7 of the winner each.

        Letter noise and unknown scripts stay below it; on held-out documents in learned languages, all but a few words long, scores
        are well above it.
        """
        return 1 / (1 + 0.7 * (len(self.languages) - 1))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's language number, and its score: the winner's share against all others, 0 to 1."""
        buckets, offsets = ngram_buckets(texts)
        length = np.diff(offsets)
        outputs = np.zeros((len(length), self.odds.shape[1]), np.float32)
        if len(buckets):
            filled = length > 0
            outputs[filled] = np.add.reduceat(self.odds[buckets], offsets[:-1][filled]) / np.maximum(length[filled] - 2, 1)[:, None]
        loss = (np.exp(-outputs[:, None, :] * self.codes[None]) * self.trust[None]).sum(2)
        weight = np.exp(-4 * (loss - loss.min(1, keepdims=True)))
        return loss.argmin(1), (1 / weight.sum(1)).clip(0, 1)


def train(labelled: DataFrame, rows_per_language: int = 5_000, seed: int = 17) -> LanguageModel | None:
    """Fit a model on ``text`` and ``lang``, on about ``rows_per_language`` documents of each language at most.

    Rows without a text or language, or labelled ``und``, teach nothing; without any other there is no model.
    """
    labelled = labelled.where((F.col("lang") != UNKNOWN) & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    number, chance = (F.create_map(*(F.lit(x) for k in languages for x in (k, f(k))))[F.col("lang")] for f in (languages.index, lambda k: rows_per_language / sizes[k]))
    sample = labelled.withColumn("_no", number).where(uniform(F.lit(seed), F.col("doc_id")) < chance).select("_no", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS + 1), np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                buckets, offsets = ngram_buckets(piece["text"])
                key = np.repeat(piece["_no"].to_numpy(), np.diff(offsets)) * np.int64(BUCKETS + 1) + buckets
                total += np.bincount(key, minlength=total.size).reshape(total.shape)
        no, bucket = np.nonzero(total[:, :BUCKETS])
        yield pa.RecordBatch.from_arrays([pa.array(no), pa.array(bucket), pa.array(total[no, bucket])], ["no", "bucket", "n"])

    found = sample.mapInArrow(count, "no long, bucket long, n long").groupBy("no", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), BUCKETS))  # its size depends only on the number of languages
    counts[found["no"], found["bucket"]] = found["n"]
    return LanguageModel(languages, counts)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for a null text."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel | None, least: float = 0.5) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to every row, from its whole text alone.

    A null text, a text without a letter, and every text where there is no model get ``und`` and score 0. A score under
    ``least`` means that the nearest codeword hardly beats the others: ``ambiguous`` is true.
    Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous")
    kind = docs.select(*docs.columns, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", 1 << 20):
                if sent.value:
                    best, score = sent.value.predict(piece["text"])
                    names = pa.array(np.array(sent.value.languages, object)[best], pa.string())
                else:
                    score, names = np.zeros(piece.num_rows), pa.array([UNKNOWN] * piece.num_rows, pa.string())
                yield pa.RecordBatch.from_arrays([*piece.columns, names, pa.array(score, pa.float64())], [f.name for f in kind])

    found = docs.mapInArrow(predict, kind)
    lettered = has_letter(F.col("text"))
    return found.withColumn("lang_pred", F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN)).withColumn("score", F.when(lettered, F.col("score")).otherwise(0.0)).withColumn("ambiguous", F.col("score") < least)
