"""Quality classifier by co-training.

Two classifiers see different sides of a document: its words, and its page
metadata (source, language, size and layout). Both start from a bounded set of
labelled documents. In every round each scores all unlabelled documents and
hands those it is surest about, with its verdict, to the other. In the end
both are calibrated on labelled documents kept aside, and their log-odds are
averaged to score everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import stored
from tarmac.llm.texts import text_slices, utf8_texts
from tarmac.sources.tables import table_path

#: Most labelled documents used, and the share of them kept aside for calibration.
LABELLED_ROWS = 10_000
HELD_OUT = 0.25
ROUNDS = 3
#: Documents that each view hands over per round and class, and how sure it must be.
HANDED_OVER = 500
CONFIDENCE = 0.95
#: Share of good documents kept aside that the threshold must keep.
KEEP_GOOD = 0.995
PENALTY = 1e-2

VIEWS = ["words", "page"]
SOURCE_SLOTS, LANGUAGE_SLOTS = 32, 8

#: Word characters by class: digits, capitals, small and non-ASCII letters, symbols.
CLASSES = np.array([0 if i in b" " else 1 if 48 <= i < 58 else 2 if 65 <= i < 91 else 4 if 97 <= i < 123 or i > 127 else 8
                    for i in range(256)], np.uint8)
WORD_BYTES = [2, 3, 5, 9, 17, 33]


def word_view(text: bytes) -> np.ndarray:
    """Shares of words by the classes of their characters and by length, and how varied the words are."""
    words = text.split()
    view = np.zeros(16 + len(WORD_BYTES) + 3, np.float32)
    if words:
        data = np.frombuffer(b" ".join(words), np.uint8)
        gaps = np.flatnonzero(data == 32)
        begin, end = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(data)]))
        view[:16] = np.bincount(np.bitwise_or.reduceat(CLASSES[data], begin), minlength=16) / len(words)
        view[16:-2] = np.bincount(np.searchsorted(WORD_BYTES, end - begin, side="right"), minlength=len(WORD_BYTES) + 1) / len(words)
        view[-2] = len(set(words)) / len(words)
        view[-1] = len(set(zip(words, words[1:], strict=False))) / len(words)
    return view


def page_view(text: bytes, source: str | None, language: str | None) -> np.ndarray:
    """Source and language in hashed slots, size, and the layout in lines."""
    view = np.zeros(SOURCE_SLOTS + LANGUAGE_SLOTS + 5, np.float32)
    view[xxhash.xxh32_intdigest(source or "") % SOURCE_SLOTS] = 1
    view[SOURCE_SLOTS + xxhash.xxh32_intdigest(language or "") % LANGUAGE_SLOTS] = 1
    lines = [len(line) for line in text.split(b"\n")]
    size = np.log1p(len(text))
    view[-5:] = size, np.log1p(len(lines)), np.log1p(max(lines)), np.log1p(np.mean(lines)), size * size / 10
    return view


def document_views(docs: DataFrame) -> DataFrame:
    """``doc_id`` and both views of every document, as arrays of floats."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = utf8_texts(batch.column("text"))
            places = zip(texts, batch.column("source").to_pylist(), batch.column("lang").to_pylist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(word_view, texts), pa.list_(pa.float32())),
                 pa.array((page_view(*place) for place in places), pa.list_(pa.float32()))], ["doc_id", *VIEWS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", *[F.col(c).cast("string") for c in ("text", "source", "lang")]).mapInArrow(
        look, f"doc_id {kind}, words array<float>, page array<float>")


@dataclass(frozen=True)
class LinearView:
    """Logistic regression on standardised features, with a calibrated scale and offset."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    offset: float = 0.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        raw = (x - self.centre) / self.spread @ self.weights[:-1] + self.weights[-1]
        return np.clip(self.scale * raw + self.offset, -30, 30)


def newton(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 25) -> np.ndarray:
    """Penalised logistic regression; the last weight belongs to a constant and is not penalised."""
    x = np.column_stack((x, np.ones(len(x))))
    ridge = np.full(x.shape[1], penalty * len(x))
    ridge[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_view(x: np.ndarray, y: np.ndarray) -> LinearView:
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    return LinearView(centre, spread, newton((x - centre) / spread, y, PENALTY))


def calibrated(view: LinearView, x: np.ndarray, y: np.ndarray) -> LinearView:
    """``view`` with its log-odds rescaled to fit held-out labels."""
    scale, offset = newton(view.log_odds(x)[:, None], y, 1e-4)
    return LinearView(view.centre, view.spread, view.weights, max(float(scale), 0.0), float(offset))


@dataclass(frozen=True)
class QualityModel:
    """Both calibrated views and the log-odds from which a document is kept."""

    views: dict[str, LinearView]
    threshold: float

    def log_odds(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        return sum(self.views[name].log_odds(columns[name]) for name in VIEWS) / len(VIEWS)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def surest(views: DataFrame, models: dict[str, LinearView], known: set) -> list:
    """The ``HANDED_OVER`` surest verdicts of each view and class over all documents not in ``known``.

    Each task sends on no more than that many.
    """
    shared = views.sparkSession.sparkContext.broadcast((models, known))
    limit = np.log(CONFIDENCE / (1 - CONFIDENCE))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, known = shared.value
        best: dict[tuple[str, int], list[tuple]] = {(name, y): [] for name in VIEWS for y in (0, 1)}
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("doc_id").to_pylist()
            new = np.array([i for i, doc_id in enumerate(ids) if doc_id not in known], int)
            for name in VIEWS:
                odds = models[name].log_odds(matrix(batch.column(name)))
                for y in (0, 1):
                    sure = odds if y else -odds
                    own = [(float(sure[i]), ids[i], *(batch.column(v)[i].as_py() for v in VIEWS))
                           for i in new[np.argsort(-sure[new], kind="stable")[:HANDED_OVER]] if sure[i] >= limit]
                    best[name, y] = sorted(best[name, y] + own, key=lambda row: (-row[0], row[1]))[:HANDED_OVER]
        rows = [(name, y, *row) for (name, y), own in best.items() for row in own]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema=pa.schema(
            [("view", pa.string()), ("y", pa.int32()), ("sure", pa.float64()), ("doc_id", pa.int64()), *((v, pa.list_(pa.float32())) for v in VIEWS)]))

    names = ["view", "y", "sure", "doc_id", *VIEWS]
    picked = views.where("doc_id IS NOT NULL").mapInArrow(
        pick, "view string, y int, sure double, doc_id bigint, words array<float>, page array<float>")
    picked = stored(picked, "surest_documents")
    return [row for name in VIEWS for y in (0, 1)
            for row in picked.where((F.col("view") == name) & (F.col("y") == y)).orderBy(F.desc("sure"), "doc_id").limit(HANDED_OVER).collect()]


def co_train(views: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> QualityModel | None:
    """Fit both views on labelled documents and on each other's surest verdicts.

    ``views`` comes from ``document_views``; ``labels`` has ``doc_id`` and
    ``quality``, 1 for good documents. About ``LABELLED_ROWS`` labels are used.
    None unless both classes are among them.
    """
    labels = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality").dropDuplicates(["doc_id"])
    share = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(max(labels.count(), 1))) < LABELLED_ROWS
    rows = views.join(labels.where(share), "doc_id").orderBy("doc_id").limit(2 * LABELLED_ROWS).collect()
    aside = np.array([xxhash.xxh32_intdigest(str(row["doc_id"])) % 1000 < 1000 * HELD_OUT for row in rows], bool)
    y = np.array([row["quality"] for row in rows], float)
    if len(set(y[~aside])) < 2 or len(set(y[aside])) < 2:
        return None
    x = {name: np.array([row[name] for row in rows], float) for name in VIEWS}
    seen = {name: (x[name][~aside], y[~aside]) for name in VIEWS}
    known = {row["doc_id"] for row in rows}
    models = {name: fit_view(*seen[name]) for name in VIEWS}
    for _ in range(rounds):
        handed = surest(views, models, known)
        for name in VIEWS:
            own = [row for row in handed if row["view"] != name]
            if own:
                seen[name] = (np.vstack((seen[name][0], [row[name] for row in own])), np.concatenate((seen[name][1], [row["y"] for row in own])))
        known |= {row["doc_id"] for row in handed}
        models = {name: fit_view(*seen[name]) for name in VIEWS}
        if not handed:
            break
    models = {name: calibrated(models[name], x[name][aside], y[aside]) for name in VIEWS}
    final = QualityModel(models, 0.0)
    odds = final.log_odds({name: x[name][aside] for name in VIEWS})
    return QualityModel(models, min(0.0, float(np.quantile(odds[y[aside] == 1], 1 - KEEP_GOOD))))


def score_quality(views: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, the probability of good quality by each view and by both, and whether the document is ``kept``.

    Without a model the scores are null and everything is kept.
    """
    if model is None:
        nothing = F.lit(None).cast("double")
        return views.select("doc_id", nothing.alias("words_score"), nothing.alias("page_score"), nothing.alias("score"), F.lit(True).alias("kept"))
    shared = views.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = lambda odds: pa.array(1 / (1 + np.exp(-odds)))
        for batch in batches:
            if batch.num_rows:
                x = {name: matrix(batch.column(name)) for name in VIEWS}
                odds = shared.value.log_odds(x)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(chance(shared.value.views[name].log_odds(x[name])) for name in VIEWS), chance(odds),
                     pa.array(odds >= shared.value.threshold)], ["doc_id", "words_score", "page_score", "score", "kept"])

    kind = views.schema["doc_id"].dataType.simpleString()
    return views.mapInArrow(score, f"doc_id {kind}, words_score double, page_score double, score double, kept boolean")


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document of ``docs`` after co-training on ``labels``.

    ``docs`` needs an integer ``doc_id``, ``text``, ``source`` and ``lang``;
    other columns are ignored. Null texts count as empty and null sources and
    languages as their own value; repeated rows are scored one by one, and of
    repeated labels one counts. An empty table gives an empty result.
    """
    views = stored(document_views(docs), "document_views")
    return score_quality(views, co_train(views, labels))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    return classify_quality(docs, labels)
