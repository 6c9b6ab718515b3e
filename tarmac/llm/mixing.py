"""Mixing sources to target weights by iterative proportional fitting.

The corpus is summed into cells of source, language and topic. The expected
tokens of the cells are scaled to each set of target shares in turn until all
three hold together, with no document drawn more than once. Each document is
then drawn by its cell's probability, decided by a hash of its id: a rerun
after a lost executor draws the same documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import checkpointed, keep_ids
from tarmac.llm.texts import text_slices, utf8_texts
from tarmac.sources.tables import table_path

#: Topics are numbered groups of lead terms.
TOPICS = 12
LEAD_TERM_BYTES = 6

#: Target shares of tokens. What a margin doesn't name keeps its present share.
TARGETS: dict[str, dict[str, float]] = {
    "source": {f"src{i}": 1.0 for i in range(20)},
    "lang": {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15},
    "topic": {f"topic-{i}": 1.0 for i in range(TOPICS)},
}
#: Share of all tokens to draw.
SHARE = 0.5
SEED = 20

UNNAMED = "(other)"
MAX_ROUNDS = 1000
TOLERANCE = 1e-6


def lead_term(words: list[bytes]) -> bytes:
    """The most frequent long word, ignoring A-Z case; the first in byte order among equals, empty if none."""
    counts = Counter(words)
    best, most = b"", 0
    for word, n in counts.items():
        if n >= most and len(word) >= LEAD_TERM_BYTES and (n > most or word < best):
            best, most = word, n
    return best


def token_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, the number of words as ``tokens``, and a ``topic``.

    Documents carry no topic of their own. Those led by the same term share
    one; a text without a long word has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = [text.lower().split() for text in utf8_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "source", "lang")), pa.array(map(len, words), pa.int64()),
                 pa.array(map(lead_term, words), pa.binary())], ["doc_id", "source", "lang", "tokens", "lead"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", *[F.col(c).cast("string") for c in ("source", "lang", "text")]).mapInArrow(
        count, f"doc_id {kind}, source string, lang string, tokens bigint, lead binary")
    topic = F.concat(F.lit("topic-"), F.pmod(F.crc32("lead"), F.lit(TOPICS)).cast("string"))
    return counted.select("doc_id", "source", "lang", "tokens", F.when(F.octet_length("lead") > 0, topic).alias("topic"))


def margin_targets(categories: np.ndarray, tokens: np.ndarray, targets: Mapping[str, float]) -> dict[str, float]:
    """Share of each category present: unnamed ones keep theirs, named ones divide the rest by their targets."""
    total = tokens.sum()
    others = tokens[categories == UNNAMED].sum() / total
    present = {c: targets[c] for c in set(categories.tolist()) - {UNNAMED} if tokens[categories == c].sum() > 0}
    weight = sum(present.values())
    shares = {c: (1 - others) * w / weight for c, w in present.items()} if weight else {}
    return shares | {UNNAMED: others}


def rake(tokens: np.ndarray, margins: list[np.ndarray], shares: list[dict[str, float]], share: float) -> np.ndarray:
    """Probability of drawing a document of each cell.

    Scales the cells to one margin after another. A cell whose probability
    reaches 1 stays there and the rest of its category makes up for it, so
    targets beyond what the corpus holds come as near as they can.
    """
    chance, total = np.full(len(tokens), share), tokens.sum()
    for _ in range(MAX_ROUNDS):
        before = chance.copy()
        for categories, wanted in zip(margins, shares, strict=True):
            for category, part in wanted.items():
                own = np.flatnonzero((categories == category) & (tokens > 0))
                goal = part * share * total
                free = np.ones(len(own), bool)
                while free.any():
                    room = goal - tokens[own[~free]].sum()
                    scale = max(room, 0) / max((tokens * chance)[own[free]].sum(), 1e-300)
                    raised = chance[own[free]] * scale
                    if (raised <= 1).all():
                        chance[own[free]] = np.maximum(raised, 1e-12)
                        break
                    full = own[free][raised > 1]
                    chance[full] = 1.0
                    free &= ~np.isin(own, full)
        if np.abs(chance - before).max() < TOLERANCE:
            break
    return chance


def category(column: str, targets: Mapping[str, float]) -> Column:
    """The column's value if it has a target, else ``UNNAMED``."""
    return F.when(F.col(column).isin(*targets), F.col(column)).otherwise(F.lit(UNNAMED))


def draw_probabilities(counted: DataFrame, targets: Mapping[str, Mapping[str, float]] = TARGETS, share: float = SHARE,
                       seed: int = SEED) -> DataFrame:
    """The rows of ``counted`` with their ``weight``, ``probability`` and whether they are ``drawn``.

    ``counted`` has ``doc_id``, ``tokens`` and a column for each margin in
    ``targets``; ``share`` is the share of all tokens to draw. Null and unnamed
    values form one category, which keeps its present share. ``weight`` is the
    probability relative to ``share``. Rows with the same id are drawn
    together. An empty table gives an empty result.
    """
    cell = {f"{c}_cell": category(c, named) for c, named in targets.items()}
    # At most one row for each combination of named values.
    cells = counted.groupBy(*[rule.alias(name) for name, rule in cell.items()]).agg(F.sum("tokens").alias("tokens")).toPandas()
    tokens = cells["tokens"].to_numpy(float)
    chance = np.full(len(cells), share)
    if tokens.sum() > 0:
        margins = [cells[name].to_numpy(object) for name in cell]
        shares = [margin_targets(m, tokens, named) for m, named in zip(margins, targets.values(), strict=True)]
        chance = rake(tokens, margins, shares, share)
    rows = [(*map(str, key), float(p)) for key, p in zip(cells[list(cell)].itertuples(index=False), chance, strict=True)]
    table = counted.sparkSession.createDataFrame(rows, ", ".join([*(f"{name} string" for name in cell), "probability double"]))
    point = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return (counted.withColumns(cell).join(F.broadcast(table), list(cell)).drop(*cell)
            .withColumns({"weight": F.col("probability") / share, "drawn": point < F.col("probability")}))


def draw_mixture(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] = TARGETS, share: float = SHARE) -> DataFrame:
    """The documents drawn for the mixture, with all their columns."""
    return keep_ids(docs, draw_probabilities(checkpointed(token_counts(docs)), targets, share).where("drawn"))


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated probability of every document, and whether it is drawn."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return draw_probabilities(checkpointed(token_counts(docs)))
