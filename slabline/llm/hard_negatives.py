"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

For an anchor, a good negative is a row of another label that scores nearly
as high as one of the anchor's positives, but not higher. Such rows are the
best ones within a window of scores.

Each task sorts its rows by every component. For an anchor it then reads
these lists from the end that the sign of the anchor's component favours,
scores every row that it meets in full, and stops once no unread row can
reach a window: an unread row scores at most the sum of what the lists show
at the depth read so far. The tasks' best rows are merged per window.

Anchors are taken in blocks, each against all rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slabline.llm.storage import stored

#: Anchors sent to the workers at once.
BLOCK_ANCHORS = 1 << 14

#: Rows whose lists one task sorts.
TASK_ROWS = 1 << 13

#: The same negatives in SQL over a view ``embeddings``, for tables small
#: enough to score every row with every anchor.
NEGATIVES_SQL = """
WITH rows AS (
  SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
    list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS v
  FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
  SELECT a.vec_id AS anchor_id, r.vec_id, a.label = r.label AS same,
    CAST(list_dot_product(a.v, r.v) AS BIGINT) AS score
  FROM rows a JOIN rows r ON a.vec_id % 50 = 0 AND a.vec_id <> r.vec_id),
positives AS (
  SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scores WHERE same
  QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, positive_id,
  CAST(row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
  vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT same AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
QUALIFY rank <= 3
"""


def whole_vectors(rows: DataFrame, scale: int, id_col: str = "vec_id", label_col: str = "label",
                  vector_col: str = "embedding") -> DataFrame:
    """(id, label, vector) with components scaled and rounded down. Rows with
    a null label, a null vector or a component that is null or not finite
    are left out; of rows with the same id, one stays."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = rows.where(F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite & F.col(id_col).isNotNull())
    return kept.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x * scale).cast("long")).alias("vector"),
    ).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing components are 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    at = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row[at < width], at[at < width]] = values[at < width]
    return out


class SortedLists:
    """Rows with a list per component, sorted by it."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, vectors = ids[order], labels[order], vectors[order]
        # sums of products below 2**24 are exact in single precision
        largest = int(np.abs(vectors).max(initial=0))
        self.exact = [(kind, limit // max(largest * vectors.shape[1], 1)) for kind, limit in (
            (np.float32, 1 << 24), (np.float64, 1 << 53), (np.int64, 1 << 63))]
        self.vectors = {np.int64: vectors}
        self.order = np.argsort(vectors, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(vectors, self.order.T, axis=0)

    def best(self, anchor: np.ndarray, windows: list[tuple[int, int]], k: int, out: np.ndarray):
        """For each window (least, most) of scores the places of the k best
        rows within it, by score and then id, and the scores read. Rows
        marked in ``out`` take no part."""
        n = len(self.ids)
        size = int(np.abs(anchor).max(initial=0))
        kind = next((kind for kind, limit in self.exact if size <= limit), np.int64)
        if kind not in self.vectors:
            self.vectors[kind] = self.vectors[np.int64].astype(kind)
        vectors, weights = self.vectors[kind], anchor.astype(kind)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        scores, seen = np.zeros(n, np.int64), out.copy()
        found = [np.zeros(0, np.int64)] * len(windows)
        depth = max(n // 32, 1)
        while True:
            seen_now = np.zeros(n, bool)
            seen_now[self.order[up, n - depth :]] = True
            seen_now[self.order[down, :depth]] = True
            # the last few are read directly rather than met in the lists
            ended = depth == n or 8 * int(seen_now.sum()) >= 7 * n
            new = np.flatnonzero(~seen if ended else seen_now & ~seen)
            scores[new] = vectors[new] @ weights
            seen[new] = True
            for w, (least, most) in enumerate(windows):
                there = np.concatenate([found[w], new[(scores[new] >= least) & (scores[new] <= most)]])
                found[w] = there[np.lexsort((there, -scores[there]))[:k]] if len(there) > 1 else there
            if ended:
                break
            most_left = int(self.sorted[n - depth, up] @ anchor[up] + self.sorted[depth - 1, down] @ anchor[down])
            if all(most_left < (scores[at[-1]] if len(at) == k else least) for at, (least, _) in zip(found, windows)):
                break
            depth = min(2 * depth, n)
        return found, scores


def _read_rows(batches: list[pa.RecordBatch], width: int):
    """All rows of a task, which holds a bounded number."""
    table = pa.Table.from_batches(batches)
    return table.column(0).to_numpy(), table.column(1).to_numpy(), _matrix(table.column(2), width)


def _positives(rows: DataFrame, anchors: pa.Table, k: int) -> DataFrame:
    """(anchor, id, score): each task's k best other rows of an anchor's label."""
    width = max(np.diff(anchors.column("vector").combine_chunks().offsets.to_numpy()).max(initial=1), 1)
    shared = rows.sparkSession.sparkContext.broadcast(
        (anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors.column("vector"), width)))
    everything = [(-(1 << 62), 1 << 62)]

    def find(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        anchor_ids, anchor_labels, vectors = shared.value
        ids, labels, own = _read_rows(batches, width)
        out = [], [], []
        for label in np.intersect1d(labels, anchor_labels):
            alike = labels == label
            lists = SortedLists(ids[alike], labels[alike], own[alike])
            for a in np.flatnonzero(anchor_labels == label):
                (at,), scores = lists.best(vectors[a], everything, k, lists.ids == anchor_ids[a])
                for x, y in zip(out, (np.full(len(at), anchor_ids[a]), lists.ids[at], scores[at])):
                    x.append(y)
        if out[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], names=["anchor", "id", "score"])

    return rows.mapInArrow(find, "anchor long, id long, score long")


def _negatives(rows: DataFrame, anchors: pa.Table, positives: pa.Table, k: int, percent: tuple[int, int]) -> DataFrame:
    """(anchor, positive, positive_score, id, score): each task's k best rows
    of other labels within the window that each positive opens."""
    width = max(np.diff(anchors.column("vector").combine_chunks().offsets.to_numpy()).max(initial=1), 1)
    positives = positives.sort_by([("anchor", "ascending"), ("id", "ascending")])
    shared = rows.sparkSession.sparkContext.broadcast((
        anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors.column("vector"), width),
        *[positives.column(c).to_numpy() for c in ("anchor", "id", "score")]))
    low, high = percent

    def find(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        anchor_ids, anchor_labels, vectors, owner, positive, score = shared.value
        ids, labels, own = _read_rows(batches, width)
        out = [], [], [], [], []
        lists = SortedLists(ids, labels, own)
        for a, anchor in enumerate(anchor_ids):
            i, j = np.searchsorted(owner, [anchor, anchor + 1])
            windows = [(-(-low * s // 100), high * s // 100) for s in score[i:j].tolist()]
            if not any(least <= most for least, most in windows):
                continue
            found, scores = lists.best(vectors[a], windows, k, lists.labels == anchor_labels[a])
            for p, at in enumerate(found, i):
                for x, y in zip(out, (np.full(len(at), anchor), np.full(len(at), positive[p]),
                                      np.full(len(at), score[p]), lists.ids[at], scores[at])):
                    x.append(y)
        if out[0]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in out], names=["anchor", "positive", "positive_score", "id", "score"])

    return rows.mapInArrow(find, "anchor long, positive long, positive_score long, id long, score long")


def _first(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """Hard negatives of the rows for which the condition ``is_anchor`` on
    (id, label, vector) holds.

    vectors: rows of whole_vectors(). An anchor's positives are its best
    other rows of the same label. For each, the best rows of other labels
    are returned whose score lies between the two ``percent`` of the
    positive's. Scores are inner products; equal ones are ranked by id.
    Anchors without a positive, and positives without a row in their window,
    have no rows. Vectors of different lengths are compared as if zeros
    followed the shorter one.
    """
    rows = stored(vectors, "vectors")
    rows = stored(rows.repartition(max(-(-rows.count() // TASK_ROWS), 1), "id"), "dealt-vectors")
    anchors = rows.where(is_anchor)
    parts = -(-anchors.count() // block_anchors)
    found = []
    for i in range(parts):
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == i).toArrow()
        best = _first(_positives(rows, block, positives), ["anchor"], positives).drop("rank").toArrow()
        found.append(_first(_negatives(rows, block, best, negatives, percent), ["anchor", "positive"], negatives))
    columns = [F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank"),
               F.col("id").alias("negative_id"), F.col("positive_score"), F.col("score").alias("negative_score")]
    if not found:
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, found).select(*columns)
